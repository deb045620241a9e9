"""Parse the numbered lines of delivered count matrices into long-format counts, FPKM, TPM and biotype shares.

A file's lines stay distributed across tasks. Only its header and column totals are joined to them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split

from txlake.functions.common import evaluate_once, named, share_pct
from txlake.operators.counting import BAM_SUFFIX
from txlake.operators.scaling import broadcast_if_small

SAMPLE_COLUMN_KEYS = ("path", "column_no")
_COUNT_PATTERN = "[0-9]{1,12}"
_CELL_KEYS = ("path", "line_no", "column_no", "gene_id", "sample_name")


def _parse_headers(count_lines: DataFrame) -> DataFrame:
    """Return the indices of each file's sample and gene type columns, resolved by name rather than position."""
    sample_indices_sql = "transform(names, (name, i) -> IF(i >= 6 AND name NOT IN ('gene_name', 'gene_type'), i, NULL))"
    sample_name_sql = f"replace(substring_index(names[i], '/', -1), '{BAM_SUFFIX}')"
    return (
        count_lines.filter("line_no = 2")
        .select("path", evaluate_once(split("line", "\t")).alias("names"))
        .withColumn("sample_places", expr(f"array_compact({sample_indices_sql})"))
        .selectExpr(
            "path",
            "names[0] AS id_name",
            "size(names) AS n_fields",
            "CAST(array_position(names, 'gene_type') AS INT) - 1 AS type_place",
            "sample_places",
            f"transform(sample_places, i -> {sample_name_sql}) AS sample_names",
        )
    )


def validate_count_lines(count_lines: DataFrame) -> DataFrame:
    """Split each gene line into `fields` and add a rejection `reason`, which is null for valid lines."""
    sample_fields_sql = r"array_join(transform(sample_places, i -> fields[i]), '\t')"
    reason_sql = rf"""
        CASE WHEN n_fields IS NULL THEN 'no_header'
             WHEN size(fields) != n_fields OR n_fields < 6 THEN 'field_count'
             WHEN NOT fields[5] RLIKE r'\A{_COUNT_PATTERN}\z' THEN 'length'
             WHEN size(sample_places) > 0 AND NOT {sample_fields_sql} RLIKE r'\A{_COUNT_PATTERN}(?:\t{_COUNT_PATTERN})*+\z'
             THEN 'count' END"""
    return (
        count_lines.filter("line_no > 2")
        .withColumn("fields", evaluate_once(split("line", "\t")))
        .join(broadcast_if_small(_parse_headers(count_lines)), "path", "left")
        .withColumn("reason", expr(reason_sql))
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine schema."""
    return validated_lines.filter("reason IS NOT NULL").select(
        "path", "line_no", "reason", "line"
    )


def unpivot_counts(validated_lines: DataFrame) -> DataFrame:
    """Unpivot valid lines into one row per line and sample column."""
    exploded = validated_lines.filter("reason IS NULL").selectExpr(
        "*", "posexplode(sample_places) AS (i, place)"
    )
    return exploded.selectExpr(
        "path",
        "line_no",
        "i + 1 AS column_no",
        "fields[0] AS gene_id",
        "try_cast(get(fields, 5) AS BIGINT) AS length",
        "get(fields, type_place) AS gene_type",
        "sample_names[i] AS sample_name",
        "CAST(fields[place] AS BIGINT) AS n",
    )


def _with_column_total(counts: DataFrame, value_sql: str) -> DataFrame:
    return counts.join(
        broadcast_if_small(
            counts.groupBy(*SAMPLE_COLUMN_KEYS).agg(*named(total=f"sum({value_sql})"))
        ),
        list(SAMPLE_COLUMN_KEYS),
    )


def fpkm(counts: DataFrame) -> DataFrame:
    """Compute FPKM: fragments per kilobase of gene length per million counted fragments in the sample column."""
    with_totals = _with_column_total(counts, "CAST(n AS DOUBLE)")
    return with_totals.selectExpr(
        *_CELL_KEYS, "try_divide(try_divide(1e9 * n, total), length) AS fpkm"
    )


def tpm(counts: DataFrame) -> DataFrame:
    """Compute TPM: counts per base, scaled so that each sample column sums to one million."""
    rate_sql = "try_divide(n, length)"
    return _with_column_total(counts, rate_sql).selectExpr(
        *_CELL_KEYS, f"try_divide(1e6 * {rate_sql}, total) AS tpm"
    )


def format_fpkm_lines(fpkm_values: DataFrame, count_lines: DataFrame) -> DataFrame:
    """Format FPKM values as CSV lines: the gene id followed by the sample columns.

    Each input file gets one output file, at the same path but with the extension `.fpkm`.
    """

    def quote_csv_field(field: str) -> str:
        return f"""IF({field} RLIKE '[,"]', '"' || replace({field}, '"', '""') || '"', {field})"""

    column_names_sql = (
        f"transform(array(id_name) || sample_names, name -> {quote_csv_field('name')})"
    )
    header = _parse_headers(count_lines).selectExpr(
        "path", "2L AS line_no", f"concat_ws(',', {column_names_sql}) AS line"
    )
    values_sql = (
        "CAST(sort_array(collect_list(struct(column_no, fpkm))).fpkm AS ARRAY<STRING>)"
    )
    body = fpkm_values.groupBy("path", "line_no", "gene_id").agg(
        *named(
            line=f"{quote_csv_field('gene_id')} || ',' || array_join({values_sql}, ',', '')"
        )
    )
    output_path = expr(r"regexp_replace(path, r'(?<=[^/])\.[^./]*\z', '') || '.fpkm'")
    return header.unionByName(body.drop("gene_id")).withColumns(
        {"input_path": col("path"), "path": output_path}
    )


def compute_biotype_shares(counts: DataFrame) -> DataFrame:
    """Compute the total count, its percentage and the number of detected genes per sample column and gene type."""
    gene_type = expr(
        "IF(gene_type IS NULL OR gene_type IN ('', 'NA'), 'unknown', gene_type) AS gene_type"
    )
    biotype_counts = counts.groupBy(*SAMPLE_COLUMN_KEYS, gene_type, "sample_name").agg(
        *named(n="sum(n)", n_detected="count(DISTINCT IF(n > 0, gene_id, NULL))")
    )
    return biotype_counts.withColumn(
        "share_pct", share_pct("n", "sum(n) OVER (PARTITION BY path, column_no)")
    )
