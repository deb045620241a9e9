"""Gene counting: from alignment records to a gene-by-sample matrix.

`samples` provides each sample's `species`, `strandness` and `paired` flag. Counts are in units: a unit is all records
that share a read name in a paired-end library, or a single record otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txlake.functions import sam
from txlake.functions.common import file_path, named, share_pct, sql_list
from txlake.operators.alignments import primary_mapped, explode_aligned_blocks
from txlake.operators.annotation import explode_gene_segments
from txlake.operators.grids import fill_missing_bins, join_species_genes
from txlake.operators.intervals import OVERLAP_LENGTH_SQL, overlap_join
from txlake.operators.scaling import (
    repartition_across_cores,
    broadcast_if_small,
    repartition_if_small,
)

ASSIGNMENT_STATUSES = ("Assigned", "MultiMapping", "NoFeatures", "Ambiguity")

# Delivered matrix format: the path template, the leading columns and the suffix of each sample's column name.
MATRIX_PATH = "delivery/%s/featurecounts/%s_geneid.featureCounts.txt"
MATRIX_COLUMNS = (
    "Geneid",
    "Chr",
    "Start",
    "End",
    "Strand",
    "Length",
    "gene_name",
    "gene_type",
)
BAM_SUFFIX = "Aligned.sortedByCoord.out.bam"

_STRAND_MATCHES_SQL = f"""
    CASE strandness WHEN 'forward' THEN gene_strand = {sam.FRAGMENT_STRAND}
                    WHEN 'reverse' THEN gene_strand != {sam.FRAGMENT_STRAND}
                    ELSE true END"""


def find_gene_overlaps(
    alignments: DataFrame, samples: DataFrame, genes: DataFrame
) -> DataFrame:
    """Count the bases by which each primary record overlaps each gene's exons on a compatible strand."""
    sample_settings = broadcast_if_small(
        samples.select("sample_id", "species", "strandness")
    )
    records = repartition_if_small(primary_mapped(alignments), "aln_id").join(
        sample_settings, "sample_id"
    )
    hits = overlap_join(
        explode_aligned_blocks(records), explode_gene_segments(genes)
    ).filter(_STRAND_MATCHES_SQL)
    return hits.groupBy("aln_id", "gene_id", "sample_id").agg(
        *named(overlap_bases=f"sum({OVERLAP_LENGTH_SQL})")
    )


def find_unit_gene_hits(
    alignments: DataFrame,
    samples: DataFrame,
    genes: DataFrame,
    sample_keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Return one row per gene hit of each primary record, with a null `gene_id` where no gene matches.

    Each row carries the key of its unit: `sample_keys`, `qname` and `single_id`.
    """
    sample_settings = broadcast_if_small(
        samples.select(*sample_keys, "species", "strandness", "paired")
    )
    records = primary_mapped(alignments).withColumn("multi", expr(sam.IS_MULTI_MAPPED))
    join_keys = [name for name in sample_keys if name in alignments.columns]
    blocks = explode_aligned_blocks(
        repartition_if_small(records, "qname").join(sample_settings, join_keys),
        "NOT multi",
    )
    return overlap_join(blocks, explode_gene_segments(genes), "left").selectExpr(
        *sample_keys,
        "qname",
        "IF(paired, NULL, aln_id) AS single_id",
        "aln_id",
        "multi",
        f"{sam.IS_SECOND_MATE} AS second_mate",
        f"IF({_STRAND_MATCHES_SQL}, gene_id, NULL) AS gene_id",
    )


def group_by_unit(
    gene_hits: DataFrame, sample_keys: Sequence[str] = ("sample_id",)
) -> GroupedData:
    """Group gene hits by unit. Read names share long prefixes, so the key starts with a hash to make sorting cheap."""
    return gene_hits.groupBy(F.hash("qname"), "qname", *sample_keys, "single_id")


def top_voted_genes_sql(first_mate_genes: str, second_mate_genes: str) -> str:
    """Return SQL for the genes with the most votes: those hit by both mates, falling back to those hit by either."""
    shared_genes_sql = f"array_intersect({first_mate_genes}, {second_mate_genes})"
    return f"IF(size({shared_genes_sql}) > 0, {shared_genes_sql}, array_union({first_mate_genes}, {second_mate_genes}))"


def assign_units(
    alignments: DataFrame,
    samples: DataFrame,
    genes: DataFrame,
    sample_keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Assign each unit a status from `ASSIGNMENT_STATUSES`, and a `gene_id` if a single gene has the most votes.

    To count a sample under several settings at once, add a row to `samples` for each setting and include the
    columns that identify it in `sample_keys`.
    """
    units = group_by_unit(
        find_unit_gene_hits(alignments, samples, genes, sample_keys), sample_keys
    ).agg(
        *named(
            unit_id="min(aln_id)",
            multi="bool_or(multi)",
            first_genes="collect_set(IF(second_mate, NULL, gene_id))",
            second_genes="collect_set(IF(second_mate, gene_id, NULL))",
        )
    )
    return units.withColumn(
        "leaders", expr(top_voted_genes_sql("first_genes", "second_genes"))
    ).selectExpr(
        "unit_id",
        *sample_keys,
        "qname",
        """CASE WHEN multi THEN 'MultiMapping' WHEN size(leaders) = 0 THEN 'NoFeatures'
                WHEN size(leaders) = 1 THEN 'Assigned' ELSE 'Ambiguity' END AS status""",
        "IF(NOT multi AND size(leaders) = 1, leaders[0], NULL) AS gene_id",
    )


def count_units(
    units: DataFrame, sample_keys: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Count units (`n`) per sample, status and gene."""
    return units.groupBy(*sample_keys, "status", "gene_id").agg(*named(n="count(*)"))


def assignment_summary(
    unit_counts: DataFrame,
    samples: DataFrame,
    sample_keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Return the number and percentage of units for every sample in `samples` and every status."""
    status_counts = unit_counts.groupBy(*sample_keys, "status").agg(
        *named(n_units="sum(n)")
    )
    joined = samples.select(*sample_keys, "project_id").join(
        status_counts, list(sample_keys), "left"
    )
    filled = fill_missing_bins(
        joined,
        ["sample_id", "project_id"],
        "status",
        f"array({sql_list(ASSIGNMENT_STATUSES)})",
        "n_units",
    )
    share = share_pct(
        "n_units", "sum(n_units) OVER (PARTITION BY sample_id, project_id)"
    )
    return filled.select(
        "sample_id", "status", "project_id", "n_units", share.alias("share_pct")
    )


def build_gene_counts(
    unit_counts: DataFrame,
    samples: DataFrame,
    genes: DataFrame,
    sample_keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Return the assigned unit count `n` for every sample and every gene of its species, including zeros."""
    gene_metadata = genes.select(
        "species", "gene_id", "gene_name", "gene_type", "length"
    )
    sample_genes = join_species_genes(
        repartition_across_cores(
            samples.select(*sample_keys, "project_id", "species"), "sample_id"
        ),
        gene_metadata,
    )
    return sample_genes.join(
        unit_counts.filter("status = 'Assigned'"), [*sample_keys, "gene_id"], "left"
    ).selectExpr(
        "sample_id",
        "gene_id",
        "project_id",
        "gene_name",
        "gene_type",
        "length",
        "coalesce(n, 0) AS n",
    )


def normalise_counts(unit_counts: DataFrame, genes: DataFrame) -> DataFrame:
    """Return the raw count `n`, `fpkm` and `tpm` for each sample and gene with assigned units."""
    counts = unit_counts.filter("status = 'Assigned'").join(
        broadcast_if_small(genes.select("gene_id", "length")), "gene_id"
    )
    return counts.selectExpr(
        "sample_id",
        "gene_id",
        "n",
        "1e9 * n / sum(n) OVER (PARTITION BY sample_id) / length AS fpkm",
        "1e6 * (n / length / sum(n / length) OVER (PARTITION BY sample_id)) AS tpm",
    )


def pivot_counts(
    counts: DataFrame, sample_ids: Sequence[str], value_col: str = "n"
) -> DataFrame:
    """Pivot counts to one row per gene and one column per sample in `sample_ids`."""
    return counts.groupBy("gene_id").pivot("sample_id", list(sample_ids)).sum(value_col)


def _format_table_lines(
    counts: DataFrame, path: Column, leading_columns: Sequence[str]
) -> DataFrame:
    """Format a table per project: a header of `leading_columns` and samples, then a line of `n` values per `row_name`.

    Each aggregation group holds the values of just one line. In a project with several species, a sample gets a
    count of 0 for the genes of other species.
    """
    project_samples = broadcast_if_small(
        counts.groupBy("project_id").agg(
            *named(samples="sort_array(collect_set(sample_id))")
        )
    )
    sample_columns_sql = f"transform(samples, sample -> sample || '_{BAM_SUFFIX}')"
    header = project_samples.select(
        *named(
            path=path,
            line_no="2",
            line=rf"concat_ws('\t', {sql_list(leading_columns)}, {sample_columns_sql})",
        )
    )
    values_sql = "IF(size(found) = size(samples), map_values(found), transform(samples, s -> coalesce(found[s], 0)))"
    body = (
        counts.groupBy("row_name", "project_id")
        .agg(
            *named(
                found="map_from_entries(sort_array(collect_list(struct(sample_id, n))))"
            )
        )
        .join(project_samples, "project_id")
        .select(
            "row_name",
            *named(
                path=path,
                line_no="3",
                line=rf"concat_ws('\t', CAST({values_sql} AS ARRAY<STRING>))",
            ),
        )
    )
    return header.unionByName(body, allowMissingColumns=True)


def format_matrix_lines(
    counts: DataFrame, summary: DataFrame, genes: DataFrame
) -> DataFrame:
    """Format the lines of each project's count matrix and summary file. Callers must sort by `line_no` and `line`."""
    gene_fields_sql = r"""
        concat_ws('\t',
            gene_id,
            concat_ws(';', array_repeat(chrom, size(exons))),
            concat_ws(';', CAST(exons.start_pos AS ARRAY<STRING>)),
            concat_ws(';', CAST(exons.end_pos AS ARRAY<STRING>)),
            concat_ws(';', array_repeat(strand, size(exons))),
            length,
            coalesce(gene_name, 'NA'),
            coalesce(gene_type, 'NA'))"""
    matrix_path = file_path(MATRIX_PATH, "project_id", "project_id")
    summary_path = file_path(f"{MATRIX_PATH}.summary", "project_id", "project_id")
    comment_lines = summary.select(
        *named(path=matrix_path, line_no="1", line="'# Program:txlake; feature exon'")
    ).distinct()
    gene_counts = counts.withColumnRenamed("gene_id", "row_name")
    status_counts = summary.withColumnsRenamed({"status": "row_name", "n_units": "n"})
    matrix_lines = (
        _format_table_lines(gene_counts, matrix_path, MATRIX_COLUMNS)
        .join(
            broadcast_if_small(
                genes.selectExpr("gene_id AS row_name", f"{gene_fields_sql} AS label")
            ),
            "row_name",
            "left",
        )
        .selectExpr("path", "line_no", r"concat_ws('\t', label, line) AS line")
    )
    summary_lines = _format_table_lines(
        status_counts, summary_path, ["Status"]
    ).selectExpr("path", "line_no", r"concat_ws('\t', row_name, line) AS line")
    return comment_lines.unionByName(matrix_lines).unionByName(summary_lines)
