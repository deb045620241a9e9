"""Parse and validate sample sheets: lines, header settings, sample rows and rule violations.

Each sheet is a single row, so parsing and validation need no shuffle and also work on streaming DataFrames.
Operators that read the header settings expect the output of `with_header`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from txlake.functions.common import evaluate_once, named, sql_list, sql_text
from txlake.functions.text import csv_fields, split_lines

# The header keys that configure a run.
HEADER_KEYS = (
    "ProjectID",
    "PipelineName",
    "PipelineVersion",
    "PipelineProfile",
    "RunFolder",
    "Species",
    "PairedEnd",
    "Strandness",
    "SharedFlowCell",
)

# Header keys for the adapter sequences of mates 1 and 2.
ADAPTER_KEYS = ("Adapter", "AdapterRead2")

# Header key aliases used by older sheet templates.
LEGACY_KEY_ALIASES = {"ProjectId": "ProjectID", "Paired": "PairedEnd"}

# Maps [Data] section columns to output column names.
SAMPLE_COLUMNS = {
    "Lane": "lane",
    "Sample_ID": "sample_id",
    "Sample_Project": "sample_project",
    "Sample_Species": "species",
    "Sample_Strandness": "strandness",
    "Sample_RIN": "rin",
    "Sample_Concentration": "concentration",
    "fastq_1": "fastq_1",
    "fastq_2": "fastq_2",
    "bam": "bam",
    "comment": "remark",
}

# The accepted profiles and species.
EXPRESSION_PROFILES = ("rnaseq_mrna", "rnaseq_total")
TUMOUR_PROFILE = "uroscan"
SPECIES = ("Homo sapiens", "Mus musculus", "Rattus norvegicus")

# Rule name -> section marker that must appear exactly once.
_SECTION_RULES = {"header_section": "[Header]", "data_section": "[Data]"}

# Rule name -> (header key, SQL predicate that matches invalid values).
_VALUE_RULES = {
    "project_missing": ("ProjectID", "= ''"),
    "project_space": ("ProjectID", r"RLIKE '[ \t\n]'"),
    "project_dot": ("ProjectID", "LIKE '%.%'"),
    "name_missing": ("PipelineName", "= ''"),
    "version_missing": ("PipelineVersion", "= ''"),
    "profile_missing": ("PipelineProfile", "= ''"),
    "profile_unknown": (
        "PipelineProfile",
        f"NOT IN ({sql_list(['', *EXPRESSION_PROFILES, TUMOUR_PROFILE])})",
    ),
    "species": ("Species", f"NOT IN ({sql_list(SPECIES)})"),
    "paired": ("PairedEnd", "NOT IN ('true', 'false')"),
    "strandness": ("Strandness", "NOT IN ('forward', 'reverse')"),
    "shared_flowcell": ("SharedFlowCell", "NOT IN ('true', 'false')"),
}

_DATA_MARKER_LINE = "CAST(array_position(transform(lines, line -> contains(line, '[Data]')), true) AS INT)"


def _with_lines(sheets: DataFrame) -> DataFrame:
    if "lines" in sheets.columns:
        return sheets
    return sheets.withColumn("lines", evaluate_once(expr(split_lines("content"))))


def _with_data_marker(sheets: DataFrame) -> DataFrame:
    """Add `marker_line`, the 1-based line number of the `[Data]` marker, or 0 if it is missing."""
    return _with_lines(sheets).withColumn(
        "marker_line", evaluate_once(expr(_DATA_MARKER_LINE))
    )


def explode_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Return one row per line, with its section and whether it follows the `[Data]` marker."""
    section_pattern = r"r'(?s)\A\[([^,]*)\](?:,|\z)'"
    section_starts = f"array_compact(transform(lines, (line, i) -> IF(i = 0 OR line RLIKE {section_pattern}, i + 1, NULL)))"
    sections = (
        _with_data_marker(sheets)
        .withColumn("starts", evaluate_once(expr(section_starts)))
        .selectExpr(
            "sheet_id",
            "marker_line",
            f"""inline(transform(starts, (start, i) -> struct(
                start AS first_line,
                get(regexp_extract_all(lines[start - 1], {section_pattern}), 0) AS section,
                slice(lines, start, coalesce(get(starts, i + 1), size(lines) + 1) - start) AS body)))""",
        )
    )
    return sections.selectExpr("*", "posexplode(body) AS (i, line)").selectExpr(
        "sheet_id",
        "first_line + i AS line_no",
        "line",
        "section",
        "marker_line > 0 AND first_line + i > marker_line AS in_data",
    )


def with_header(
    sheets: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `header`, a struct with one string field per key in `HEADER_KEYS`, and `violations`, the failed rules.

    A missing key yields an empty string. A repeated key yields its values joined by newlines, which fails any
    allowed-values rule. `aliases` maps alternative key names to canonical ones; see `LEGACY_KEY_ALIASES`.
    """
    key_mapping = {**{key: key for key in HEADER_KEYS}, **(aliases or {})}
    key_map_expr = f"map_from_arrays(array({sql_list(key_mapping)}), array({sql_list(key_mapping.values())}))"
    entries_expr = f"""
        transform(
            filter(lines, line -> substring_index(line, ',', 1) IN ({sql_list(key_mapping)})),
            line -> struct({key_map_expr}[substring_index(line, ',', 1)] AS key, split_part(line, ',', 2) AS value))"""
    header_fields = ", ".join(
        rf"trim(TRAILING '\n' FROM array_join(filter(entries, e -> e.key = '{key}').value, '\n')) AS {key}"
        for key in HEADER_KEYS
    )
    section_checks = [
        f"""IF(transform(filter(lines, line -> contains(line, '{marker}')), line -> substring_index(line, ',', 1))
               != array('{marker}'),
               struct('{rule}' AS rule, CAST(NULL AS STRING) AS found), NULL)"""
        for rule, marker in _SECTION_RULES.items()
    ]
    value_checks = [
        f"IF(header.{key} {predicate}, struct('{rule}' AS rule, header.{key} AS found), NULL)"
        for rule, (key, predicate) in _VALUE_RULES.items()
    ]
    return (
        _with_lines(sheets)
        .withColumn("entries", evaluate_once(expr(entries_expr)))
        .withColumn("header", evaluate_once(expr(f"struct({header_fields})")))
        .withColumn(
            "violations",
            expr(f"array_compact(array({', '.join(section_checks + value_checks)}))"),
        )
    )


def extract_header_values(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet and header key, with its value and the number of lines that set it."""
    stack_args = ", ".join(
        f"'{key}', header.{key}, size(filter(entries, e -> e.key = '{key}'))"
        for key in HEADER_KEYS
    )
    return sheets.selectExpr(
        "sheet_id",
        f"stack({len(HEADER_KEYS)}, {stack_args}) AS (header_key, value, n_lines)",
    )


def violations(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet and violated rule, with the offending value."""
    return sheets.selectExpr("sheet_id", "inline_outer(violations)").filter(
        "rule IS NOT NULL"
    )


def filter_valid_sheets(sheets: DataFrame) -> DataFrame:
    """Keep the sheets that pass validation and add their `project_id`."""
    return sheets.filter("size(violations) = 0").withColumn(
        "project_id", col("header.ProjectID")
    )


def get_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that fail validation, with their full content and violations, for quarantine."""
    return sheets.filter("size(violations) > 0").select(
        "sheet_id", "file_name", "received_at", "content", "violations"
    )


def parse_sample_rows(sheets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-blank sample line, with `SAMPLE_COLUMNS` resolved by name and kept as strings.

    `passthrough_cols` lists extra sheet columns to copy to each row; include `line` to get the row's raw text.
    """
    column_names_expr = f"array({sql_list(SAMPLE_COLUMNS)})"
    lines = (
        _with_data_marker(sheets)
        .filter("marker_line > 0 AND size(lines) > marker_line + 1")
        .withColumn("names", evaluate_once(expr(csv_fields("lines[marker_line]"))))
        .selectExpr(
            "sheet_id",
            *(name for name in passthrough_cols if name != "line"),
            "marker_line",
            f"transform({column_names_expr}, name -> CAST(array_position(names, name) AS INT) - 1) AS places",
            "slice(lines, marker_line + 2, size(lines)) AS body",
        )
        .selectExpr("*", "posexplode_outer(body) AS (i, line)")
        .withColumn("fields", evaluate_once(expr(csv_fields("line"))))
        .filter("array_max(fields) IS NOT NULL")
    )
    field_exprs = [
        f"get(fields, places[{i}]) AS {name}"
        for i, name in enumerate(SAMPLE_COLUMNS.values())
    ]
    return lines.selectExpr(
        "sheet_id", "marker_line + 2 + i AS line_no", *field_exprs, *passthrough_cols
    )


def check_sheet_consistency(sheets: DataFrame) -> DataFrame:
    """For each sheet with samples, check that all rows match the header's project and species and have valid IDs."""
    counts = (
        parse_sample_rows(sheets, "header")
        .groupBy("sheet_id")
        .agg(
            *named(
                n_rows="count(*)",
                n_samples="count(DISTINCT sample_id)",
                n_projects="count(DISTINCT sample_project)",
                n_species="count(DISTINCT species)",
                n_other_project="count_if(sample_project IS DISTINCT FROM header.ProjectID)",
                n_other_species="count_if(species IS DISTINCT FROM header.Species)",
                n_bad_ids=r"count_if(sample_id IS NULL OR sample_id RLIKE '[^A-Za-z0-9_-]')",
            )
        )
    )
    return counts.withColumn(
        "consistent", expr("n_other_project + n_other_species + n_bad_ids = 0")
    )


def _get_project_sample_rows(sheets: DataFrame, *passthrough_cols: str) -> DataFrame:
    return parse_sample_rows(sheets, *passthrough_cols).filter(
        "sample_project IS NOT NULL AND sample_id IS NOT NULL"
    )


def number_samples_by_project(sheets: DataFrame) -> DataFrame:
    """Number each sheet's distinct samples, both within the sheet and within each of its projects."""
    samples = (
        _get_project_sample_rows(sheets)
        .repartition("sheet_id")
        .groupBy("sheet_id", "sample_project", "sample_id")
        .agg(*named(first_line="min(line_no)", n_lines="count(*)"))
    )
    sheet_window = Window.partitionBy("sheet_id")
    project_window = Window.partitionBy("sheet_id", "sample_project")
    return samples.withColumns(
        {
            "sheet_sample_no": row_number().over(sheet_window.orderBy("first_line")),
            "project_sample_no": row_number().over(
                project_window.orderBy("first_line")
            ),
            "shared": F.min("sample_project").over(sheet_window)
            != F.max("sample_project").over(sheet_window),
        }
    )


def split_sheets_by_project(sheets: DataFrame) -> DataFrame:
    """Split each sheet into one sheet per project and return the lines, to be sorted by `line_no`, then `added`.

    Each output sheet keeps the header sections and that project's sample lines. Its `ProjectID` line takes the
    position of the first original one, or is inserted after the first line if there was none.
    """
    is_project_line = f"substring_index(line, ',', 1) = {sql_text('ProjectID')}"
    sample_lines = _get_project_sample_rows(sheets, "line").select(
        "sheet_id", "sample_project", "line_no", "line"
    )
    project_headers = (
        _with_data_marker(sheets)
        .selectExpr("sheet_id", "slice(lines, 1, marker_line + 1) AS opening")
        .join(sample_lines.select("sheet_id", "sample_project").distinct(), "sheet_id")
    )
    header_lines = (
        project_headers.selectExpr(
            "sheet_id", "sample_project", "posexplode(opening) AS (i, line)"
        )
        .filter(f"NOT {is_project_line}")
        .selectExpr("sheet_id", "sample_project", "i + 1 AS line_no", "line")
    )
    original_line_no = f"CAST(array_position(transform(opening, line -> {is_project_line}), true) AS INT)"
    project_lines = project_headers.selectExpr(
        "sheet_id",
        "sample_project",
        f"least(greatest({original_line_no}, 1), size(opening) - 2) AS line_no",
        "'ProjectID,' || sample_project AS line",
        "true AS added",
    )
    return (
        header_lines.unionByName(sample_lines)
        .withColumn("added", lit(False))
        .unionByName(project_lines)
    )
