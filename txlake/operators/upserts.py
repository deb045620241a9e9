"""Upsert a load into persistent tables: the sample registry, the QC archive and the cohort counts.

Each merge takes the existing and incoming rows and returns only the rows that change. Conflicts are resolved by
event time, never by arrival order, so loads can be applied in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from txlake.functions.common import named
from txlake.operators.scaling import first_per_key, last_per_key, broadcast_if_small
from txlake.operators.sheets import parse_sample_rows

REGISTRY_KEYS = ("project_id", "sample_id")
ARCHIVE_KEYS = ("sample_id", "label")
COHORT_SOURCES_SCHEMA = (
    "sample_id string, path string, written_at timestamp, column_no int"
)


def build_registry_entries(valid_sheets: DataFrame) -> DataFrame:
    """Build one registry entry per sheet and sample, using the sample's first line."""
    rows = parse_sample_rows(valid_sheets, "project_id", "received_at").filter(
        "sample_id IS NOT NULL"
    )
    rows = rows.selectExpr(
        *REGISTRY_KEYS,
        "sheet_id",
        "line_no",
        "struct(received_at, sheet_id) AS first_sheet",
        "struct(received_at, sheet_id, species, rin, concentration, fastq_1) AS last_sheet",
        "1L AS n_sheets",
    )
    deduplicated = first_per_key(rows, ["sheet_id", "sample_id"], ["line_no"])
    return deduplicated.select(*REGISTRY_KEYS, "first_sheet", "last_sheet", "n_sheets")


def merge_registry(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged registry entries for the samples in `updates`."""
    matched = existing.join(updates, list(REGISTRY_KEYS), "left_semi")
    agg_exprs = named(
        first_sheet="min(first_sheet)",
        last_sheet="max(last_sheet)",
        n_sheets="sum(n_sheets)",
    )
    return matched.unionByName(updates).groupBy(*REGISTRY_KEYS).agg(*agg_exprs)


def build_registry_view(entries: DataFrame, applied_sheets: DataFrame) -> DataFrame:
    """Build the user-facing registry view. A sample is `active` if its project's latest sheet lists it."""
    latest_sheets = applied_sheets.groupBy("project_id").agg(
        *named(latest="max(struct(received_at, sheet_id)).sheet_id")
    )
    return entries.join(broadcast_if_small(latest_sheets), "project_id").selectExpr(
        *REGISTRY_KEYS,
        "first_sheet.sheet_id AS first_sheet_id",
        "last_sheet.sheet_id AS last_sheet_id",
        "n_sheets",
        "last_sheet.species",
        "last_sheet.rin",
        "last_sheet.concentration",
        "last_sheet.fastq_1",
        "last_sheet.sheet_id = latest AS active",
    )


def build_archive_entries(log_entries: DataFrame) -> DataFrame:
    """Build one archive entry per log and label."""
    return log_entries.selectExpr(
        *ARCHIVE_KEYS, "modified_at", "path", "project_id", "value", "1L AS n_logs"
    )


def merge_archive(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged metrics for each sample and label in `updates`, from the latest log with that label."""
    matched = existing.join(updates, list(ARCHIVE_KEYS), "left_semi")
    agg_exprs = named(
        latest="max(struct(modified_at, path, project_id, value))", n_logs="sum(n_logs)"
    )
    return (
        matched.unionByName(updates)
        .groupBy(*ARCHIVE_KEYS)
        .agg(*agg_exprs)
        .select(*ARCHIVE_KEYS, "latest.*", "n_logs")
    )


def select_latest_count_columns(
    existing_sources: DataFrame, counts: DataFrame, count_lines: DataFrame
) -> DataFrame:
    """Select each sample's first column in its latest file of this load, if that file is newer than the stored one."""
    file_timestamps = count_lines.groupBy("path").agg(
        *named(written_at="max(written_at)")
    )
    sample_columns = (
        counts.select("path", "column_no", "sample_name")
        .distinct()
        .join(broadcast_if_small(file_timestamps), "path")
    )
    sample_columns = sample_columns.selectExpr(
        r"regexp_replace(sample_name, r'_\z', '') AS sample_id",
        "written_at",
        "path",
        "-column_no AS from_right",
    )
    latest_columns = last_per_key(
        sample_columns, ["sample_id"], ["written_at", "path", "from_right"]
    )
    existing_versions = existing_sources.selectExpr(
        "sample_id", "struct(written_at, path) AS stored"
    )
    return (
        latest_columns.join(existing_versions, "sample_id", "left")
        .filter("stored IS NULL OR struct(written_at, path) > stored")
        .selectExpr("sample_id", "path", "written_at", "-from_right AS column_no")
    )


def select_cohort_counts(sources: DataFrame, counts: DataFrame) -> DataFrame:
    """Select the counts from the columns listed in `sources`, keeping the first line for each gene."""
    selected_counts = counts.join(broadcast_if_small(sources), ["path", "column_no"])
    gene_counts = selected_counts.groupBy(
        "sample_id", "gene_id", "path", "written_at"
    ).agg(min_by("n", "line_no").alias("n"))
    return gene_counts.select("sample_id", "gene_id", "n", "path", "written_at")
