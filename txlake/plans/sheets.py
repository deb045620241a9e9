"""Jobs that parse, validate and split sample sheets and maintain the sample registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txlake.catalog import job
from txlake.functions.common import file_path
from txlake.operators import projects, sheets, upserts
from txlake.sources.files import write_lines
from txlake.sources.folders import read_sheet_files
from txlake.sources.scratch import resolve_output_folder
from txlake.sources.store import Store, open_store
from txlake.sources.tables import read_table


def read_sheets(
    spark: SparkSession, data_dir: str, sheet_files: str | None = None
) -> DataFrame:
    """Read sheets from the file or folder `sheet_files` if given, otherwise from the `sample_sheets` table."""
    return (
        read_sheet_files(spark, sheet_files)
        if sheet_files
        else read_table(spark, data_dir, "sample_sheets")
    )


def read_validated_sheets(
    spark: SparkSession, data_dir: str, sheet_files: str | None = None
) -> DataFrame:
    """Read the sheets and add their parsed header values and validation errors."""
    return sheets.with_header(read_sheets(spark, data_dir, sheet_files))


@job
def sheet_sections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet_files: str | None = None,
) -> DataFrame:
    """Return every sheet line with its section. Writes each sheet's data section to `<sheet_id>.data.csv`."""
    lines = sheets.explode_sheet_lines(read_sheets(spark, data_dir, sheet_files))
    data_lines = lines.filter("in_data").withColumn(
        "path", expr("sheet_id || '.data.csv'")
    )
    write_lines(data_lines, resolve_output_folder(spark, out_dir))
    return lines


@job
def sheet_header_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw values of the nine run settings from each sheet."""
    return sheets.extract_header_values(read_validated_sheets(spark, data_dir))


@job
def sheet_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sample rows of each sheet, resolving columns by name."""
    return sheets.parse_sample_rows(read_sheets(spark, data_dir))


@job
def sheet_violations(
    spark: SparkSession, data_dir: str, legacy_keys: bool = False
) -> DataFrame:
    """List all validation errors for each sheet. `legacy_keys` also accepts the key spellings of older templates."""
    aliases = sheets.LEGACY_KEY_ALIASES if legacy_keys else None
    return sheets.violations(sheets.with_header(read_sheets(spark, data_dir), aliases))


@job
def sheet_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sheet has a single project, a single species and filename-safe sample names."""
    return sheets.check_sheet_consistency(read_validated_sheets(spark, data_dir))


@job
def sheet_split_by_project(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber the samples of shared flow cells by project. Writes `<sheet_id>/<project>.csv` for each project."""
    raw_sheets = read_sheets(spark, data_dir)
    path = file_path("%s/%s.csv", "CAST(sheet_id AS STRING)", "sample_project")
    lines = sheets.split_sheets_by_project(raw_sheets).withColumn("path", path)
    write_lines(
        lines, resolve_output_folder(spark, out_dir), order_by=["line_no", "added"]
    )
    return sheets.number_samples_by_project(raw_sheets)


@job
def strand_codes(
    spark: SparkSession, data_dir: str, metrics_by_sample: bool = False
) -> DataFrame:
    """Map each sample row's strandedness to the codes used for counting, quantification and RNA metrics."""
    return projects.strand_codes(
        read_validated_sheets(spark, data_dir), metrics_by_sample
    )


def merge_sheets(store: Store, raw_sheets: DataFrame) -> DataFrame:
    """Upsert a batch of sheets into the registry and return the registry. Already processed sheets are skipped."""
    validated_sheets = sheets.with_header(raw_sheets)
    ingest_log_columns = [
        "sheet_id",
        "received_at",
        "IF(size(violations) = 0, header.ProjectID, NULL) AS project_id",
    ]
    ingest_log_schema = validated_sheets.selectExpr(*ingest_log_columns).schema
    new_sheets = validated_sheets.join(
        store.all_rows("sheets", ingest_log_schema), "sheet_id", "left_anti"
    )
    new_entries = upserts.build_registry_entries(sheets.filter_valid_sheets(new_sheets))
    store.add(
        sheets=new_sheets.selectExpr(*ingest_log_columns),
        quarantine=sheets.get_rejected_sheets(new_sheets),
        samples=upserts.merge_registry(
            store.current("samples", upserts.REGISTRY_KEYS, new_entries.schema),
            new_entries,
        ),
    )
    current_entries = store.current(
        "samples", upserts.REGISTRY_KEYS, new_entries.schema
    )
    return upserts.build_registry_view(
        current_entries, store.all_rows("sheets", ingest_log_schema)
    )


@job
def sample_registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the sheets into the registry of current samples in `out_dir`, quarantining invalid sheets."""
    return merge_sheets(open_store(spark, out_dir), read_sheets(spark, data_dir))
