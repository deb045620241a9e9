"""Jobs that parse, normalise and merge delivered count matrices."""

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import job
from txlake.operators import count_files, upserts
from txlake.sources.files import write_lines
from txlake.sources.scratch import materialize, resolve_output_folder
from txlake.sources.store import Store, open_store
from txlake.sources.tables import read_table


def _parse_count_lines(count_lines: DataFrame) -> DataFrame:
    return count_files.unpivot_counts(count_files.validate_count_lines(count_lines))


@job
def count_files_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot all matrices into one long-format table. Malformed lines are stored in `quarantine` with the reason."""
    validated_lines = count_files.validate_count_lines(
        read_table(spark, data_dir, "count_lines")
    )
    open_store(spark, out_dir).add(
        quarantine=count_files.get_rejected_lines(validated_lines)
    )
    return count_files.unpivot_counts(validated_lines)


def write_fpkm(count_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write one `.fpkm` file per count matrix, mirroring its path under `out_dir`, and return the FPKM values."""
    fpkm_values = materialize(count_files.fpkm(_parse_count_lines(count_lines)))
    write_lines(
        count_files.format_fpkm_lines(fpkm_values, count_lines),
        out_dir,
        order_by=["input_path", "line_no"],
    )
    return fpkm_values


@job
def fpkm_from_count_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise counts by gene length and sequencing depth (FPKM), and write one CSV per matrix."""
    return write_fpkm(
        read_table(spark, data_dir, "count_lines"),
        resolve_output_folder(spark, out_dir),
    )


@job
def tpm_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise counts to transcripts per million (TPM) for comparison across samples."""
    return count_files.tpm(
        _parse_count_lines(read_table(spark, data_dir, "count_lines"))
    )


@job
def biotype_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's share of counts per gene biotype, which reveals ribosomal and mitochondrial content."""
    return count_files.compute_biotype_shares(
        _parse_count_lines(read_table(spark, data_dir, "count_lines"))
    )


def merge_count_files(store: Store, count_lines: DataFrame) -> DataFrame:
    """Upsert a load of complete count files and return the cohort table. Only new or updated samples are written."""
    counts = _parse_count_lines(count_lines)
    existing_sources = store.current(
        "sources", ["sample_id"], upserts.COHORT_SOURCES_SCHEMA
    )
    with store.new_load() as load:
        updated_sources = load.write(
            "sources",
            upserts.select_latest_count_columns(existing_sources, counts, count_lines),
        )
        updated_counts = load.write(
            "counts", upserts.select_cohort_counts(updated_sources, counts)
        )
    return store.current("counts", ["sample_id"], updated_counts.schema)


@job
def cohort_count_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the matrices into the cohort table in `out_dir`. A sample's latest file replaces earlier ones."""
    return merge_count_files(
        open_store(spark, out_dir), read_table(spark, data_dir, "count_lines")
    )
