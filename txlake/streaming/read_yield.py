"""Incrementally aggregate sequencing yield per sample and hour from a stream of reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txlake.catalog import job
from txlake.operators.reads import compute_hourly_yield
from txlake.sources.store import open_store
from txlake.sources.tables import stream_table
from txlake.streaming.runner import await_all, start_query

_YIELD_KEYS = ["sample_id", "hour_start"]


def start(
    reads: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a query that upserts into the `yield` table.

    Every read name is retained in Spark's state store to deduplicate redelivered reads.
    """
    return [
        start_query(
            compute_hourly_yield(reads),
            folder,
            {"yield": _YIELD_KEYS},
            interval=interval,
        )
    ]


@job
def stream_read_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and count the available reads, and return yield and quality per sample and hour."""
    store = open_store(spark, out_dir)
    reads = stream_table(spark, data_dir, "fastq_reads")
    await_all(start(reads, store.folder))
    return store.current("yield", _YIELD_KEYS, compute_hourly_yield(reads).schema)
