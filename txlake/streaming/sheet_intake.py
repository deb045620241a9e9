"""Incrementally update each project's intake state from a stream of sample sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txlake.catalog import job
from txlake.functions.common import named
from txlake.operators.sheets import get_rejected_sheets, with_header
from txlake.sources.store import open_store
from txlake.sources.tables import stream_table
from txlake.streaming.runner import await_all, start_query


def compute_intake_state(sheets: DataFrame) -> DataFrame:
    """Return each project's sheet counts, its first valid sheet, and whether its latest sheet is valid.

    Sheets are ordered by `received_at`. Those without a project ID are excluded.
    """
    is_valid = "size(violations) = 0"
    by_project = sheets.filter("header.ProjectID != ''").groupBy(
        col("header.ProjectID").alias("project_id")
    )
    return by_project.agg(
        *named(
            n_sheets="count(*)",
            n_rejected=f"count_if(NOT {is_valid})",
            primed_sheet_id=f"min(IF({is_valid}, struct(received_at, sheet_id), NULL)).sheet_id",
            last_received_at="max(received_at)",
            last_valid=f"max_by({is_valid}, struct(received_at, sheet_id))",
        )
    )


def start(
    sheets: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start queries that upsert into `intake` and append rejected sheets to `sheets` in the nested `quarantine` store."""
    parsed_sheets = with_header(sheets)
    return [
        start_query(
            compute_intake_state(parsed_sheets),
            folder,
            {"intake": ["project_id"]},
            interval=interval,
        ),
        start_query(
            get_rejected_sheets(parsed_sheets),
            f"{folder}/quarantine",
            {"sheets": None},
            interval=interval,
        ),
    ]


@job
def stream_sheet_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the available sheets, quarantine the rejected ones, and return each project's intake state."""
    store = open_store(spark, out_dir)
    sheets = stream_table(spark, data_dir, "sample_sheets")
    await_all(start(sheets, store.folder))
    return store.current(
        "intake", ["project_id"], compute_intake_state(with_header(sheets)).schema
    )
