"""Alert on FASTQ files that miss their deadline, using the sample sheet and stored file streams.

Events in either stream can arrive months out of order, and a watermarked join would drop them. Instead, the streams are
unioned and aggregated by project and file name, keeping the sheets' deadlines and the earliest arrival time. Deadlines
are compared with the maximum event time across all files. Each micro-batch evaluates only the files that it updates and
those whose deadline has passed since the previous batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from txlake.catalog import job
from txlake.functions.common import named
from txlake.operators.delivery import fastq_locations, with_expected_files
from txlake.operators.sheets import parse_sample_rows, filter_valid_sheets, with_header
from txlake.sources.scratch import materialize
from txlake.sources.store import Load, Store, open_store
from txlake.sources.tables import stream_table
from txlake.streaming.runner import await_all, start_query

DEADLINE_HOURS = 36

_FILE_KEYS = ["project_id", "file_name"]
_ALERT_KEYS = ["sheet_id", "file_name"]
_ALERTS_SCHEMA = "sheet_id bigint, file_name string, project_id string, due_at timestamp, arrived_at timestamp, status string"
_MIN_EVENT_TIME = -(2**63) + 1


def compute_file_states(
    sheets: DataFrame, files: DataFrame, hours_allowed: int = DEADLINE_HOURS
) -> DataFrame:
    """Aggregate `deadlines` and the earliest arrival time (`arrived_at`) per project and file name.

    The row with null keys holds the maximum event time in `clock`.
    """
    sample_rows = with_expected_files(
        parse_sample_rows(
            filter_valid_sheets(with_header(sheets)),
            "header",
            "project_id",
            "received_at",
        )
    )
    due_at = (
        f"timestamp_micros(unix_micros(received_at) + {hours_allowed * 3_600_000_000})"
    )
    expected = sample_rows.dropna(subset="file_name").selectExpr(
        *_FILE_KEYS, f"struct(sheet_id, {due_at} AS due_at) deadline"
    )
    events = expected.unionByName(fastq_locations(files), allowMissingColumns=True)
    events = events.unionByName(
        files.selectExpr("unix_micros(modified_at) AS clock"), allowMissingColumns=True
    )
    return events.groupBy(_FILE_KEYS).agg(
        *named(
            deadlines="collect_set(deadline)",
            arrived_at="min(modified_at)",
            clock="max(clock)",
        )
    )


def _get_max_event_time(states: DataFrame) -> int:
    return (
        states.filter("clock IS NOT NULL")
        .selectExpr(f"coalesce(max(clock), {_MIN_EVENT_TIME})")
        .first()[0]
    )


def _update_alerts(store: Store, load: Load, changed: DataFrame) -> None:
    stored_states = store.all_rows("files", changed.schema)
    changed = load.write("files", changed)
    previous_time = _get_max_event_time(stored_states)
    current_time = max(previous_time, _get_max_event_time(changed))
    newly_due = stored_states.filter(
        f"exists(deadlines, deadline -> unix_micros(deadline.due_at) BETWEEN {previous_time} AND {current_time})"
    )
    unchanged_keys = newly_due.select(_FILE_KEYS).subtract(changed.select(_FILE_KEYS))
    file_states = changed.unionByName(
        store.current(
            "files", _FILE_KEYS, changed.schema, only=materialize(unchanged_keys)
        )
    )

    status = "CASE WHEN arrived_at IS NULL THEN 'missing' WHEN arrived_at > due_at THEN 'late' ELSE 'withdrawn' END"
    past_due = file_states.selectExpr("*", "inline(deadlines)").filter(
        f"unix_micros(due_at) < {current_time}"
    )
    candidates = past_due.select(
        *_ALERT_KEYS, "project_id", "due_at", "arrived_at", expr(status).alias("status")
    )
    raised = store.all_rows("raised", _ALERTS_SCHEMA).selectExpr(
        *_ALERT_KEYS, "true AS was_raised"
    )
    alert_updates = candidates.join(raised, _ALERT_KEYS, "left").filter(
        "was_raised OR status != 'withdrawn'"
    )
    alerts = load.write("alerts", alert_updates.drop("was_raised"))
    load.write("raised", alerts.join(raised, _ALERT_KEYS, "left_anti"))


def start(
    sheets: DataFrame,
    files: DataFrame,
    folder: str,
    hours_allowed: int = DEADLINE_HOURS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that upserts into `alerts` and appends each alert to `raised` exactly once, when it first fires.

    An alert changes from `missing` to `late` when its file arrives, or to `withdrawn` if the file's event time shows
    that it met the deadline.
    """
    table_keys = {"files": _FILE_KEYS, "alerts": _ALERT_KEYS, "raised": None}
    return [
        start_query(
            compute_file_states(sheets, files, hours_allowed),
            folder,
            table_keys,
            _update_alerts,
            interval,
        )
    ]


@job
def stream_overdue_fastq(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hours_allowed: int = DEADLINE_HOURS,
) -> DataFrame:
    """Return an alert for each file in a valid sheet that did not arrive within `hours_allowed` hours of the sheet."""
    store = open_store(spark, out_dir)
    sheets, files = (
        stream_table(spark, data_dir, name)
        for name in ("sample_sheets", "stored_files")
    )
    await_all(start(sheets, files, store.folder, hours_allowed))
    return store.current("alerts", _ALERT_KEYS, _ALERTS_SCHEMA).filter(
        "status != 'withdrawn'"
    )
