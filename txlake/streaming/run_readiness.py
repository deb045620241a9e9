"""Track file arrivals and detect when a project has all of its expected FASTQ files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txlake.catalog import job
from txlake.functions.common import file_path, named
from txlake.operators.delivery import expected_fastq, fastq_locations
from txlake.operators.projects import primed_sheets
from txlake.operators.sheets import with_header
from txlake.sources.files import write_files
from txlake.sources.scratch import materialize
from txlake.sources.store import Load, Store, open_store
from txlake.sources.tables import read_table, stream_table
from txlake.streaming.runner import await_all, start_query

_FILE_KEYS = ["project_id", "file_name"]
_ARRIVALS_SCHEMA = "project_id string, file_name string, arrived_at timestamp"


def get_expected_files(sheets: DataFrame) -> DataFrame:
    """Return the distinct FASTQ file names expected for each primed project.

    A project with no expected files has a single row with a null `file_name`.
    """
    primed = primed_sheets(with_header(sheets))
    file_names = expected_fastq(primed).select(_FILE_KEYS).dropna().distinct()
    return primed.select("project_id", "received_at").join(
        file_names, "project_id", "left"
    )


def compute_readiness(expected: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count expected and arrived files per project, and set `ready_at` once all of them have arrived."""
    is_complete = "count(file_name) > 0 AND count(arrived_at) = count(file_name)"
    by_project = expected.join(arrivals, _FILE_KEYS, "left").groupBy("project_id")
    return by_project.agg(
        *named(
            n_expected="count(file_name)",
            n_arrived="count(arrived_at)",
            ready_at=f"IF({is_complete}, max(greatest(arrived_at, received_at)), NULL)",
        )
    )


def write_start_markers(readiness: DataFrame, folder: str) -> None:
    """Write `ready/<project>.start` for each ready project, skipping existing markers so no project starts twice."""
    marker_cols = named(path=file_path("ready/%s.start", "project_id"), content="''")
    write_files(
        readiness.filter("ready_at IS NOT NULL").select(*marker_cols),
        folder,
        keep_existing=True,
    )


def _get_earliest_arrivals(files: DataFrame, timestamp_col: str) -> DataFrame:
    return files.groupBy(_FILE_KEYS).agg(*named(arrived_at=f"min({timestamp_col})"))


def _record_arrivals(
    expected: DataFrame, store: Store, load: Load, changed: DataFrame
) -> None:
    all_arrivals = store.all_rows("arrivals", _ARRIVALS_SCHEMA).unionByName(
        load.write("arrivals", changed)
    )
    write_start_markers(
        compute_readiness(expected, _get_earliest_arrivals(all_arrivals, "arrived_at")),
        store.folder,
    )


def start(
    files: DataFrame, expected: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a query that upserts into `arrivals` and writes start markers as projects become ready.

    `expected` is the output of `get_expected_files`.
    """
    arrivals = _get_earliest_arrivals(fastq_locations(files), "modified_at")
    return [
        start_query(
            arrivals,
            folder,
            {"arrivals": _FILE_KEYS},
            partial(_record_arrivals, expected),
            interval,
        )
    ]


@job
def stream_run_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record file arrivals, write start markers for ready projects, and return each project's readiness."""
    store = open_store(spark, out_dir)
    expected = materialize(
        get_expected_files(read_table(spark, data_dir, "sample_sheets"))
    )
    previous_loads = store.loads()
    await_all(
        start(stream_table(spark, data_dir, "stored_files"), expected, store.folder)
    )
    readiness = compute_readiness(
        expected, store.current("arrivals", _FILE_KEYS, _ARRIVALS_SCHEMA)
    )
    if store.loads() == previous_loads:
        # No new files arrived, but a new sheet may list files that were already delivered.
        write_start_markers(readiness, store.folder)
    return readiness
