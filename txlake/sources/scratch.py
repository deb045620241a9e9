"""Shared scratch storage for intermediate results, which survive executor loss but not the end of the application."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from txlake.sources.filesystem import resolve_hadoop_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("scratch tables")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/txlake-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: `out_dir` if given, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for queries started within the block, unless the session has already set it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def _store(df: DataFrame, made: list[str]) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    with default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    made.append(path)
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder, and delete it on exit."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        _delete_path(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, which truncates its lineage and allows column pruning."""
    return _store(df, _scoped_scratch_paths.get([]))


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            _delete_path(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables materialized within the block, invalidating DataFrames that read them.

    Yields a variant of `materialize` whose tables belong to the enclosing scope. Use it for the block's result.
    """
    outer_paths = _scoped_scratch_paths.get([])
    scope_paths: list[str] = []
    token = _scoped_scratch_paths.set(scope_paths)
    try:
        yield lambda df: _store(df, outer_paths)
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scope_paths:
            _delete_path(spark, path)
