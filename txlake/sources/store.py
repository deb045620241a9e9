"""Append-only storage of job results as Parquet tables, committed in atomic loads.

A load writes `<table>/load=<n>/` for each of its tables, followed by one commit marker. Readers see only committed
loads, so a job that fails midway leaves the previous state intact. Nothing is ever overwritten or deleted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import LongType, StructField, StructType

from txlake.session import run_concurrently
from txlake.sources.filesystem import create_marker, list_names
from txlake.sources.scratch import resolve_output_folder
from txlake.sources.tables import empty_table

Schema = StructType | str


@dataclass(frozen=True)
class Load:
    """A load in progress."""

    folder: str
    number: int

    def path(self, table: str) -> str:
        """Return the path of this load's partition of a table."""
        return f"{self.folder}/{table}/load={self.number}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write this load's partition of a table and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.path(table))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(table))


@dataclass(frozen=True)
class Store:
    """A folder of tables that supports one writer at a time. Every load must write the same tables."""

    spark: SparkSession
    folder: str

    def _markers(self) -> list[tuple[int, str]]:
        split_names = (
            name.split(".", 1)
            for name in list_names(self.spark, f"{self.folder}/_loads")
        )
        return [
            (int(number), state) for number, state in split_names if number.isdigit()
        ]

    def loads(self) -> list[int]:
        """Return the active committed load numbers, oldest first. A compaction supersedes all earlier loads."""
        markers = self._markers()
        last_compaction = max(
            (number for number, state in markers if state == "compaction.complete"),
            default=0,
        )
        return sorted(
            number
            for number, state in markers
            if state.endswith(".complete") and number >= last_compaction
        )

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return any(state == f"{label}.complete" for _, state in self._markers())

    @contextmanager
    def new_load(self, label: str = "load") -> Iterator[Load]:
        """Start a load, and commit it if the block exits without an error."""
        number = max((number for number, _ in self._markers()), default=0) + 1
        create_marker(self.spark, f"{self.folder}/_loads/{number}.started")
        yield Load(self.folder, number)
        create_marker(self.spark, f"{self.folder}/_loads/{number}.{label}.complete")

    def add(self, label: str = "load", /, **tables: DataFrame) -> list[DataFrame]:
        """Write the named tables as one load and read them back."""
        with self.new_load(label) as load:
            return run_concurrently(
                self.spark,
                *(partial(load.write, name, df) for name, df in tables.items()),
            )

    def _read(self, table: str, schema: Schema | None, loads: list[int]) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.folder}/{table}")
        if schema is not None:
            fields = (
                StructType.fromDDL(schema)
                if isinstance(schema, str)
                else schema.toNullable()
            )
            schema = StructType([*fields, StructField("load", LongType())])
            if not loads:
                return empty_table(self.spark, schema)
            reader = reader.schema(schema)
        elif not loads:
            raise FileNotFoundError(f"No complete load in {self.folder}")
        return reader.parquet(
            *(Load(self.folder, number).path(table) for number in loads)
        )

    def all_rows(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table whose loads are appends. If `schema` is given, an empty store returns an empty table."""
        return self._read(table, schema, self.loads()).drop("load")

    def latest(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the latest load of a table whose loads are full snapshots."""
        return self._read(table, schema, self.loads()[-1:]).drop("load")

    def current(
        self,
        table: str,
        keys: Sequence[str],
        schema: Schema | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table whose loads are upserts, returning each key's rows from the latest load that wrote that key.

        `only` holds the values to keep for a subset of the key columns; other rows are filtered out before any shuffle.
        """
        loads = self.loads()
        df = self._read(table, schema, loads)
        columns = [name for name in df.columns if name != "load"]
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if len(loads) > 1:
            latest_loads = df.groupBy(struct(*keys).alias("newest_key")).agg(
                F.max("load").alias("newest_load")
            )
            df = df.join(
                latest_loads,
                expr(f"struct({', '.join(keys)}) = newest_key AND load = newest_load"),
                "left_semi",
            )
        return df.select(columns)

    def compact(self, **keys_by_table: Sequence[str] | None) -> None:
        """Compact all loads into one to keep reads fast. The folders of earlier loads are no longer read afterwards.

        Pass every table to retain, with its key columns if its loads are upserts, or None if they are appends.
        """
        tables = {
            name: self.current(name, keys) if keys else self.all_rows(name)
            for name, keys in keys_by_table.items()
        }
        self.add("compaction", **tables)


def open_store(spark: SparkSession, out_dir: str | None) -> Store:
    """Open the store in a job's output folder."""
    return Store(spark, resolve_output_folder(spark, out_dir))
