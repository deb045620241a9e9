"""Genome and annotation indexes, built once per genome and looked up by content fingerprint.

Sources and indexes have a `genome` or `species` column, and builders must process each genome independently. An index's
name must change whenever anything other than its sources affects its content. Indexes are stored in the folder set by
`INDEX_FOLDER_SETTING`, which defaults to the shared folder. A new index becomes visible only once its marker exists, so
builds can safely fail or run concurrently. Old indexes are not deleted, since jobs on an earlier version of the genome
may still be reading them.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from txlake.functions.common import sql_text
from txlake.sources.filesystem import (
    create_marker,
    get_file_version,
    list_names,
    qualify_path,
)
from txlake.sources.scratch import scratch_scope, get_shared_folder

INDEX_FOLDER_SETTING = "spark.txlake.indexDir"

# Each task holds one bucket in memory, using up to 150 bytes per base.
BASES_PER_BUCKET = 1_000_000

_fingerprint_cache: dict[tuple, dict[str, str]] = {}


def _genome_column(df: DataFrame) -> Column:
    return col("genome" if "genome" in df.columns else "species")


def _hashed_versions(*sources: DataFrame) -> dict[str, str]:
    row_hashes = (
        df.select(
            _genome_column(df).alias("genome"), xxhash64(*df.columns).alias("row")
        )
        for df in sources
    )
    fingerprint = expr(
        "md5(concat_ws(' ', genome, count(*), sum(CAST(row AS DECIMAL(38, 0)))))"
    )
    return dict(
        reduce(DataFrame.union, row_hashes).groupBy("genome").agg(fingerprint).collect()
    ) or {"": "empty"}


def _compute_genome_fingerprints(*sources: DataFrame) -> dict[str, str]:
    """Return an order-independent fingerprint of each genome's rows in the sources.

    Results are cached by query plan and input file versions, so the same query over unchanged files runs only once.
    """
    file_versions = [
        frozenset(get_file_version(df.sparkSession, uri) for uri in df.inputFiles())
        for df in sources
    ]
    if not all(file_versions):
        return _hashed_versions(*sources)
    cache_key = (*(df.semanticHash() for df in sources), *file_versions)
    if cache_key not in _fingerprint_cache:
        _fingerprint_cache[cache_key] = _hashed_versions(*sources)
    return _fingerprint_cache[cache_key]


def _ensure_index_folders(
    name: str, write_fn: Callable[..., str], *sources: DataFrame
) -> dict[str, list[str]]:
    """Build any missing indexes for the genomes in the sources, and return a mapping of index folder to genomes.

    `write_fn` receives an unused path and the source rows of the unindexed genomes, and returns the folder it wrote.
    """
    spark = sources[0].sparkSession
    root = (
        spark.conf.get(INDEX_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/txlake-indexes"
    )
    folder = qualify_path(spark, f"{root}/{name}")
    marker_folders = {
        genome: f"{folder}/complete/{fingerprint}"
        for genome, fingerprint in _compute_genome_fingerprints(*sources).items()
    }
    genomes_by_build = defaultdict(list)
    for genome, path in marker_folders.items():
        genomes_by_build[max(list_names(spark, path), default=None)].append(genome)
    if missing_genomes := genomes_by_build.pop(None, None):
        with scratch_scope(spark):
            unindexed_sources = (
                df.filter(_genome_column(df).isin(missing_genomes)) for df in sources
            )
            build_id = write_fn(
                f"{folder}/{uuid.uuid4().hex}", *unindexed_sources
            ).rpartition("/")[2]
        for genome in missing_genomes:
            create_marker(spark, f"{marker_folders[genome]}/{build_id}")
        genomes_by_build[build_id] = missing_genomes
    return {
        f"{folder}/{build_id}": genomes
        for build_id, genomes in genomes_by_build.items()
    }


def _filter_by_genomes(df: DataFrame, genomes: list[str]) -> DataFrame:
    return df.filter(_genome_column(df).isin(genomes))


def get_or_build_index(
    name: str, build_fn: Callable[..., DataFrame], *sources: DataFrame
) -> DataFrame:
    """Return the index `name` for the sources, running `build_fn` only for genomes without an up-to-date index."""

    def write_index(path: str, *dfs: DataFrame) -> str:
        build_fn(*dfs).write.parquet(path)
        return path

    spark = sources[0].sparkSession
    index_folders = _ensure_index_folders(name, write_index, *sources)
    return reduce(
        DataFrame.unionByName,
        (
            _filter_by_genomes(spark.read.parquet(path), genomes)
            for path, genomes in index_folders.items()
        ),
    )


@dataclass(frozen=True)
class BucketedIndex:
    """An index bucketed and sorted by `keys`. `parts` has one table per group of genomes that were indexed together."""

    parts: list[DataFrame]
    keys: list[str]

    def rows(self) -> DataFrame:
        """Return all index entries. For joins, use `index_join.join_bucketed_index`, which preserves the bucketing."""
        return reduce(DataFrame.unionByName, self.parts)


@dataclass(frozen=True)
class IndexLayout:
    """Definition of an index that is too large to shuffle, with up to one entry per base in the `bases` column."""

    name: str
    schema: str
    keys: list[str]
    bases: str
    build: Callable[[DataFrame], DataFrame]

    def _table(self, spark: SparkSession, path: str) -> str:
        """Register a folder as a bucketed catalog table and return the table name. `path` ends in the bucket count."""
        table_name = f"txlake_index_{path.rpartition('/')[2]}"
        keys = ", ".join(self.keys)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {path.rpartition('_')[2]} BUCKETS
            LOCATION {sql_text(path)}""")
        return table_name

    def _write(self, path: str, source: DataFrame) -> str:
        spark = source.sparkSession
        n_bases = source.selectExpr(
            f"coalesce(sum(octet_length({self.bases})), 0)"
        ).first()[0]
        n_buckets = max(
            math.ceil(n_bases / BASES_PER_BUCKET), spark.sparkContext.defaultParallelism
        )
        table_name = self._table(spark, f"{path}_{n_buckets}")
        entries = self.build(source).select(spark.table(table_name).columns)
        entries.repartition(n_buckets, *self.keys).write.insertInto(table_name)
        return f"{path}_{n_buckets}"

    def of(self, source: DataFrame) -> BucketedIndex:
        """Return the stored index for the source's genomes, building it first for any that are not yet indexed."""
        spark = source.sparkSession
        index_folders = _ensure_index_folders(self.name, self._write, source)
        parts = [
            _filter_by_genomes(spark.table(self._table(spark, path)), genomes)
            for path, genomes in index_folders.items()
        ]
        return BucketedIndex(parts, self.keys)
