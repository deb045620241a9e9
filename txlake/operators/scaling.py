"""Helpers that keep joins and aggregations safe under data skew."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from txlake.functions.common import named, sql_list
from txlake.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.txlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
REPARTITION_BYTES_PER_CORE = 2 << 20
MAX_IN_LIST_KEYS = 1000

_BYTES_PER_ENTRY = 40
_ROW_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"(?m)^[ :+-]*(Generate|Expand|Join (?!LeftSemi|LeftAnti)|\w+In(Arrow|Pandas))"
)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables that `df` reads. A source of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table in bytes, or -1 if the session disables broadcasts."""
    if spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() < 0:
        return -1
    default_limit = min(
        DEFAULT_BROADCAST_BYTES, spark._jvm.Runtime.getRuntime().maxMemory() // 16
    )
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit)))


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        accessors = (
            ("map_keys", data_type.keyType),
            ("map_values", data_type.valueType),
        )
        return " + ".join(
            _value_size_sql(f"{accessor}({value_sql})", ArrayType(element_type))
            for accessor, element_type in accessors
        )
    if isinstance(data_type, ArrayType):
        return f"nvl(aggregate({value_sql}, 16L, (total, item) -> total + {_value_size_sql('item', data_type.elementType)}), 8)"
    return (
        f"nvl(octet_length({value_sql}), 0) + 8L"
        if isinstance(data_type, StringType | BinaryType)
        else "8L"
    )


def _is_trivially_broadcastable(df: DataFrame, limit: int) -> bool:
    """Check that `df`'s sources fit `limit` and Spark's auto-broadcast threshold, and no operator can multiply rows."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_source_bytes(df) > min(threshold, limit):
        return False
    return not _ROW_EXPANDING_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().analyzed().treeString()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join, broadcasting it only if it is known to fit the broadcast limit.

    Unless `df` is trivially small, it is materialized and its size is measured during the write. Above the limit it
    falls back to a sort-merge join, where being materialized lets adaptive query execution (AQE) split the other
    side's skewed keys.
    """
    limit = get_broadcast_limit(df.sparkSession)
    if _is_trivially_broadcastable(df, limit):
        return broadcast(df)
    observation = Observation()
    row_bytes_sql = " + ".join(
        [
            str(_BYTES_PER_ENTRY),
            *(_value_size_sql(f"`{f.name}`", f.dataType) for f in df.schema),
        ]
    )
    materialized_df = materialize(
        df.observe(observation, expr(f"sum({row_bytes_sql}) AS bytes"))
    )
    return (
        broadcast(materialized_df)
        if (observation.get["bytes"] or 0) <= limit
        else hint_sort_merge(materialized_df)
    )


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk. Spark sizes exploded rows by their source and would broadcast."""
    return df.hint("merge")


def build_key_filter(keys_df: DataFrame, key: str) -> str | None:
    """Build a SQL IN predicate on the string column `key` from `keys_df`, or return None if it has too many values."""
    key_values = [value for (value,) in keys_df.select(key).take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) > MAX_IN_LIST_KEYS:
        return None
    return f"{key} IN ({sql_list(key_values)})" if key_values else "false"


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose string column `key` has a match in `keys_df`.

    A short key list becomes an IN filter, so the scan can prune partitions and row groups. A longer one is semi-joined.
    """
    predicate = build_key_filter(keys_df, key)
    return (
        df.where(predicate)
        if predicate
        else df.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, for small inputs whose rows are each about to expand into many."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by `keys` if given, when the input is too small for Spark to split.

    Larger inputs already have enough partitions and are returned unchanged, as are streaming DataFrames.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming
        and estimate_source_bytes(df) < n_cores * REPARTITION_BYTES_PER_CORE
    )
    return repartition_across_cores(df, *keys) if is_small else df


def aggregate_per_key(df: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Aggregate by `keys`, for joining back to rows whose keys may be skewed.

    Spark splits a skewed key only if both sides of the join come directly from a shuffle, so the aggregation uses
    a partitioning that the join can't reuse.
    """
    return (
        df.groupBy(*keys, F.hash(*keys))
        .agg(*named(**aggregates))
        .select(*keys, *aggregates)
    )


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("picked")
    )
    return aggregated_df.select(*keys, "picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Unlike a window, this aggregates map-side before the shuffle."""
    return _pick_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`."""
    return _pick_per_key(df, keys, order_by, max_by)


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize `df` with a unique row ID that is consecutive within a partition and stable across retries."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def range_partition_and_sort(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Range-partition and sort, adding `block` (partition ID) and `slot` (row ID). Materialize before using them."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.selectExpr(
        "*", "spark_partition_id() AS block", "monotonically_increasing_id() AS slot"
    )


def number_rows(
    sorted_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Assign 1-based row numbers per key without shuffling a key's rows into a single partition.

    `sorted_df` must be materialized in ordered blocks: `block` orders the blocks of a key, and `slot` is consecutive
    within each block. Only the block sizes are shuffled.
    """
    block_stats = sorted_df.groupBy(*keys, "block").agg(
        *named(first_slot="min(slot)", n_rows="count(*)")
    )
    rows_before = F.sum("n_rows").over(
        Window.partitionBy(*keys).orderBy("block")
    ) - col("n_rows")
    offsets = block_stats.select(
        *keys, "block", (rows_before - col("first_slot")).alias("shift")
    )
    numbered_df = sorted_df.join(
        broadcast_if_small(offsets), [*keys, "block"]
    ).withColumn(output_col, expr("slot + shift + 1"))
    return numbered_df.drop("block", "slot", "shift")
