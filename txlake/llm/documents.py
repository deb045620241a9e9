"""Shared helpers for document operators, whose input has `doc_id`, `text` and any number of other columns.

Ids may be null or non-unique, so a document is keyed by its id and a hash of its text. Rows that match on both are
duplicates. Documents are ordered by id, nulls last, and then by that hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_count,
    row_number,
    struct,
    to_json,
)

from txlake.functions.common import named

DOC_KEY_COLUMNS = ("doc_order", "doc_hash")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_PER_CHUNK = 4096


def document_key() -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`. They are never null."""
    return named(
        doc_order=f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1})",
        doc_hash="xxhash64(doc_id IS NULL, text IS NULL, text)",
    )


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def deduplicate_by_key(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Deduplicate on `extra_keys` and `DOC_KEY_COLUMNS`, returning the keys and the original row as a `row` struct.

    Nesting the row prevents name collisions with an operator's own columns. The retained row is chosen
    deterministically, and each task drops its local duplicates before the shuffle.
    """
    metadata = struct("*").withField("text", lit(0))
    keyed_df = docs.select(
        *extra_keys,
        *document_key(),
        struct("*").alias("row"),
        to_json(metadata).alias("rest"),
    )
    dedup_window = Window.partitionBy(*keyed_df.columns[:-2]).orderBy("rest")
    return (
        keyed_df.withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .drop("repeat", "rest")
    )


def downsample_by_hash(df: DataFrame, size: int, hash_col: Column) -> DataFrame:
    """Keep roughly the `2 * size` rows with the lowest 64-bit `hash_col`, or all rows if there are fewer.

    A limit alone would collect `size` rows from every partition, so its cost would grow with the table.
    """
    return df.filter(hash_col / 2.0**64 + 0.5 <= (2 * size + 100) / max(df.count(), 1))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times with a 0-based `index_col`, exploding in chunks to avoid one large array."""
    return (
        df.filter(f"{count_col} > 0")
        .withColumn(
            index_col,
            expr(f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK}))"),
        )
        .withColumn(
            index_col,
            expr(
                f"explode(sequence({index_col}, least({index_col} + {_COPIES_PER_CHUNK}, {count_col}) - 1))"
            ),
        )
    )
