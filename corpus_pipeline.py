"""Training corpus pipeline: filter, deduplicate, mix and pack raw documents into batches.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
return the `documents` columns and pass extra columns through unchanged, regardless of their names. No stage truncates
long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from txlake.llm import queries
from txlake.llm.mixing import mix_sources
from txlake.llm.near_duplicates import drop_near_duplicates
from txlake.llm.toxicity import drop_toxic
from txlake.sources.scratch import release, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`.

    Null and empty texts are kept. A score equal to the threshold counts as toxic. Duplicate rows are either all kept
    or all dropped.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that become empty as a result.

    Null and empty texts are kept. Among identical lines, the one with the smallest document ID is kept (nulls last).
    Duplicate rows are collapsed into one.
    """
    return queries.remove_near_duplicate_lines(docs, drop_emptied=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles).

    Null and empty texts never match and are kept. The document with the smallest ID is kept from each group (nulls
    last). Duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words. Copies keep their ID.

    Null and empty texts count as zero words, and a null source is treated as its own source. Duplicate rows are
    counted separately. Sampling and tie-breaking are hash-based, so results are deterministic.
    """
    return mix_sources(docs, queries.MIX_RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack all tokens into padded batches: `batch_id`, `input_ids`, `lengths` and `origins`.

    Null and empty texts produce no sequences, and long texts are split into several. Duplicate rows are packed
    separately. Sequences of equal length are ordered by hash, so results are deterministic.
    """
    return queries.packed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
