"""Queries that run the corpus operators with production parameters, given a SparkSession and a data directory.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `conversations` (conv_id, turn, role, text).
"""

import hashlib
from collections.abc import Iterator
from importlib.resources import files
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from txlake.functions.common import named
from txlake.llm import (
    curve_search,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    pii,
    spelling,
    term_search,
    toxicity,
)
from txlake.llm.chat_windows import WindowBudget, format_sections
from txlake.llm.embedding_dedup import similar_vector_groups
from txlake.llm.encoders import load_encoder
from txlake.llm.minhash import MinHash
from txlake.llm.pii_patterns import PATTERN_KINDS
from txlake.llm.prefix_trie import build_prefix_trie
from txlake.llm.token_counts import ChunkedEncoder, count_tokens

MIX_RECIPE = mixing.MixConfig(weights=(3, 1, 2), total_ratio=1.5, max_copies=2)
TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 1024
NUM_NEIGHBOURS = 10
DUPLICATE_COSINE_THRESHOLD = 0.9
MIN_WORD_LENGTH = 5
MIN_WORD_COUNT = 3

# The same vocabulary in two formats. The rank file encodes faster and treats special tokens as ordinary text.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's end-of-text token, which the rank file encoder never emits.
PAD_ID = 50_256

IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"
IS_QUERY = "vec_id % 100 = 0"

# DuckDB reference implementations of some queries. They share no code with the operators; tests compare the results.
NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql/near_duplicate_groups.sql"
).read_text()
SIMILAR_VECTOR_GROUPS_SQL = (
    files(__package__) / "sql/similar_vector_groups.sql"
).read_text()
TOP_INNER_PRODUCTS_SQL = (files(__package__) / "sql/top_inner_products.sql").read_text()


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out third."""
    labels = read(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return toxicity.train_toxicity(read(spark, data_dir, "documents"), labels)


def remove_near_duplicate_lines(docs: DataFrame, drop_emptied: bool) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute `n_chars`."""
    return line_dedup.dedup_lines(docs, drop_emptied=drop_emptied).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and pack the tokens into padded batches."""
    return packing.pack_batches(docs, ChunkedEncoder(load_encoder(RANK_FILE)), PAD_ID)


def build_training_windows(conversations: DataFrame) -> DataFrame:
    """Split conversations into windows of the model's context length, with one row per section."""
    return format_sections(
        conversations,
        ChunkedEncoder(load_encoder(RANK_FILE)),
        WindowBudget(CONTEXT_TOKENS),
    )


def _hash_ending_conv_ids(ends: DataFrame) -> DataFrame:
    """Compute, per node, the SHA-256 of the sorted ids of the conversations that end there.

    Ids are serialized in chunks in parallel, then a single task streams each node's chunks through the hash.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if i else ids).encode())
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 4096):
            yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])

    id_list_expr = (
        "array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',')"
    )
    chunks = ends.groupBy("node", expr("conv_id >> 12 AS piece")).agg(
        *named(ids=id_list_expr)
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_chunks.mapInArrow(hash_partition, "node string, ends_sha256 string")


def find_shared_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the ids of the conversations that end there."""
    nodes, ends = build_prefix_trie(turns, conv_ids)
    return nodes.join(
        _hash_ending_conv_ids(ends).hint("merge"), "node", "left"
    ).selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def find_spelling_variants(letter_runs: DataFrame) -> DataFrame:
    """Group words from `spelling.extract_letter_runs` by canonical spelling, skipping short and rare words."""
    return spelling.group_variants(
        spelling.count_words(letter_runs, MIN_WORD_LENGTH, MIN_WORD_COUNT)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingle sets have a similarity of at least 0.85."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicates.near_duplicate_groups(
        read(spark, data_dir, "documents"), minhash
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), ChunkedEncoder(load_encoder(TOKENIZER_FILE))
    )
    n_bytes_expr = "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    return counts.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, including repeated copies."""
    plan = mixing.mix_plan(read(spark, data_dir, "documents"), MIX_RECIPE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = read(spark, data_dir, "embeddings")
    return curve_search.nearest_neighbours(
        embeddings, embeddings.filter(IS_QUERY), NUM_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, and whether it was held out of training."""
    scored = toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the top-k others by inner product after quantizing to steps of 1/1024."""
    quantized = term_search.quantize(read(spark, data_dir, "embeddings"))
    return term_search.top_inner_products(
        quantized, quantized.filter(IS_QUERY), NUM_NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines from all documents, keeping documents that become empty."""
    return remove_near_duplicate_lines(
        read(spark, data_dir, "documents"), drop_emptied=False
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into padded batches, with the length and origin of each sequence."""
    return packed(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, a digest of the matches, and all spans as kind:start:end."""
    docs = read(spark, data_dir, "documents")
    detections = pii.find_personal_data(
        docs.select("doc_id", "text"), pii.SpanFinder(pii.train_span_model(docs))
    )
    span_list_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(matched, s -> s.kind = '{kind}')))"
        for kind in PATTERN_KINDS
    }
    return detections.withColumn(
        "matched", expr("filter(spans, s -> s.by_pattern)")
    ).select(
        "doc_id",
        *named(
            **count_exprs,
            base_sha256=f"sha2({span_list_template.format('matched')}, 256)",
            spans=span_list_template.format("spans"),
        ),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the group's representative."""
    return similar_vector_groups(
        read(spark, data_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )
