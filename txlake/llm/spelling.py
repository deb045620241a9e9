"""Group spelling variants under their canonical form, using an inverted index of variable-length grams.

Every word is added to the posting lists of its grams (see `variable_grams`). A word at edit distance 1 appears on all
of those lists except the few that an edit can affect, and that bound is known for each word. Lists are merged as in
Sarawagi and Kirpal (2004): only the shortest are scanned, with a join, and each candidate is checked against the rest
using its signature. Candidates missing from few enough lists are verified by edit distance.

The result is exact regardless of the dictionary's contents. Candidates are filtered inside the join and never
shuffled. To mitigate skew, long posting lists are split into slices that are read by different tasks.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, regexp_extract_all

from txlake.functions.common import named
from txlake.llm.batches import apply_text_kernel, iter_slices, sanitize_text
from txlake.llm.variable_grams import (
    MAX_GRAM_LENGTH,
    MIN_GRAM_LENGTH,
    GramDecomposition,
    GramDictionary,
    count_substrings,
)
from txlake.operators.scaling import (
    broadcast_if_small,
    hint_sort_merge,
    repartition_if_small,
)
from txlake.sources.scratch import materialize, release, scratch_scope

LETTERS = r"A-Za-zÀ-ÿ"
WORDS_PER_SLICE = 1024

_GRAMS_SCHEMA = "struct<postings: array<bigint>, probes: array<bigint>, affected: bigint, signature: bigint, parity: bigint>"


def extract_letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` `LETTERS`, with A-Z lowercased.

    Texts are never truncated. Null and empty texts produce no rows, duplicate rows produce duplicate runs, and other
    columns are ignored.
    """
    runs = regexp_extract_all(
        sanitize_text(), lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    ascii_lower_sql = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_sql = (
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_sql}) AS word"
    )
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select("doc_id", explode(runs).alias("run")).selectExpr(
        "doc_id", word_sql
    )


def count_words(runs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return each distinct `word` that meets `min_length` and `min_count`, with its row count `n`."""
    counts = runs.groupBy("word").agg(*named(n="count(*)"))
    return counts.filter(f"IF(length(word) >= {min_length}, n >= {min_count}, false)")


def gram_dictionary(words: DataFrame, max_grams: int) -> GramDictionary:
    """Build a dictionary of frequent grams, using a count threshold that at most `max_grams` grams can exceed."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_substrings(part)
            for batch in batches
            for part in iter_slices(batch["word"])
            if len(part)
        )

    n_symbols = words.selectExpr("coalesce(sum(length(word) + 2L), 0)").first()[0]
    threshold = max(n_symbols * (MAX_GRAM_LENGTH - MIN_GRAM_LENGTH + 1) // max_grams, 1)
    counts = (
        words.select("word")
        .mapInArrow(count_grams, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(*named(n="sum(n)"))
    )
    frequent_grams = counts.filter(f"n > {threshold}").toArrow().sort_by("gram")
    return GramDictionary(*(column.to_numpy() for column in frequent_grams.columns))


def _decompose_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Add each word's grams for matching words of the same length (`own`) and one character shorter (`shorter`)."""
    dictionary_bc = words.sparkSession.sparkContext.broadcast(
        (dictionary.grams, dictionary.counts)
    )

    def build_grams_column(n_deleted: int) -> Column:
        def decompose(batch: pa.Array) -> pa.Array:
            grams = GramDecomposition(
                batch, GramDictionary(*dictionary_bc.value), n_deleted
            )
            fields = [
                grams.postings(),
                grams.probes(),
                grams.affected(),
                grams.signatures(),
                grams.parities(),
            ]
            return pa.StructArray.from_arrays(
                fields, ["postings", "probes", "affected", "signature", "parity"]
            )

        return apply_text_kernel(decompose, _GRAMS_SCHEMA, "word")

    decomposed = words.select(
        "*", *named(own=build_grams_column(0), shorter=build_grams_column(1))
    )
    return materialize(
        decomposed.withColumn("shorter", col("shorter").dropFields("postings"))
    )


def _one_edit_apart_sql() -> str:
    """Return a SQL predicate that checks whether `word` and `other` are one edit apart.

    Assumes that `other` differs from `word` and is `deleted` characters shorter. Spark's `levenshtein` takes quadratic
    time, so long words use a binary search for the first mismatch instead.
    """
    trial_length = "head + shiftleft(1, bit)"
    prefix_length = f"IF(left(word, {trial_length}) = left(other, {trial_length}), {trial_length}, head)"
    suffixes_match = "substr(word, head + 2) = substr(other, head + 2 - deleted)"
    binary_search = f"aggregate(sequence(29, 0), 0, (head, bit) -> {prefix_length}, head -> {suffixes_match})"
    return f"IF(octet_length(word) <= 256, levenshtein(word, other, 1) = 1, {binary_search})"


def find_one_edit_pairs(
    words: DataFrame, max_grams: int = 1 << 20, words_per_slice: int = WORDS_PER_SLICE
) -> DataFrame:
    """Return one row (`word`, `n`, `other`, `other_n`) per pair of words at edit distance 1.

    The input words must be distinct and non-empty.
    """
    words = repartition_if_small(words)
    decomposed = _decompose_words(words, gram_dictionary(words, max_grams))
    postings = decomposed.select(
        *named(
            other="word",
            other_n="n",
            other_signature="own.signature",
            other_parity="own.parity",
        ),
        explode("own.postings").alias("list_id"),
    )
    slice_counts = postings.groupBy("list_id").agg(
        *named(n_slices=f"ceil(count(*) / {words_per_slice})")
    )
    skewed_lists = broadcast_if_small(slice_counts.filter("n_slices > 1"))
    postings = postings.join(skewed_lists, "list_id", "left").selectExpr(
        *postings.columns, "pmod(xxhash64(other), nvl(n_slices, 1)) AS slice"
    )
    format_probe_columns = (
        "word, n, {0}.probes, {0}.affected, {0}.signature, {0}.parity".format
    )
    probes = (
        decomposed.selectExpr(
            f"stack(2, 0, {format_probe_columns('own')}, 1, {format_probe_columns('shorter')})"
            " AS (deleted, word, n, probes, affected, signature, parity)"
        )
        .selectExpr("* EXCEPT (probes)", "explode(probes) AS list_id")
        .join(skewed_lists, "list_id", "left")
        .withColumn("slice", expr("explode(sequence(0L, nvl(n_slices, 1) - 1))"))
    )
    match_condition = f"""
        CASE WHEN bit_count(signature & ~other_signature) > affected THEN false
             WHEN bit_count(parity ^ other_parity) > 2 - deleted THEN false
             WHEN deleted = 0 AND word >= other THEN false
             ELSE length(word) - length(other) = deleted AND {_one_edit_apart_sql()} END"""
    matches = probes.join(hint_sort_merge(postings), ["list_id", "slice"]).filter(
        match_condition
    )
    return matches.select("word", "n", "other", "other_n").distinct()


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve each chain of `form` references to its root by pointer jumping.

    Counts at least double at each link, so a chain has fewer than 64 links and needs at most 6 jumps.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not pointers.filter("moved").isEmpty():
        next_hops = hint_sort_merge(
            pointers.selectExpr("word AS root", "root AS further")
        )
        updated = pointers.join(next_hops, "root", "left")
        updated = updated.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        previous = pointers
        pointers = materialize(updated)
        release(previous)
    return pointers.drop("moved")


def group_variants(
    counts: DataFrame, max_grams: int = 1 << 20, words_per_slice: int = WORDS_PER_SLICE
) -> DataFrame:
    """Map each `word`, given its count `n`, to the more frequent `form` of which it is a likely misspelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` counts a word's
    neighbours. Its `form` is the most frequent neighbour if that neighbour's count `form_n` is at least twice `n`;
    otherwise both are null. Ties are broken by code-point order. `root` is the end of the chain of forms, or the word
    itself if it has no form.

    Counts of duplicate words are summed. Null and empty words, and those without a positive count, are dropped. Words
    are never truncated. Other columns are ignored, and empty input gives empty output. `max_grams` bounds the size of
    the broadcast dictionary; neither it nor `words_per_slice` affects the result.
    """
    if min(max_grams, words_per_slice) < 1:
        raise ValueError("The dictionary and the slices must have room.")
    with scratch_scope(counts.sparkSession) as keep:
        words = counts.groupBy(sanitize_text("word").alias("word")).agg(
            *named(n="bigint(sum(n))")
        )
        words = materialize(words.filter("IF(n > 0, word != '', false)"))
        symmetric_sql = (
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        neighbours = (
            find_one_edit_pairs(words, max_grams, words_per_slice)
            .selectExpr(symmetric_sql)
            .groupBy("word")
        )
        neighbours = neighbours.agg(
            *named(n_near="count(*)", best="min(struct(-other_n AS minus_n, other))")
        )
        if_frequent = "IF(-best.minus_n DIV 2 >= n, {}, NULL)".format
        form_cols = named(
            form=if_frequent("best.other"),
            n_near="nvl(n_near, 0)",
            form_n=if_frequent("-best.minus_n"),
        )
        forms = materialize(
            words.join(hint_sort_merge(neighbours), "word", "left").select(
                "word", "n", *form_cols
            )
        )
        with_roots = forms.join(
            hint_sort_merge(_resolve_root_forms(forms)), "word", "left"
        )
        return keep(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )
