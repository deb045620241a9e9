"""Near-duplicate line removal using a deletion-neighbourhood join (Bocek et al., 2007).

Two lines are within k edits if deleting at most k characters from each, at the same k positions, leaves the same
*variant*. Variants are hashed together with those positions to form the join key. Each line is then verified against
the earliest line of each of its variants, so a group is never expanded into all pairs.

A line has about as many variants as characters, and nearly all of them are unique. They are pruned block by block
before being generated: variants that differ only inside k blocks share the *context* outside those blocks, and if no
other line has that context, none of them can match. The content of the blocks, the *core*, is split recursively until
it is short. This pruning loses no matches, and keeps the work per line close to linear in its length.

Only DataFrame functions are used.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    least,
    left,
    length,
    levenshtein,
    lit,
    ltrim,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from txlake.functions.common import evaluate_once, named
from txlake.llm.documents import DOC_KEY_COLUMNS, document_key, deduplicate_by_key
from txlake.operators.scaling import hint_sort_merge
from txlake.sources.scratch import materialize, release, scratch_scope

SHORT_BLOCK_CHARS = 32
BLOCKS_PER_EDIT = 8


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(string.whitespace)) != ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position in the corpus (`place`) and its `line_hash`."""
    keyed_docs = docs.select(*document_key(), "text")
    lines = keyed_docs.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(_is_non_blank(col("line"))).select(
        struct(*DOC_KEY_COLUMNS, "line_no").alias("place"),
        "line",
        xxhash64("line").alias("line_hash"),
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of lines that have the same 128-bit hash as an earlier line."""
    hashed = materialize(
        lines.selectExpr("place", "line_hash", "xxhash64(1, line) AS second_hash")
    )
    groups = hashed.groupBy("line_hash", "second_hash").agg(
        *named(earliest="min(place)", n="count(*)")
    )
    duplicates = hashed.join(
        materialize(groups.filter("n > 1")), ["line_hash", "second_hash"]
    )
    return duplicates.filter("place > earliest").select("place")


def _init_cores(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per line and number of `deletions`, with the whole line as `core` and the variant `size`."""
    return (
        lines.selectExpr(
            "place",
            "line_hash",
            "line AS core",
            "length(line) AS size",
            "0L AS context",
        )
        .withColumn(
            "deletions", F.expr(f"explode(sequence(0, least({max_edits}, size)))")
        )
        .withColumn("size", F.expr("size - deletions"))
    )


def _split_cores_into_blocks(
    cores: DataFrame, max_edits: int, width: str, deletions_per_cut: int
) -> DataFrame:
    """Enumerate every way to select `max_edits` blocks of a variant and distribute the deletions among them.

    Each block covers `width` characters of the variant. The blocks form the new core, and the rest is hashed into the
    context.
    """
    initial_exprs = {
        "rest": "core",
        "core": "''",
        "ahead": "size",
        "size": "0",
        "owed": "deletions",
        "width": width,
    }
    splits = cores.withColumns(
        {name: F.expr(expr) for name, expr in initial_exprs.items()}
    )
    for remaining_cuts in reversed(range(max_edits)):
        min_deletions = f"greatest(owed - {remaining_cuts * deletions_per_cut}, 0)"
        max_deletions = f"least(owed, {deletions_per_cut})"
        block_offsets = (
            "sequence(0, greatest(ahead - least(width, 1), 0), greatest(width, 1))"
        )
        update_exprs = {
            "context": "xxhash64(context, ahead, skip, left(rest, skip))",
            "core": "concat(core, substr(rest, skip + 1, taken + deleted))",
            "rest": "substr(rest, skip + 1 + taken + deleted)",
            "size": "size + taken",
            "ahead": "ahead - skip - taken",
            "owed": "owed - deleted",
        }
        splits = (
            splits.withColumn("skip", F.expr(f"explode({block_offsets})"))
            .withColumn(
                "deleted",
                F.expr(
                    f"explode(sequence({min_deletions}, {max_deletions}))"
                    if remaining_cuts
                    else "owed"
                ),
            )
            .withColumn("taken", F.expr("least(width, ahead - skip)"))
            .withColumns({name: F.expr(expr) for name, expr in update_exprs.items()})
        )
    return splits.withColumn("context", xxhash64("context", "rest")).select(
        *cores.columns
    )


def _blocks(
    cores: DataFrame, max_edits: int, n_blocks: int, min_width: int
) -> DataFrame:
    width = (
        f"greatest(CAST((size + {n_blocks - 1}L) DIV {n_blocks} AS INT), {min_width})"
    )
    return _split_cores_into_blocks(
        cores, max_edits, width, deletions_per_cut=max_edits
    )


def _variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hashed join key for every deletion variant. A zero-width block holds at most one deleted character."""
    return _split_cores_into_blocks(
        cores, max_edits, "0", deletions_per_cut=1
    ).selectExpr("context AS variant", "place")


def _filter_shared_contexts(stored: DataFrame) -> DataFrame:
    contexts = stored.groupBy("context").agg(
        *named(shared="min(line_hash) != max(line_hash)")
    )
    return stored.join(
        materialize(contexts.filter("shared").select("context")), "context", "left_semi"
    )


def _find_candidates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence of each distinct line that shares one of `max_edits + 1` blocks with another line."""
    blocks = _blocks(_init_cores(lines, max_edits), max_edits, max_edits + 1, 1)
    contexts = materialize(blocks.select("context", "line_hash"))
    candidate_hashes = materialize(
        _filter_shared_contexts(contexts).select("line_hash").distinct()
    )
    release(contexts)
    candidates = (
        lines.join(candidate_hashes, "line_hash", "left_semi")
        .groupBy("line")
        .agg(F.min("place").alias("place"))
    )
    return materialize(candidates.withColumn("line_hash", xxhash64("line")))


def _common_affix_length(side: str, max_length: str) -> Column:
    """Binary-search the length of the common prefix (left side) or suffix (right side) of `line` and `other`."""
    next_length = "n + shiftleft(1, bit)"
    is_match = f"{next_length} <= {max_length} AND {side}(line, {next_length}) = {side}(other, {next_length})"
    return evaluate_once(
        F.expr(
            f"aggregate(sequence(30, 0), 0, (n, bit) -> IF({is_match}, {next_length}, n))"
        )
    )


def _filter_by_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Keep rows whose `line` and `other` are within `max_edits`. Common affixes cost no edits and are trimmed first."""
    trimmed = [
        F.expr(f"substr({column}, head + 1, length({column}) - head - tail)")
        for column in ("line", "other")
    ]
    return (
        pairs.withColumn("shorter", least(length("line"), length("other")))
        .withColumn("head", _common_affix_length("left", "shorter"))
        .withColumn("tail", _common_affix_length("right", "shorter - head"))
        .filter(levenshtein(*trimmed, max_edits) >= 0)
    )


def _verify_duplicates(
    variants: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the position and `n_chars` of each line within `max_edits` of an earlier line that shares a variant.

    A line that doesn't match its variant's earliest line (e.g. on a hash collision) is retried with the next earliest.
    """
    reference_lines = candidates.selectExpr("place AS earliest", "line AS other")
    round_results = []
    while not round_results or not variants.isEmpty():
        groups = variants.groupBy("variant").agg(
            *named(earliest="min(place)", n="count(*)")
        )
        later_occurrences = materialize(
            variants.join(materialize(groups.filter("n > 1")), "variant").filter(
                "place > earliest"
            )
        )
        pairs = later_occurrences.select("place", "earliest").distinct()
        pairs = pairs.join(hint_sort_merge(candidates), "place").join(
            hint_sort_merge(reference_lines), "earliest"
        )
        round_results.append(
            materialize(
                _filter_by_edit_distance(pairs, max_edits).selectExpr(
                    "place", "length(line) AS n_chars"
                )
            )
        )
        verified = reduce(DataFrame.union, round_results)
        unresolved_variants = later_occurrences.join(
            verified, "place", "left_anti"
        ).select("variant")
        variants = materialize(
            later_occurrences.join(unresolved_variants, "variant", "left_semi").select(
                "variant", "place"
            )
        )
    return verified


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    candidates = _find_candidates(lines, max_edits)
    cores = _init_cores(candidates, max_edits)
    max_core_length = candidates.selectExpr("coalesce(max(length(line)), 0)").first()[0]
    while max_core_length > SHORT_BLOCK_CHARS * max_edits:
        cores = _filter_shared_contexts(
            materialize(
                _blocks(
                    cores, max_edits, BLOCKS_PER_EDIT * max_edits, SHORT_BLOCK_CHARS
                )
            )
        )
        max_core_length = (
            math.ceil(max_core_length / (BLOCKS_PER_EDIT * max_edits)) * max_edits
        )
    return _verify_duplicates(
        materialize(_variants(cores, max_edits)), candidates, max_edits
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 0
) -> DataFrame:
    """Return the key of each document that has duplicate lines, with their zero-based line numbers as `repeated`."""
    if max_edits < 0:
        raise ValueError("The edit bound can't be negative.")
    with scratch_scope(docs.sparkSession) as keep:
        lines = _explode_lines(docs)
        duplicates = _find_exact_duplicates(lines)
        if max_edits:
            min_match_length = max(min_chars - max_edits, 0)
            eligible_lines = lines.filter(
                length(left("line", lit(min_match_length))) == min_match_length
            )
            duplicates = duplicates.union(
                _find_near_duplicates(eligible_lines, max_edits)
                .filter(f"n_chars >= {min_chars}")
                .select("place")
            )
        return keep(
            duplicates.select("place.*")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(collect_set("line_no").alias("repeated"))
        )


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 0, drop_emptied: bool = False
) -> DataFrame:
    """Remove the lines of `docs` that are within `max_edits` character edits of any earlier line in the corpus.

    Lines are split on LF and ordered by document, then by position; a removed line still counts as an earlier one.
    Blank lines are always kept. Every other line, regardless of length, is compared with all earlier non-blank lines.
    Set `min_chars` to preserve short items that differ by one character: lines under `min_chars` characters are then
    removed only if they are exact duplicates.
    With `drop_emptied`, a document is dropped if all of its non-blank lines were removed.

    Null and empty texts are unchanged. Documents are deduplicated by key. Other columns are preserved whatever their
    names, and empty input returns no rows. Each additional edit increases the cost several times over.
    """
    annotated = deduplicate_by_key(docs).join(
        find_duplicate_lines(docs, max_edits, min_chars), list(DOC_KEY_COLUMNS), "left"
    )
    annotated = annotated.withColumn(
        "lines", when(col("repeated").isNotNull(), split("row.text", "\n"))
    )
    if drop_emptied:
        annotated = annotated.filter(
            col("repeated").isNull()
            | (size(F.filter("lines", _is_non_blank)) > size("repeated"))
        )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), repeated), line_no -> lines[line_no])"
    )
    updated_row = col("row").withField(
        "text", coalesce(array_join(retained_lines, "\n"), "row.text")
    )
    return annotated.select(updated_row.alias("row")).select("row.*")
