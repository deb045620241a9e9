"""Resample sources to target weights using pivotal sampling (Deville and Tillé, 1998).

All documents in a source have the same expected number of copies. Each gets the integer part, and the fractional part
becomes a residual (`stake`), measured in words, towards one extra copy. A pivotal step randomly moves words between
two residuals until one is zero or covers a full copy, with probabilities that preserve both expectations. The
undecided residual carries over to the next step. Steps run as a tree aggregation with about `fan_in` residuals per
node, so no single task has to process an entire source.

Pivotal steps preserve each source's total. Only the final residual is rounded, to the nearest whole copy, so a source
misses its target by at most half a document. The implementation uses only DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from txlake.functions.common import named
from txlake.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    deduplicate_by_key,
    repeat_rows,
    word_count,
)
from txlake.operators.scaling import broadcast_if_small
from txlake.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class MixConfig:
    """Target composition of a data mix.

    `weights` maps each source, which may be None, to its weight; unlisted sources are excluded. If it is a sequence,
    weights are assigned to sources in code point order, nulls last, cycling as needed. The total word budget is
    `total_ratio` times the corpus word count. Each source is capped at `max_copies` times its own word count, and any
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_ratio: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*values, self.total_ratio, self.max_copies) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers can be negative."
            )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        entries = [
            item
            for entry in config.weights.items()
            if entry[0] is not None
            for item in entry
        ]
        mapped_weight = create_map(*map(lit, entries)).cast("map<string, double>")[
            col("origin.source")
        ]
        null_source_weight = when(
            col("origin.source").isNull(), float(config.weights.get(None, 0))
        )
        return coalesce(mapped_weight, null_source_weight, lit(0.0))
    source_index = (
        row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1
    )
    return lit([float(weight) for weight in config.weights])[
        source_index % len(config.weights)
    ]


def _add_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    With sources sorted by how soon they reach their cap, the level is the maximum of remaining words per unit of
    remaining weight.
    """
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    saturation_order = Window.orderBy(
        try_divide("room", "weight").asc_nulls_last(), "origin"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = config.total_ratio * F.sum("source_size").over(
        all_rows
    ) - zeroifnull(F.sum("room").over(preceding_rows))
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    return (
        sources.withColumns(
            {
                "weight": _source_weight(config),
                "room": col("source_size") * float(config.max_copies),
            }
        )
        .withColumn(
            "level",
            when(col("weight") > 0, try_divide(remaining_words, remaining_weight)),
        )
        .withColumn(
            "target",
            least("room", col("weight") * zeroifnull(F.max("level").over(all_rows))),
        )
        .select(*sources.columns, "target")
    )


def _pivotal_sampling_step(state: Column, challenger: Column) -> Column:
    """Merge one residual into the state: the undecided residual (`open`) and the documents selected so far (`won`)."""
    pivot = state["open"]
    total_residual = pivot["stake"] + challenger["stake"]
    upper = least(pivot["size"], total_residual)
    lower = greatest(total_residual - challenger["size"], lit(0.0))
    pivot_receives = challenger["draw"] * (upper - lower) < pivot["stake"] - lower
    receiver = when(pivot_receives, pivot).otherwise(challenger)
    donor = when(pivot_receives, challenger).otherwise(pivot)
    selected_state = struct(
        donor.withField("stake", total_residual - receiver["size"]).alias("open"),
        array_append(state["won"], receiver["document"]).alias("won"),
    )
    carried_state = struct(
        receiver.withField("stake", total_residual).alias("open"),
        state["won"].alias("won"),
    )
    return when(total_residual >= receiver["size"], selected_state).otherwise(
        carried_state
    )


def _sample_extra_copies(
    residuals: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the `origin` and key of documents selected for an extra copy, tree-aggregating from the leaves (`node`)."""
    selected_dfs, n_nodes = [], n_leaves
    while n_nodes:
        draw = (
            shiftrightunsigned(
                xxhash64(lit(seed), lit(len(selected_dfs)), "origin", "document"), 11
            )
            / 2.0**53
        )
        entries = sort_array(
            collect_list(struct("document", "size", "stake", draw.alias("draw")))
        )
        empty_selection = array().cast(
            f"array<{residuals.schema['document'].dataType.simpleString()}>"
        )
        initial_state = struct(
            get("entries", 0).alias("open"), empty_selection.alias("won")
        )
        outcome = aggregate(
            F.slice("entries", 2, size("entries")),
            initial_state,
            _pivotal_sampling_step,
        )
        nodes = residuals.groupBy("origin", "node").agg(entries.alias("entries"))
        nodes = materialize(nodes.select("origin", "node", outcome.alias("outcome")))
        selected_dfs.append(nodes.selectExpr("origin", "inline(outcome.won)"))
        residuals = nodes.selectExpr(
            "origin", f"node DIV {fan_in} AS node", "outcome.open.*"
        )
        n_nodes = 0 if n_nodes == 1 else -(-n_nodes // fan_in)
    return reduce(
        DataFrame.union,
        selected_dfs,
        residuals.filter("2 * stake >= size").select("origin", "document.*"),
    )


def _compute_copy_counts(docs: DataFrame, config: MixConfig, fan_in: int) -> DataFrame:
    """Return the input row count (`n_rows`) and total output `copies` for each document and source."""
    if fan_in < 2:
        raise ValueError("A node must hold at least two stakes.")
    with scratch_scope(docs.sparkSession) as persist_result:
        doc_sizes = docs.select(
            _source_join_key(), *document_key(), "doc_id", word_count().alias("size")
        )
        doc_sizes = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(*named(n_rows="count(*)"))
        )
        source_aggs = named(
            source_size="sum(size * n_rows)", n_leaves=f"ceil(count(*) / {fan_in})"
        )
        sources = materialize(
            _add_source_targets(doc_sizes.groupBy("origin").agg(*source_aggs), config)
        )
        expected_copies = doc_sizes.join(
            broadcast_if_small(sources), "origin"
        ).withColumn("due", expr("IF(size = 0, 0D, n_rows * (target / source_size))"))
        residuals = expected_copies.filter("due > floor(due)").select(
            "origin",
            "size",
            struct(*DOC_KEY_COLUMNS).alias("document"),
            pmod(xxhash64(lit(config.seed), *DOC_KEY_COLUMNS), "n_leaves").alias(
                "node"
            ),
            expr("(due - floor(due)) * size AS stake"),
        )
        n_leaves = sources.selectExpr("coalesce(max(n_leaves), 1)").first()[0]
        extra_copies = _sample_extra_copies(
            residuals, n_leaves, fan_in, config.seed
        ).withColumn("extra", lit(1))
        with_extras = expected_copies.join(
            extra_copies, ["origin", *DOC_KEY_COLUMNS], "left"
        )
        return persist_result(
            with_extras.selectExpr(
                *doc_sizes.columns,
                "source_size",
                "target",
                "floor(due) + nvl(extra, 0) AS copies",
            )
        )


def mix_plan(docs: DataFrame, config: MixConfig, fan_in: int = 64) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and `copies` for each row.

    A null source is treated as a separate source. Null and blank texts have size 0 and get no copies; long texts are
    counted in full. Duplicate rows count towards their source and split their document's copies evenly. Other columns
    are ignored, and empty input returns no rows. Sampling is hash-based, so results are deterministic regardless of
    row order and partitioning.
    """
    rows = repeat_rows(_compute_copy_counts(docs, config, fan_in), "n_rows", "row_no")
    copies_expr = "copies DIV n_rows + IF(row_no < copies % n_rows, 1, 0) AS copies"
    return rows.selectExpr(
        "doc_id", "origin.source", "size", "source_size", "target", copies_expr
    )


def mix_sources(docs: DataFrame, config: MixConfig, fan_in: int = 64) -> DataFrame:
    """Return the resampled corpus, repeating each document, with all its columns, as specified by `mix_plan`."""
    copy_counts = _compute_copy_counts(docs, config, fan_in).filter("copies > 0")
    return repeat_rows(
        deduplicate_by_key(docs, _source_join_key()).join(
            copy_counts, ["origin", *DOC_KEY_COLUMNS]
        ),
        "copies",
        "copy",
    ).select("row.*")
