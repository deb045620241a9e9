"""Exact search for top-scoring gene pairs (Geman et al., 2004), and training of the pair models based on it.

The full set of pairs is never materialized as rows. Symbols are hash-partitioned into blocks and samples into shards.
For one tile (a pair of blocks) and one shard, a task counts the samples in which each gene exceeds each other gene.
The counts are summed across shards, and only each tile's top pairs are kept for the final ranking. Memory per task
is independent of the number of samples and genes.
"""

from collections.abc import Collection, Iterator, Mapping
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_distinct, desc, expr, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from txlake.functions.common import named, sql_list
from txlake.operators.forest import CLASSES
from txlake.operators.scaling import broadcast_if_small
from txlake.operators.subtypes import MAIN_CLASSES, URO_CLASSES
from txlake.session import run_concurrently
from txlake.sources.scratch import materialize

SYMBOLS_PER_BLOCK = 512
SAMPLES_PER_SHARD = 4096
RULES_PER_MODEL = 25

# A contrast compares two groups of sample strata: (positives, negatives).
Contrast = tuple[Collection[str], Collection[str]]

_PARTIAL_MARGINS_SCHEMA = pa.schema(
    {
        "block_a": pa.int32(),
        "block_b": pa.int32(),
        "contrast": pa.string(),
        "genes_a": pa.list_(pa.string()),
        "genes_b": pa.list_(pa.string()),
        "margins": pa.binary(),
    }
)
_PAIRS_SCHEMA = pa.schema(
    {
        "contrast": pa.string(),
        "gene_a": pa.string(),
        "gene_b": pa.string(),
        "score": pa.float64(),
    }
)


def _sorted_symbols(symbol_lists: pa.ChunkedArray) -> pa.Array:
    return pc.unique(pc.list_flatten(symbol_lists)).sort()


def _build_block_matrix(
    rows: pa.Table, block: int, sample_ids: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return a block's symbols and its sample-by-symbol expression matrix, with NaN for missing values."""
    rows = rows.filter(pc.field("block") == block).combine_chunks()
    symbols = _sorted_symbols(rows["symbols"])
    matrix = np.full((len(sample_ids), len(symbols)), np.nan)
    sample_indices = np.repeat(
        pc.index_in(rows["sample_id"], sample_ids).to_numpy(),
        pc.list_value_length(rows["symbols"]),
    )
    matrix[sample_indices, pc.index_in(pc.list_flatten(rows["symbols"]), symbols)] = (
        pc.list_flatten(rows["tpms"])
    )
    return symbols, matrix


def _compute_partial_margins(
    rows: pa.Table, blocks: tuple[int, int], strata: list[str], weights: Mapping
) -> Iterator[dict]:
    """Yield weighted counts of this shard's samples where gene A exceeds gene B, per block ordering and contrast."""
    samples = rows.group_by(["sample_id", "stratum"]).aggregate([]).combine_chunks()
    stratum_indices = pc.index_in(samples["stratum"], pa.array(strata)).to_numpy()
    matrices = {
        block: _build_block_matrix(rows, block, samples["sample_id"].chunk(0))
        for block in set(blocks)
    }
    for block_a, block_b in {blocks, blocks[::-1]}:
        (genes_a, values_a), (genes_b, values_b) = matrices[block_a], matrices[block_b]
        greater_counts = np.zeros((len(strata), len(genes_a), len(genes_b)), np.int32)
        for stratum_index, row_a, row_b in zip(stratum_indices, values_a, values_b):
            greater_counts[stratum_index] += row_a[:, None] > row_b
        tile = {
            "block_a": block_a,
            "block_b": block_b,
            "genes_a": genes_a.to_pylist(),
            "genes_b": genes_b.to_pylist(),
        }
        for contrast, weight in weights.items():
            yield {
                **tile,
                "contrast": contrast,
                "margins": np.einsum("s,sab->ab", weight, greater_counts).tobytes(),
            }


def _select_top_tile_pairs(
    partials: pa.Table, n_pairs: int
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Sum margins across shards and return the top `n_pairs` positive ones, breaking ties by ascending symbol."""
    genes_a = _sorted_symbols(partials["genes_a"])
    genes_b = _sorted_symbols(partials["genes_b"])
    total_margins = np.zeros((len(genes_a), len(genes_b)), np.int64)
    for shard_genes_a, shard_genes_b, margins in zip(
        partials["genes_a"], partials["genes_b"], partials["margins"]
    ):
        indices = np.ix_(
            pc.index_in(shard_genes_a.values, genes_a).to_numpy(),
            pc.index_in(shard_genes_b.values, genes_b).to_numpy(),
        )
        total_margins[indices] += np.frombuffer(margins.as_buffer(), np.int64).reshape(
            len(shard_genes_a), len(shard_genes_b)
        )
    positive_indices = np.flatnonzero(total_margins > 0)
    top_indices = positive_indices[
        np.argsort(-total_margins.flat[positive_indices], kind="stable")[:n_pairs]
    ]
    index_a, index_b = np.divmod(top_indices, max(len(genes_b), 1))
    return (
        genes_a.take(index_a),
        genes_b.take(index_b),
        total_margins.ravel()[top_indices],
    )


def find_top_scoring_pairs(
    expression: DataFrame,
    contrasts: Mapping[str, Contrast],
    n_pairs: int,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
    samples_per_shard: int = SAMPLES_PER_SHARD,
) -> DataFrame:
    """Return the `n_pairs` ordered pairs with the highest positive `score` per contrast, ranked by `rule_no`.

    `expression` must have `sample_id`, the sample's `stratum`, `symbol` and `tpm`. A pair's score is the fraction of
    positives in which `gene_a` exceeds `gene_b`, minus the same fraction of negatives. Scores are accumulated as
    integers, so comparisons are exact.
    """
    expression = materialize(expression.select("sample_id", "stratum", "symbol", "tpm"))
    # Strata are combinations of a few labels, so their sizes are safe to collect to the driver.
    stratum_sizes, n_symbols = run_concurrently(
        expression.sparkSession,
        lambda: dict(
            expression.groupBy("stratum").agg(count_distinct("sample_id")).collect()
        ),
        expression.select("symbol").distinct().count,
    )
    strata = sorted(stratum_sizes)
    weights, divisors = {}, {}
    for name, (positives, negatives) in contrasts.items():
        n_positive, n_negative = (
            sum(stratum_sizes.get(stratum, 0) for stratum in group)
            for group in (positives, negatives)
        )
        if n_positive and n_negative:
            weights[name] = np.array(
                [
                    n_negative * (s in positives) - n_positive * (s in negatives)
                    for s in strata
                ]
            )
            divisors[name] = n_positive * n_negative
    n_blocks = ceil(max(n_symbols, 1) / symbols_per_block)
    n_shards = ceil(max(sum(stratum_sizes.values()), 1) / samples_per_shard)

    def compute_shard_margins(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in _compute_partial_margins(
            pa.Table.from_batches(batches),
            (key[0].as_py(), key[1].as_py()),
            strata,
            weights,
        ):
            yield pa.RecordBatch.from_pylist([row], _PARTIAL_MARGINS_SCHEMA)

    def select_top_pairs(partials: pa.Table) -> pa.Table:
        contrast = partials["contrast"][0]
        gene_a, gene_b, margins = _select_top_tile_pairs(partials, n_pairs)
        scores = margins / divisors[contrast.as_py()]
        return pa.table(
            [pa.repeat(contrast, len(scores)), gene_a, gene_b, scores],
            schema=_PAIRS_SCHEMA,
        )

    tiles = (
        expression.groupBy(
            "sample_id", "stratum", expr(f"pmod(hash(symbol), {n_blocks}) AS block")
        )
        .agg(*named(genes="collect_list(struct(symbol, tpm))"))
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
        .selectExpr(
            *(
                "sample_id",
                "stratum",
                "block",
                "genes.symbol AS symbols",
                "genes.tpm AS tpms",
            ),
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            f"pmod(hash(sample_id), {n_shards}) AS shard",
        )
    )
    partials = tiles.groupBy("low", "high", "shard").applyInArrow(
        compute_shard_margins, from_arrow_schema(_PARTIAL_MARGINS_SCHEMA)
    )
    candidates = partials.groupBy("block_a", "block_b", "contrast").applyInArrow(
        select_top_pairs, from_arrow_schema(_PAIRS_SCHEMA)
    )
    rule_no = row_number().over(
        Window.partitionBy("contrast").orderBy(desc("score"), "gene_a", "gene_b")
    )
    ranked = candidates.select(
        "contrast", rule_no.alias("rule_no"), "gene_a", "gene_b", "score"
    )
    return ranked.where(f"rule_no <= {n_pairs}")


def build_subtype_contrasts() -> dict[str, Contrast]:
    """Return each subtype model's positive and negative classes: one-vs-rest among main types, or within Uro."""
    classes_by_main_type = {
        name: set(URO_CLASSES) if name == "Uro" else {name} for name in MAIN_CLASSES
    }
    return {
        **{
            name: (classes, set(CLASSES) - classes)
            for name, classes in classes_by_main_type.items()
        },
        **{name: ({name}, set(URO_CLASSES) - {name}) for name in URO_CLASSES},
    }


def train_pair_models(
    expression: DataFrame, libraries: DataFrame, n_rules: int = RULES_PER_MODEL
) -> DataFrame:
    """Return the top `n_rules` pairs for each of the eight subtype models and for the grade model."""
    grades = ("true", "false", "none")

    def build_strata(
        subtype_labels: Collection[str], grade_labels: Collection[str]
    ) -> set[str]:
        return {
            f"{label}/{grade}" for label, grade in product(subtype_labels, grade_labels)
        }

    contrasts = {
        name: tuple(build_strata(group, grades) for group in groups)
        for name, groups in build_subtype_contrasts().items()
    }
    contrasts["Grade"] = (
        build_strata([*CLASSES, "none"], ["true"]),
        build_strata([*CLASSES, "none"], ["false"]),
    )
    label_sql = f"IF(subtype_label IN ({sql_list(CLASSES)}), subtype_label, 'none')"
    stratum_sql = (
        f"{label_sql} || '/' || coalesce(CAST(grade3_label AS STRING), 'none')"
    )
    labelled = expression.join(
        broadcast_if_small(
            libraries.selectExpr("sample_id", f"{stratum_sql} AS stratum")
        ),
        "sample_id",
    )
    return find_top_scoring_pairs(labelled, contrasts, n_rules).withColumnRenamed(
        "contrast", "classifier"
    )


def to_pair_rules(trained_pairs: DataFrame) -> DataFrame:
    """Convert trained pairs to the schema of the `pair_rules` table."""
    models = [*build_subtype_contrasts(), "Grade"]
    rule_id_sql = f"(rule_no - 1) * {len(models)} + array_position(array({sql_list(models)}), classifier)"
    return trained_pairs.selectExpr(
        f"{rule_id_sql} AS rule_id", "classifier", "gene_a", "gene_b", "score"
    )
