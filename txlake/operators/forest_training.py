"""Train and cross-validate a subtype random forest on gene-pair features with Spark ML.

Feature selection and training for each fold use only the other folds. The pair search runs once for all folds.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, concat_ws, expr

from txlake.functions.common import evaluate_once, named, share_pct, sql_list
from txlake.operators.expression import get_expression_by_symbol, build_model_profiles
from txlake.operators.forest import CLASSES
from txlake.operators.pair_search import build_subtype_contrasts, find_top_scoring_pairs
from txlake.operators.scaling import broadcast_if_small
from txlake.operators.subtypes import labelled_samples
from txlake.session import run_concurrently
from txlake.sources.scratch import materialize

FOLDS = range(4)
NO_FOLD = -1
SAMPLES_PER_TASK = 20_000

GenePairs = list[tuple[str, str]]


@dataclass(frozen=True)
class ForestSettings:
    """The number of feature pairs selected per subtype contrast, and the random forest hyperparameters."""

    pairs_per_contrast: int = 20
    n_trees: int = 60
    max_depth: int = 7
    seed: int = 1


@dataclass(frozen=True)
class TrainedForest:
    """The final model trained on all samples, its feature pairs, and each sample's out-of-fold prediction."""

    model: RandomForestClassificationModel | None
    gene_pairs: GenePairs
    predictions: DataFrame


def _int_array_sql(numbers: Iterable[int]) -> str:
    return f"CAST(array({', '.join(map(str, numbers))}) AS ARRAY<INT>)"


def _select_feature_pairs(expression: DataFrame, n_pairs: int) -> DataFrame:
    """Select the feature pairs for each `held_out` fold and for the full dataset (`NO_FOLD`)."""

    def get_training_strata(labels: Iterable[str], held_out: int) -> set[str]:
        return {
            f"{fold}/{label}" for label in labels for fold in FOLDS if fold != held_out
        }

    contrasts = {
        f"{held_out}/{name}": (
            get_training_strata(positives, held_out),
            get_training_strata(negatives, held_out),
        )
        for held_out in (NO_FOLD, *FOLDS)
        for name, (positives, negatives) in build_subtype_contrasts().items()
    }
    stratified = expression.withColumn(
        "stratum", concat_ws("/", "fold", "subtype_label")
    )
    top_pairs = find_top_scoring_pairs(stratified, contrasts, n_pairs)
    return top_pairs.selectExpr(
        "CAST(substring_index(contrast, '/', 1) AS INT) AS held_out", "gene_a", "gene_b"
    )


def _with_pair_indicators(sample_profiles: DataFrame, pairs: GenePairs) -> DataFrame:
    """Replace `tpm` with `answers`, one indicator per pair: 1 if TPM(a) > TPM(b), 0 if not or if a gene is missing."""
    symbols = sorted({symbol for pair in pairs for symbol in pair})
    indices_a, indices_b = (
        _int_array_sql(symbols.index(pair[side]) for pair in pairs) for side in (0, 1)
    )
    tpm_values = expr(
        f"transform(CAST(array({sql_list(symbols)}) AS ARRAY<STRING>), symbol -> tpm[symbol])"
    )
    indicators = expr(
        f"zip_with({indices_a}, {indices_b}, (a, b) -> IF(values[a] > values[b], 1D, 0D))"
    )
    with_values = sample_profiles.withColumn("values", evaluate_once(tpm_values))
    return with_values.withColumn("answers", indicators).drop("tpm", "values")


def _with_features(
    samples: DataFrame, all_pairs: GenePairs, pairs: GenePairs
) -> DataFrame:
    """Add a `features` vector of the indicators for `pairs`. A constant is appended so the vector is never empty."""
    features_sql = f"transform({_int_array_sql(map(all_pairs.index, pairs))}, i -> answers[i]) || array(0D)"
    return samples.withColumn("features", array_to_vector(expr(features_sql)))


def _fit_forest(
    samples: DataFrame, n_samples: int, settings: ForestSettings
) -> RandomForestClassificationModel | None:
    """Fit a random forest, partitioning and sorting the rows deterministically so that training is reproducible."""
    if n_samples == 0:
        return None
    label = expr(f"array_position(array({sql_list(CLASSES)}), subtype_label) - 1D")
    training_df = (
        samples.select("sample_id", "features", "subtype_label")
        .repartition(ceil(n_samples / SAMPLES_PER_TASK), "sample_id")
        .sortWithinPartitions("sample_id")
        .select(
            "features",
            label.alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}},
            ),
        )
    )
    return RandomForestClassifier(
        numTrees=settings.n_trees, maxDepth=settings.max_depth, seed=settings.seed
    ).fit(training_df)


def _predict(
    samples: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    if model is None:
        prediction_cols = named(
            predicted="CAST(NULL AS STRING)", probability="CAST(NULL AS DOUBLE)"
        )
    else:
        samples = model.transform(samples)
        prediction_cols = named(
            predicted=f"array({sql_list(CLASSES)})[CAST(prediction AS INT)]",
            probability=array_max(vector_to_array(col("probability"))),
        )
    return samples.select("sample_id", "fold", "subtype_label", *prediction_cols)


def train_forest(
    gene_results: DataFrame,
    libraries: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> TrainedForest:
    """Train one forest per fold and a final one on all labelled samples. Folds are assigned by hashing `sample_id`."""
    fold = expr(f"CAST(conv(left(md5(sample_id), 1), 16, 10) AS INT) % {len(FOLDS)}")
    labels = broadcast_if_small(labelled_samples(libraries).withColumn("fold", fold))
    expression = get_expression_by_symbol(gene_results).join(labels, "sample_id")
    selected_pairs = materialize(
        _select_feature_pairs(expression, settings.pairs_per_contrast)
    )

    # Safe to collect to the driver: a fixed number of pairs per fold, and one count per fold.
    pair_rows = selected_pairs.collect()
    splits = (*FOLDS, NO_FOLD)
    pairs_by_split = {
        split: sorted({(a, b) for held_out, a, b in pair_rows if held_out == split})
        for split in splits
    }
    all_pairs = sorted({(a, b) for _, a, b in pair_rows})
    samples = materialize(
        _with_pair_indicators(
            build_model_profiles(gene_results, selected_pairs).join(
                labels, "sample_id"
            ),
            all_pairs,
        )
    )
    fold_sizes = dict(samples.groupBy("fold").count().collect())
    features_by_split = {
        split: _with_features(samples, all_pairs, pairs_by_split[split])
        for split in splits
    }

    def fit_excluding_fold(split: int) -> RandomForestClassificationModel | None:
        n_samples = sum(
            size for fold_id, size in fold_sizes.items() if fold_id != split
        )
        return _fit_forest(
            features_by_split[split].filter(f"fold != {split}"), n_samples, settings
        )

    *fold_models, final_model = run_concurrently(
        samples.sparkSession, *(partial(fit_excluding_fold, split) for split in splits)
    )
    fold_predictions = [
        _predict(features_by_split[split].filter(f"fold = {split}"), model)
        for split, model in zip(FOLDS, fold_models)
    ]
    return TrainedForest(
        final_model,
        pairs_by_split[NO_FOLD],
        reduce(DataFrame.unionByName, fold_predictions),
    )


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the classification accuracy of each fold."""
    n_correct_sql = "count_if(predicted = subtype_label)"
    metric_cols = named(
        n_samples="count(*)",
        n_correct=n_correct_sql,
        accuracy_pct=share_pct(n_correct_sql, "count(*)"),
    )
    return predictions.groupBy("fold").agg(*metric_cols)


def to_forest_nodes(saved_nodes: DataFrame, pairs: GenePairs) -> DataFrame:
    """Convert the node table of a saved Spark ML forest to the `forest_nodes` schema used for scoring."""
    genes_a, genes_b = (
        f"CAST(array({sql_list(pair[side] for pair in pairs)}) AS ARRAY<STRING>)"
        for side in (0, 1)
    )
    nodes = saved_nodes.selectExpr(
        "treeID",
        "nodeData.*",
        f"get({genes_a}, nodeData.split.featureIndex) AS gene_a",
        f"get({genes_b}, nodeData.split.featureIndex) AS gene_b",
    )
    class_probs_sql = "transform(impurityStats, n -> n / aggregate(impurityStats, 0D, (total, part) -> total + part))"
    return nodes.selectExpr(
        "CAST(treeID AS BIGINT) AS tree",
        "CAST(id AS BIGINT) AS node",
        "gene_a || '.' || gene_b AS feature",
        "gene_a",
        "gene_b",
        "CAST(nullif(leftChild, -1) AS BIGINT) AS left_node",
        "CAST(nullif(rightChild, -1) AS BIGINT) AS right_node",
        f"IF(leftChild = -1 AND array_max(impurityStats) > 0, {class_probs_sql}, NULL) AS probs",
    )
