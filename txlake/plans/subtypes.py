"""Jobs that classify tumour samples by expression, and train and validate the gene-pair and random forest models."""

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import job
from txlake.operators import (
    expression,
    forest,
    forest_training,
    pair_models,
    pair_search,
    subtypes,
)
from txlake.session import run_concurrently
from txlake.sources.store import Load, open_store
from txlake.sources.tables import SCHEMAS, empty_table, read_table, read_tables


def _load_profiles_and_model(
    spark: SparkSession, data_dir: str, model_table: str
) -> tuple[DataFrame, DataFrame]:
    gene_results, model = read_tables(spark, data_dir, "gene_results", model_table)
    return expression.build_model_profiles(gene_results, model), model


def compute_subtype_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' scores and calls, and their consensus, for every sample with gene results."""
    return subtypes.classify(
        *read_tables(spark, data_dir, "gene_results", "pair_rules", "forest_nodes")
    )


@job
def expression_by_symbol(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one expression value per sample and gene symbol. Store per-sample counts of rows without a symbol."""
    gene_results = read_table(spark, data_dir, "gene_results")
    open_store(spark, out_dir).add(
        dropped_rows=expression.count_rows_without_symbol(gene_results)
    )
    return expression.get_expression_by_symbol(gene_results)


@job
def pair_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule coverage of each gene-pair model for each sample."""
    return pair_models.rule_coverage(
        *_load_profiles_and_model(spark, data_dir, "pair_rules")
    )


@job
def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample with each of the nine gene-pair models."""
    scored = pair_models.pair_scores(
        *_load_profiles_and_model(spark, data_dir, "pair_rules")
    )
    return scored.select("sample_id", "scores.*")


@job
def pair_subtype_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main subtype, subclass and grade with the gene-pair models."""
    scored = pair_models.pair_scores(
        *_load_profiles_and_model(spark, data_dir, "pair_rules")
    )
    return subtypes.with_pair_calls(scored).drop("scores")


@job
def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's gene-pair features for every sample."""
    return forest.forest_features(
        *_load_profiles_and_model(spark, data_dir, "forest_nodes")
    )


@job
def forest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's class probabilities and predicted subtype for every sample."""
    return subtypes.class_probabilities(
        subtypes.with_forest_call(
            *_load_profiles_and_model(spark, data_dir, "forest_nodes")
        )
    )


@job
def subtype_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' calls and their consensus. A subtype is only reported where the models agree."""
    return compute_subtype_calls(spark, data_dir).select(
        *(
            "sample_id",
            "forest_main",
            "forest_subtype",
            "pair_main",
            "pair_subtype",
            "grade",
        ),
        *("consensus_main", "consensus_subtype", "report_main", "report_subtype"),
    )


@job
def score_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score tables for each sample's report, with the highest scores flagged."""
    return subtypes.with_score_panels(
        compute_subtype_calls(spark, data_dir)
    ).selectExpr("sample_id", "inline_outer(panels)")


@job
def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for both models and their consensus against the pathologist's labels."""
    return subtypes.confusion(
        compute_subtype_calls(spark, data_dir), read_table(spark, data_dir, "libraries")
    )


@job
def train_pair_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_rules: int = pair_search.RULES_PER_MODEL,
) -> DataFrame:
    """Train the nine gene-pair models on the labelled samples, and store them as a `pair_rules` table."""
    gene_results, libraries = read_tables(spark, data_dir, "gene_results", "libraries")
    with open_store(spark, out_dir).new_load() as load:
        ranked_pairs = load.write(
            "ranked",
            pair_search.train_pair_models(
                expression.get_expression_by_symbol(gene_results), libraries, n_rules
            ),
        )
        load.write("pair_rules", pair_search.to_pair_rules(ranked_pairs))
    return ranked_pairs


def _save_forest(
    spark: SparkSession, load: Load, trained: forest_training.TrainedForest
) -> None:
    nodes = empty_table(spark, SCHEMAS["forest_nodes"])
    if trained.model is not None:
        trained.model.save(load.path("model"))
        nodes = forest_training.to_forest_nodes(
            spark.read.parquet(f"{load.path('model')}/data"), trained.gene_pairs
        )
    load.write("forest_nodes", nodes)


@job
def train_subtype_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a subtype random forest. Store the per-fold accuracy, the final model and its gene pairs."""
    trained = forest_training.train_forest(
        *read_tables(spark, data_dir, "gene_results", "libraries")
    )
    features = [(index, *pair) for index, pair in enumerate(trained.gene_pairs)]
    with open_store(spark, out_dir).new_load() as load:
        predictions, _, _ = run_concurrently(
            spark,
            lambda: load.write("predictions", trained.predictions),
            lambda: load.write(
                "gene_pairs",
                spark.createDataFrame(
                    features, "feature int, gene_a string, gene_b string"
                ),
            ),
            lambda: _save_forest(spark, load, trained),
        )
        load.write("fold_accuracy", forest_training.fold_accuracy(predictions))
    return predictions
