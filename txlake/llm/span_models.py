"""Cache fitted span models as small Parquet tables keyed by their training examples, so each is trained only once."""

import hashlib
import inspect
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from txlake.llm import pii_segments, semi_crf
from txlake.llm.semi_crf import Example, SemiCrf
from txlake.sources.filesystem import create_marker, list_names
from txlake.sources.scratch import get_shared_folder

MODEL_FOLDER_SETTING = "spark.txlake.modelDir"

_MODEL_SCHEMA = "kinds array<string>, features array<bigint>, weights array<float>, transitions array<double>, plain_run int"


def save_model(spark: SparkSession, model: SemiCrf, path: str) -> None:
    """Write a model as a single-row Parquet table. `path` must not already exist."""
    row = {
        "kinds": model.kinds,
        "features": model.features.view(np.int64),
        "weights": model.weights.ravel(),
        "transitions": model.transitions.ravel(),
        "plain_run": model.plain_run,
    }
    spark.createDataFrame(pa.Table.from_pylist([row]), _MODEL_SCHEMA).write.parquet(
        path
    )


def load_model(spark: SparkSession, path: str) -> SemiCrf:
    """Load a model written by `save_model`. The round trip is lossless."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return SemiCrf(
        kinds=tuple(row.kinds),
        features=np.array(row.features, np.int64).view(np.uint64),
        weights=np.array(row.weights, np.float32).reshape(-1, len(row.kinds)),
        transitions=np.array(row.transitions).reshape(-1, len(row.kinds) + 1),
        plain_run=row.plain_run,
    )


def load_or_fit_model(spark: SparkSession, examples: Sequence[Example]) -> SemiCrf:
    """Load the cached model for these examples and this training code, or fit and cache one with `SemiCrf.fit`.

    Models are stored in the folder configured by `MODEL_FOLDER_SETTING`, which defaults to the shared folder. A model
    is committed only once its completion marker exists, so interrupted writes and concurrent training are safe.
    """
    cache_key = repr(
        (list(examples), inspect.getsource(semi_crf), inspect.getsource(pii_segments))
    )
    root_dir = (
        spark.conf.get(MODEL_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/txlake-models"
    )
    model_dir = f"{root_dir}/spans-{hashlib.sha256(cache_key.encode()).hexdigest()}"
    if completed_builds := list_names(spark, f"{model_dir}/complete"):
        return load_model(spark, f"{model_dir}/{min(completed_builds)}")
    model = SemiCrf.fit(examples)
    build_id = uuid.uuid4().hex
    save_model(spark, model, f"{model_dir}/{build_id}")
    create_marker(spark, f"{model_dir}/complete/{build_id}")
    return model
