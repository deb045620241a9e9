from dataclasses import astuple

import numpy as np
import pytest

from txlake.llm import span_models
from txlake.llm.pii_examples import generate_surrogate_examples
from txlake.llm.semi_crf import SemiCrf
from txlake.llm.span_models import MODEL_FOLDER_SETTING, load_or_fit_model


@pytest.fixture
def fits(settings, tmp_path, monkeypatch) -> list:
    """Point the session at an empty model directory and record the examples passed to each `SemiCrf.fit` call."""
    settings({MODEL_FOLDER_SETTING: str(tmp_path)})
    calls, original_fit = [], SemiCrf.fit
    monkeypatch.setattr(
        SemiCrf,
        "fit",
        lambda examples: calls.append(examples) or original_fit(examples),
    )
    return calls


def test_model_is_cached_per_training_set_and_round_trips_exactly(spark, fits):
    fitted_model, cached_model = (
        load_or_fit_model(spark, generate_surrogate_examples(n_examples=50))
        for _ in range(2)
    )
    assert len(fits) == 1
    for fitted_field, cached_field in zip(astuple(fitted_model), astuple(cached_model)):
        np.testing.assert_array_equal(cached_field, fitted_field, strict=True)
    load_or_fit_model(spark, generate_surrogate_examples(n_examples=51))
    assert len(fits) == 2


def test_model_without_completion_marker_is_refitted(spark, fits, monkeypatch):
    def raise_os_error(*_):
        raise OSError("made-up crash")

    examples = generate_surrogate_examples(n_examples=50)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(span_models, "create_marker", raise_os_error)
        load_or_fit_model(spark, examples)
    assert load_or_fit_model(spark, examples).kinds and len(fits) == 2
