"""Fixtures for the corpus operator tests."""

import pytest

from txlake.llm.encoders import load_encoder
from txlake.llm.token_counts import ChunkedEncoder


@pytest.fixture
def frame(spark):
    """Factory that builds a DataFrame from rows. `clash` names extra columns to add, to test for name collisions."""

    def create_df(rows, schema="doc_id bigint, text string", clash=()):
        return spark.createDataFrame(rows, schema).selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in clash)
        )

    return create_df


@pytest.fixture(scope="session")
def encoder() -> ChunkedEncoder:
    return ChunkedEncoder(load_encoder("byte_bpe_50k.tiktoken"))
