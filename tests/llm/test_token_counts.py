import base64
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers

from txlake.llm.encoders import load_encoder
from txlake.llm.token_counts import ChunkedEncoder, count_tokens, tokenize

TOKENIZER_FILES = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
    "byte_bpe_50k.tiktoken",
)
PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Synthetic fragments that exercise edge cases at chunk boundaries.
FRAGMENTS = (
    *(
        "the",
        " the",
        " Übung",
        " é",
        "é",
        "İ",
        "'",
        "ll",
        "'re",
        "12345",
        "!?",
        "漢字",
        "。",
        "😀",
        "\U0001f9ec",
        "▁",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "　",
        "\x00",
        "\x1c",
        "<|endoftext|>",
        "</s>",
    ),
    *("a" * 150, " " * 150),
)


def load_reference_encoder(name: str):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_reference_encoder(name):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 120))) for _ in range(150)]
    texts += [
        "",
        "a" * 5000,
        " " * 5000 + "x",
        "ab " * 2000,
        "x y " * 50 + "z" * 3000 + " x y" * 200,
    ]
    expected = list(map(load_reference_encoder(name), texts))
    encoder = load_encoder(name)
    for chunked in (
        ChunkedEncoder(encoder, 37, 4),
        ChunkedEncoder(encoder, 200, 60),
        ChunkedEncoder(encoder),
    ):
        assert [chunked.ids(text).tolist() for text in texts] == expected
        assert chunked.count(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(len, expected)
        )
    assert (
        ChunkedEncoder(encoder, 200, 60)
        .id_lists(pa.array(["skipped", *texts])[1:])
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [[], [""], ["", ""], [" ", "a", " ", " b", "\n", " c", " ", " ", "'", "s", " é"]],
)
def test_batch_encoding_does_not_merge_tokens_across_texts(encoder, texts):
    expected = list(map(load_reference_encoder(TOKENIZER_FILES[-1]), texts))
    for batch_encoder in (encoder, encoder.encoder):
        assert (
            batch_encoder.id_lists(pa.array(texts, pa.string())).to_pylist() == expected
        )


def test_repeated_word_is_encoded_once(monkeypatch):
    encoder = load_encoder(TOKENIZER_FILES[-1])
    encoded_texts = []
    original_id_array = encoder.id_array
    monkeypatch.setattr(
        encoder,
        "id_array",
        lambda text: encoded_texts.append(text) or original_id_array(text),
    )
    ChunkedEncoder(encoder).id_lists(
        pa.array(["Once" + " and again" * 10_000, "Once more and again"])
    )
    assert "".join(encoded_texts) == "Once and again more"


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_overlap_grows_only_when_no_splice_point_is_found(name, monkeypatch):
    encoder, chunk_lengths = load_encoder(name), []
    original_encode = encoder.encode
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda text: chunk_lengths.append(len(text)) or original_encode(text),
    )
    prose = "Plain words make many boundaries. " * 300
    ChunkedEncoder(encoder, 500, 100).ids(prose)
    assert max(chunk_lengths) == 600
    ChunkedEncoder(encoder, 500, 100).ids(prose + "a" * 1500 + prose)
    assert 1500 < max(chunk_lengths) < 4000


def test_counts_and_tokenizes_every_row(frame):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice<|endoftext|>")] * 2,
        (4, "é b " * 90_000),
    ]
    reference_encode = load_reference_encoder(TOKENIZER_FILES[0])
    encoder = ChunkedEncoder(load_encoder(TOKENIZER_FILES[0]))
    result = tokenize(
        count_tokens(frame(rows, clash=("n_tokens", "ids")), encoder), encoder
    )
    expected = [
        (*row, len(ids := reference_encode(row[1] or "")), "mine", ids) for row in rows
    ]
    assert list(map(tuple, result.collect())) == expected
    assert count_tokens(frame([]), encoder).collect() == []


@pytest.mark.parametrize(
    "text", ["a" * 1_200_000, " " * 1_200_000 + "x"], ids=["one word", "one gap"]
)
def test_tiktoken_encoder_handles_very_long_character_runs(encoder, text):
    assert encoder.count(pa.array([text]))[0].as_py() >= len(text) // 4


def test_peak_memory_for_large_text_stays_close_to_output_size(encoder):
    text = "several rather ordinary words " * 200_000
    texts = pa.array([text, "", "a short one"])
    tracemalloc.start()
    try:
        ids = encoder.id_lists(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == [encoder.encoder.ids(text) for text in texts.to_pylist()]
    assert peak_bytes < 2.5 * len(text)
