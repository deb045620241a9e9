"""A common interface to the tokenizer libraries. No encoder adds special tokens, truncates or pads.

In addition to token ids, an encoder reports a text's *boundaries*: offsets that no merge can cross, so the tokens on
one side don't depend on how the text on the other side is merged.
"""

import base64
import json
import os
from abc import ABC, abstractmethod
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers

from txlake.llm.batches import MemoizedFunction

# Pre-tokenization pattern for byte-level vocabularies. Long runs are matched without backtracking: the first group has
# no look-ahead, so it compiles to a single finite automaton.
BYTE_LEVEL_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{1000}(?=\s\s))*+\s+(?!\S)|\s"
TOKEN_IDS_TYPE = pa.large_list(pa.int32())
_TEXTS_PER_CALL = 1024


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.large_string())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _word_start_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, of spaces before a visible character (pre-token starts)."""
    # Printable ASCII, and the UTF-8 lead bytes of U+00C0 to U+0FFF, a range that contains no whitespace.
    is_visible = ((text_bytes > 0x20) & (text_bytes < 0x7F)) | (
        (text_bytes >= 0xC3) & (text_bytes <= 0xE0)
    )
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[:-2] = (text_bytes[:-1] == 0x20) & is_visible[1:]
    return is_word_start


def _split_byte_level_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Implement `Encoder.words` for byte-level vocabularies."""
    text_bytes, text_offsets = _get_bytes_and_offsets(texts)
    is_boundary = _word_start_mask(text_bytes)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


class EncodedText(NamedTuple):
    """A text's token `ids`, its `boundaries` in code points, and the number of `tokens_before` each boundary."""

    ids: np.ndarray
    boundaries: np.ndarray
    tokens_before: np.ndarray


class Encoder(ABC):
    """A tokenizer that is serialized with each task, so executors don't need a copy of its vocabulary file."""

    special_strings: tuple[str, ...] = ()

    @abstractmethod
    def ids(self, text: str) -> list[int]:
        """Encode the whole text in one call and return its token ids."""

    @abstractmethod
    def encode(self, text: str) -> EncodedText:
        """Return the same token ids as `ids`, along with the text's boundaries."""

    def id_array(self, text: str) -> np.ndarray:
        """Return the token ids as a NumPy array."""
        return np.array(self.ids(text), np.int32)

    def id_lists(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as an Arrow list array."""
        return pa.array(
            [self.id_array(text) for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return segments that can be encoded independently, and each text's offset into them plus the end offset."""
        return texts, np.arange(len(texts) + 1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.fromiter(
            (len(self.ids(text)) for text in texts.to_pylist()), np.int64
        )


class HuggingFaceEncoder(Encoder):
    """Encoder for a `tokenizers` file. Pre-tokens are encoded independently, so each one starts at a boundary."""

    def __init__(self, content: bytes):
        config = json.loads(content) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.special_strings = tuple(token["content"] for token in added_tokens)
        self._splits_before_spaces = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and not config["normalizer"]
            and not any(
                " " in token["content"] or token["rstrip"] for token in added_tokens
            )
        )
        self._count_words = MemoizedFunction(self._count_each)

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        boundary_indices = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        )
        offsets = encoding.offsets
        return EncodedText(
            np.array(encoding.ids, np.int32),
            np.array([offsets[i][0] for i in boundary_indices], np.int64),
            boundary_indices,
        )

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counts = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            counts.extend(
                map(
                    len,
                    self._tokenizer.encode_batch_fast(batch, add_special_tokens=False),
                )
            )
        return np.array(counts, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        A space before a visible character always starts a byte-level pre-token, so counts can be cached per word.
        """
        if not self._splits_before_spaces:
            return self._count_each(texts)
        words, text_offsets = _split_byte_level_words(texts)
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(self._count_words(words))]
        ).astype(np.int64)
        return np.diff(cumulative_counts[text_offsets])


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model. A boundary lies between two characters that are not adjacent in any piece."""

    def __init__(self, content: bytes):
        model = self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not model.is_byte(piece_id)
        ]
        self._joined = np.unique(self._neighbours("\0".join(pieces)))

    @staticmethod
    def _neighbours(text: str) -> np.ndarray:
        code_points = np.frombuffer(
            text.replace(" ", "▁").encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        return code_points[:-1] << 32 | code_points[1:]

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def encode(self, text: str) -> EncodedText:
        encoding = self._model.encode_as_offset_mapping(text)
        starts = np.array([start for start, _ in encoding["offsets"]], np.int64)
        boundary_indices = np.flatnonzero(
            (np.diff(starts, prepend=0) > 0) & (starts < len(text))
        )
        boundary_indices = boundary_indices[
            ~np.isin(self._neighbours(text)[starts[boundary_indices] - 1], self._joined)
        ]
        return EncodedText(
            np.array(encoding["ids"], np.int32),
            starts[boundary_indices],
            boundary_indices,
        )


class TiktokenEncoder(Encoder):
    """Encoder for a `tiktoken` rank file. Bytes merge only within a pattern match, so matches start at boundaries."""

    def __init__(self, content: bytes, pattern: str = BYTE_LEVEL_PATTERN):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        # This token is never emitted. With no special tokens, the library would search for one at every character.
        placeholder_tokens = {"<|unused|>": max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=placeholder_tokens,
        )
        self._pattern = regex.compile(pattern)
        self._characters_begun = np.zeros(max(ranks.values()) + 1, np.int32)
        self._characters_begun[list(ranks.values())] = [
            sum(byte & 0xC0 != 0x80 for byte in token) for token in ranks
        ]
        self._token_bytes = np.zeros_like(self._characters_begun)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._splits_before_spaces = pattern == BYTE_LEVEL_PATTERN

    def ids(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def id_array(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )

    def id_lists(self, texts: pa.Array) -> pa.Array:
        """Encode each text, batching it with the previous one if it starts with a space and a visible character."""
        if not (self._splits_before_spaces and len(texts)):
            return super().id_lists(texts)
        text_bytes, offsets = _get_bytes_and_offsets(texts)
        continues_batch = _word_start_mask(text_bytes)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        content = text_bytes.tobytes()
        batch_offsets = [0, *offsets[:-1][~continues_batch].tolist(), len(text_bytes)]
        ids = np.concatenate(
            [
                self.id_array(content[start:end].decode())
                for start, end in pairwise(batch_offsets)
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            _split_byte_level_words(texts)
            if self._splits_before_spaces
            else super().words(texts)
        )

    def encode(self, text: str) -> EncodedText:
        ids = self.id_array(text)
        lengths = np.fromiter(map(len, self._pattern.findall(text)), np.int64)
        boundaries = np.cumsum(lengths) - lengths
        return EncodedText(
            ids,
            boundaries,
            np.searchsorted(
                np.cumsum(self._characters_begun[ids]), boundaries, "right"
            ),
        )


def load_encoder(name: str, folder: str | None = None) -> Encoder:
    """Load a .json, .model or .tiktoken file. Relative names resolve against `folder`, defaulting to TOKENIZER_DIR."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    encoder_classes = {
        ".json": HuggingFaceEncoder,
        ".model": SentencePieceEncoder,
        ".tiktoken": TiktokenEncoder,
    }
    if path.suffix not in encoder_classes:
        raise ValueError(f"{name} is none of {', '.join(encoder_classes)}.")
    return encoder_classes[path.suffix](path.read_bytes())
