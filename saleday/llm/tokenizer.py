"""Batch tokenization with a byte-level BPE tokenizer file from the `tokenizers` library.

These tokenizers split text into pre-tokens and never merge across them. Texts can therefore be
split into pieces at guaranteed pre-token boundaries, and each distinct piece encoded only once.
The token ids are identical to those from encoding the whole text, at a fraction of the cost.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from saleday.llm.batches import byte_offsets, array_from_buffer, values_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_CACHE_BYTES = 24 << 20

# A piece of Latin, Greek or Cyrillic letters is a single pre-token and can skip pre-tokenization.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+$"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, range(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class EncodedBatch(NamedTuple):
    """Token ids of concatenated texts split into pieces. Each offset array ends with the total."""

    ids: np.ndarray
    piece_ids: np.ndarray
    piece_bytes: np.ndarray
    text_pieces: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        return self.piece_ids[self.text_pieces]

    def terminated(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids with `end_id` appended to each text, and the resulting count per text."""
        return (
            np.insert(self.ids, self.text_ids[1:], end_id),
            np.diff(self.text_ids) + 1,
        )


class PieceEncoder:
    """Encodes texts piece by piece, with a size-limited cache of encoded pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_bytes = [token.content.encode() for token in added_tokens]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITE_SPACE_STARTS, *(token[0] for token in added_bytes)]
        ] = False
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            list({*string.punctuation.encode()}.difference(*added_bytes))
        ] = True
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts, matching the library's output with add_special_tokens=False.

        Pieces begin at the start of a text, a space before a word, or punctuation after a letter.
        """
        data = values_buffer(texts)
        text_offsets = byte_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 0x20) - ord("a") < 26
        word_ends = np.flatnonzero(is_letter[:-1] > is_letter[1:]) + 1
        is_boundary[word_ends] = self._ends_word[data[word_ends]]
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = array_from_buffer(
            data, piece_offsets, pa.large_string()
        ).dictionary_encode()
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return EncodedBatch(
            values_buffer(encoded).view(ID_TYPE),
            byte_offsets(encoded) // ID_TYPE.itemsize,
            piece_offsets,
            np.searchsorted(piece_offsets, text_offsets),
        )

    def _encode_distinct(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's ids as bytes. Frequent pieces appear early, so they get cached."""
        indices = pc.index_in(self._known_pieces, value_set=distinct_pieces)
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(distinct_pieces), bool)
        is_new[hit_indices] = False
        new_pieces = distinct_pieces.filter(is_new)
        new_ids = self._encode_new(new_pieces)
        encoded = pa.concat_arrays(
            [self._known_ids.filter(indices.is_valid()), new_ids]
        )

        pieces = [self._known_pieces, new_pieces]
        ids = [self._known_ids, new_ids]
        if sum(chunk.nbytes for chunk in pieces + ids) <= _CACHE_BYTES:
            self._known_pieces, self._known_ids = pa.concat_arrays(
                pieces
            ), pa.concat_arrays(ids)
        order = np.empty(len(distinct_pieces), np.int64)
        order[np.append(hit_indices, np.flatnonzero(is_new))] = np.arange(
            len(distinct_pieces)
        )
        return encoded.take(order)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        byte_level_text = (
            _BYTE_TO_UNICODE[values_buffer(pieces)].tobytes().decode("utf-16-le")
        )
        plain_mask = pc.match_substring_regex(pieces, _PLAIN_WORD)
        fallback_pieces = pieces.filter(pc.invert(plain_mask)).to_pylist()
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_pieces, add_special_tokens=False)
        )

        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        spans = pairwise(byte_offsets(pieces).tolist())
        for is_plain, (start, end) in zip(
            plain_mask.to_numpy(zero_copy_only=False).tolist(), spans
        ):
            if is_plain:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                ids += next(encodings).ids
            offsets.append(len(ids))
        return array_from_buffer(
            np.array(ids, ID_TYPE), np.array(offsets), pa.large_binary()
        )


def distribute_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], PieceEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get the encoder.

    `path` defaults to `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory. The broadcast size
    depends only on the vocabulary. Each Python worker builds the encoder once.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{file} is not a byte-level BPE tokenizer without normalisation"
        )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> PieceEncoder:
        if "encoder" not in broadcast.value:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = PieceEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"]
            or token["content"].isalpha()
            or token["lstrip"]
            or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )
