"""Tokenize full texts inside Spark tasks with the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tradehouse.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    WordCache,
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    split_words,
    to_string_array,
    iter_text_slices,
)

_SLICE_BYTES = 2 * 2**20
_WORDS_PER_CALL = 64
# Latin-1 letters only. Some others, such as İ, normalize to a letter and a combining mark.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A tokenizer that has an end-of-word suffix and ignores case and whitespace encodes each word
    independently. In that case each distinct word is encoded once and cached, which is many times
    faster than encoding every text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True
        self._id_type = np.min_scalar_type(len(self._ends_word) - 1)
        self._words = WordCache(self._encode_new)
        self.by_word = bool(suffix) and self._agrees_word_by_word()

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield row slices and their ids, with ``end_id`` after each text. Texts must be non-null."""
        for row_slice in iter_text_slices(texts, _SLICE_BYTES):
            offsets, ids = (self._from_words if self.by_word else self._from_texts)(
                texts[row_slice]
            )
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield row_slice, RaggedArray(
                offsets + np.arange(len(offsets)), terminated_ids
            )

    def _from_texts(self, texts: pa.Array) -> RaggedArray:
        text_list = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(
            text_list, add_special_tokens=False
        )
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return RaggedArray(
            sizes_to_offsets(list(map(len, encodings))), np.fromiter(ids, np.int32)
        )

    def _from_words(self, texts: pa.Array) -> RaggedArray:
        distinct_words, word_indices = split_words(texts)
        pieces = _split_trailing_punctuation(distinct_words).dictionary_encode()
        piece_tokens = to_ragged_bytes(
            self._words.of_each(pieces.dictionary).take(pieces.indices)
        )
        word_tokens = to_binary_array(
            RaggedArray(piece_tokens.offsets[::2], piece_tokens.values)
        )
        offsets, packed_ids = to_ragged_bytes(word_tokens.take(word_indices.values))
        ids = packed_ids.view(self._id_type)
        return RaggedArray(
            offsets[word_indices.offsets] // ids.itemsize, ids.astype(np.int32)
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Alphabetic words are batched, then split at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(words)
        alpha_words = words.filter(is_alpha)
        bounds = np.append(
            np.arange(0, len(alpha_words), _WORDS_PER_CALL), len(alpha_words)
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, alpha_words), " ")
        ids = self._from_texts(lines).values
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(alpha_words):
            return self._packed(self._from_texts(words))
        alpha_ids = self._packed(RaggedArray(np.append(0, end_offsets), ids))
        non_alpha_ids = self._packed(
            self._from_texts(words.filter(pc.invert(is_alpha)))
        )
        sort_order = pc.sort_indices(is_alpha).cast(pa.int64())
        return pa.concat_arrays([non_alpha_ids, alpha_ids]).take(
            pc.inverse_permutation(sort_order)
        )

    def _packed(self, ids: RaggedArray) -> pa.Array:
        return to_binary_array(
            RaggedArray(ids.offsets, ids.values.astype(self._id_type))
        ).cast(pa.binary())

    def _agrees_word_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        separators = string.whitespace + string.punctuation
        samples = [f"Año{sep} it{sep}{sep}s{sep}." for sep in separators]
        texts = pa.array(
            [*samples, *(f"A{letter}," for letter in _PLAIN_LETTERS), *added_tokens]
        )
        return self._from_words(texts).to_arrow() == self._from_texts(texts).to_arrow()


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerSingleton[TextEncoder]:
    """Read the tokenizer on the driver and broadcast it, so executors do not need the file."""
    return WorkerSingleton(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def ids_crc32(ids: Column) -> Column:
    """Return the unsigned CRC-32 of an id array as little-endian 32-bit integers, or 0 for null."""

    @arrow_udf("long")
    def checksum(id_arrays: pa.Array) -> pa.Array:
        offsets, values = RaggedArray.of(id_arrays)
        values, bounds = values.astype("<i4", copy=False), offsets.tolist()
        checksums = [
            zlib.crc32(values[start:stop]) for start, stop in zip(bounds, bounds[1:])
        ]
        return pa.array(checksums, pa.int64())

    return checksum(ids)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two, so that ``Word,`` reuses the cached ids of ``word`` and the comma.

    Only Latin-1 letters followed by punctuation are split. Any other word is left unchanged, with
    an empty second piece.
    """
    suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
    offsets, utf8 = to_ragged_bytes(
        pc.if_else(is_splittable, pc.ascii_lower(words), words)
    )
    split_offsets = np.repeat(offsets, 2)[1:]
    split_offsets[1::2] -= pc.if_else(
        is_splittable, pc.binary_length(suffixes), 0
    ).to_numpy()
    return to_string_array(RaggedArray(split_offsets, utf8))
