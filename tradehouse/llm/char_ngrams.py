"""Extract hashed within-word character n-grams from batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradehouse.llm.batches import (
    RaggedArray,
    to_code_points,
    positions_within_segments,
    sizes_to_offsets,
    split_words,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgrams:
    """N-grams of words that are lowercased, trimmed of punctuation and padded with spaces."""

    shortest: int = 3
    longest: int = 8
    hash_bits: int = 22

    @property
    def buckets(self) -> int:
        return 1 << self.hash_bits

    def present(
        self, texts: pa.Array, bucket_to_feature: np.ndarray | None = None
    ) -> RaggedArray:
        """Return the distinct hash buckets of each text in ascending order.

        If given, ``bucket_to_feature`` maps buckets to feature ids; those mapped to -1 are dropped.
        """
        vocabulary, word_ids = split_words(texts)
        word_features = self._of_words(vocabulary, bucket_to_feature)
        counts = word_features.lengths[word_ids.values]
        nonempty_indices = np.flatnonzero(counts)
        counts = counts[nonempty_indices]
        starts = word_features.offsets[word_ids.values[nonempty_indices]]
        features = word_features.values[
            np.repeat(starts, counts) + positions_within_segments(counts)
        ]
        row_indices = np.repeat(word_ids.row_of_values()[nonempty_indices], counts)
        return _distinct_by_row(row_indices, features, len(texts))

    def _of_words(
        self, words: pa.Array, bucket_to_feature: np.ndarray | None
    ) -> RaggedArray:
        normalized = pc.utf8_trim(pc.utf8_lower(words), string.punctuation).cast(
            pa.string()
        )
        code_points = to_code_points(
            pc.binary_join_element_wise("", normalized, "", " ")
        )
        word_ids = code_points.row_of_values()
        hashes = np.zeros(len(word_ids) + 1, np.uint32)
        row_indices, features = [], []
        for n in range(1, self.longest + 1):
            hashes = hashes[:-1]
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points.values[n - 1 :]
            ) * _HASH_MULTIPLIER
            if n < self.shortest:
                continue
            ngram_ids = (hashes >> (32 - self.hash_bits)).view(np.int32)
            ngram_ids = (
                ngram_ids if bucket_to_feature is None else bucket_to_feature[ngram_ids]
            )
            valid_indices = np.flatnonzero(
                (word_ids[: len(ngram_ids)] == word_ids[n - 1 :]) & (ngram_ids >= 0)
            )
            row_indices.append(word_ids[valid_indices])
            features.append(ngram_ids[valid_indices])
        return _distinct_by_row(
            np.concatenate(row_indices), np.concatenate(features), len(words)
        )


def _distinct_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> RaggedArray:
    pairs = row_indices.astype(np.int64) << 32 | values
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    lengths = np.bincount(pairs >> 32, minlength=num_rows)
    return RaggedArray(sizes_to_offsets(lengths), pairs.astype(np.int32))
