"""Word n-gram shingling, and exact pairwise intersection sizes for bounded blocks of sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradehouse.llm.batches import (
    RaggedArray,
    mix64,
    positions_within_segments,
    sizes_to_offsets,
    iter_row_slices,
    split_words,
)

_MAX_CELLS_PER_BATCH = 2**20
# Shingles shared by more than this fraction of a block's pairs are counted with a matrix product.
_FREQUENT_SHINGLE_FRACTION = 1 / 512


@dataclass(frozen=True)
class ShingleConfig:
    """Shingling settings. A shingle is the 64-bit hash of ``words`` consecutive words.

    Words are delimited by ASCII whitespace. A text with fewer words produces one shingle of all its
    words, and a text with no words produces none.
    """

    words: int = 5
    lower_case: bool = True

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingles of each text in ascending order."""
        vocabulary, words = split_words(texts)
        normalized = pc.utf8_lower(vocabulary) if self.lower_case else vocabulary
        utf8 = normalized.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, utf8)
        hashes = np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[
            words.values
        ]

        padding = np.maximum(self.words - words.lengths, 0)
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        ngram_hashes = hashes
        for shift in range(1, self.words):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[shift:]
            )
        counts = np.where(
            words.lengths > 0, words.lengths + padding - self.words + 1, 0
        )
        text_starts = sizes_to_offsets(words.lengths + padding)[:-1]
        shingles = mix64(
            ngram_hashes[
                np.repeat(text_starts, counts) + positions_within_segments(counts)
            ]
        )

        offsets = sizes_to_offsets(counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return RaggedArray(sizes_to_offsets(is_new)[offsets], shingles[is_new[:-1]])


def count_shared_shingles(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right shingle sets.

    Rare shingles are counted by enumerating only the pairs that share them. Frequent shingles, such
    as those common to many near-duplicates, are counted for all pairs at once by matrix products.
    """
    (left_shingles, left_postings), (right_shingles, right_postings) = (
        _build_inverted_index(left),
        _build_inverted_index(right),
    )
    _, left_indices, right_indices = np.intersect1d(
        left_shingles, right_shingles, True, True
    )
    pair_counts = (
        left_postings.lengths[left_indices] * right_postings.lengths[right_indices]
    )
    n_left = len(left.lengths)
    n_right = len(right.lengths)
    overlaps = np.zeros((n_left, n_right), np.int64)
    is_frequent = pair_counts > n_left * n_right * _FREQUENT_SHINGLE_FRACTION

    frequent = np.flatnonzero(is_frequent)
    batch_size = max(_MAX_CELLS_PER_BATCH // max(n_left, n_right, 1), 1)
    for start in range(0, len(frequent), batch_size):
        batch = frequent[start : start + batch_size]
        left_matrix = _build_incidence_matrix(
            left_postings, left_indices[batch], n_left
        )
        overlaps += (
            left_matrix.T
            @ _build_incidence_matrix(right_postings, right_indices[batch], n_right)
        ).astype(np.int64)

    rare = np.flatnonzero(~is_frequent)
    for batch_slice in iter_row_slices(
        sizes_to_offsets(pair_counts[rare]), _MAX_CELLS_PER_BATCH
    ):
        batch = rare[batch_slice]
        pair_shingles = np.repeat(batch, pair_counts[batch])
        left_pos, right_pos = np.divmod(
            positions_within_segments(pair_counts[batch]),
            right_postings.lengths[right_indices[pair_shingles]],
        )
        row = left_postings.values[
            left_postings.offsets[left_indices[pair_shingles]] + left_pos
        ].astype(np.int64)
        column = right_postings.values[
            right_postings.offsets[right_indices[pair_shingles]] + right_pos
        ]
        overlaps += np.bincount(
            row * n_right + column, minlength=overlaps.size
        ).reshape(overlaps.shape)
    return overlaps


def _build_inverted_index(sets: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct shingles and, for each, a posting list of the sets that contain it."""
    order = np.argsort(sets.values)
    shingles = sets.values[order]
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    return shingles[is_new[:-1]], RaggedArray(
        np.flatnonzero(is_new), sets.row_of_values()[order]
    )


def _build_incidence_matrix(
    postings: RaggedArray, shingle_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build a binary shingle-by-set matrix for the selected shingles.

    Batches are small enough for sums of its entries to be exact in float32.
    """
    counts = postings.offsets[shingle_indices + 1] - postings.offsets[shingle_indices]
    set_indices = postings.values[
        np.repeat(postings.offsets[shingle_indices], counts)
        + positions_within_segments(counts)
    ]
    matrix = np.zeros((len(shingle_indices), n_sets), np.float32)
    matrix[np.repeat(np.arange(len(shingle_indices)), counts), set_indices] = 1
    return matrix
