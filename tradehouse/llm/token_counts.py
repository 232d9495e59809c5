"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds all vocabulary matches in one scan. A Viterbi pass then tracks only
the best score and its token count at each position, so no lattice, backpointers or ids are needed.

Segmentation follows the ``Unigram`` model of the ``tokenizers`` library. Scores are summed in
double precision. Ties go to the first path found, which is the one with the longest final piece. An
out-of-vocabulary character scores ten below the lowest-scoring piece. With byte fallback it counts
as one token per UTF-8 byte; otherwise consecutive unknown characters are fused into one token.
Control token strings are treated as plain text. SentencePiece applies the same rules in single
precision, so its results differ when two scores are indistinguishable at that precision.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tradehouse.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    WordCache,
    to_ragged_bytes,
    sizes_to_offsets,
    to_string_array,
    iter_text_slices,
)
from tradehouse.llm.documents import valid_utf8_text
from tradehouse.llm.piece_vocabulary import PieceVocabulary

_SLICE_BYTES = 4 * 2**20
_UNKNOWN_PENALTY = 10.0
_FUSED_TOKEN_COUNT = 0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the best unigram segmentation of the full text.

    Pieces, scores and normalization come from a SentencePiece model file, which is treated as a
    unigram vocabulary regardless of its type. A BPE model's own encoder segments differently; for
    its counts, use the output size of :func:`~tradehouse.llm.merge_dropout.encode_pieces` without
    dropout.

    Null and empty texts have 0 tokens. Rows, including duplicates, are counted independently with
    no shuffle. An existing ``n_tokens`` column is replaced and all other columns are preserved.
    Empty input produces empty output.
    """
    counter = WorkerSingleton(
        docs.sparkSession, UnigramCounter, Path(model_path).read_bytes()
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield pa.array(counter.get().count(texts[row_slice]))

    return docs.withColumn("n_tokens", count_tokens_udf(valid_utf8_text()))


class UnigramCounter:
    """Counts unigram tokens, caching counts per word when no piece spans a word boundary."""

    def __init__(self, model_proto: bytes) -> None:
        self._vocabulary = vocabulary = PieceVocabulary(model_proto)
        self._automaton = ahocorasick.Automaton()
        for piece, (_, score) in vocabulary.pieces.items():
            self._automaton.add_word(piece, (len(piece) - 1, score, 1))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece in vocabulary.pieces if len(piece) == 1
        )
        min_score = min(score for _, score in vocabulary.pieces.values())
        self._unknown_score = min_score - _UNKNOWN_PENALTY
        self._by_word = " " in self._alphabet and not any(
            " " in piece.lstrip(" ") for piece in vocabulary.pieces
        )
        self._words = WordCache(self._count_new)

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = map(self._vocabulary.normalize, texts.to_pylist())
        offsets, utf8 = to_ragged_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(utf8) + 1, bool)
        if self._by_word:
            is_space = utf8 == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(RaggedArray(boundaries, utf8)).dictionary_encode()
        counts = self._words.of_each(words.dictionary).take(words.indices)
        return np.diff(
            sizes_to_offsets(counts.to_numpy())[np.searchsorted(boundaries, offsets)]
        )

    def _count_new(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._viterbi, words.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _viterbi(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation of ``word``.

        Matches arrive ordered by end position, longest first among those with the same end.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = heapq.merge(
                matches, self._unknown_characters(word), key=itemgetter(0)
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_end = -1
        for last_index, (lookback, score, n_tokens) in matches:
            start, end = last_index - lookback, last_index + 1
            path_score = best_scores[start] + score
            if path_score > best_scores[end]:
                if n_tokens == _FUSED_TOKEN_COUNT:
                    n_tokens = int(unknown_end != start)
                    unknown_end = end
                best_scores[end] = path_score
                token_counts[end] = token_counts[start] + n_tokens
        return token_counts[-1]

    def _unknown_characters(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        for index, character in enumerate(word):
            if character not in self._alphabet:
                n_tokens = (
                    len(character.encode())
                    if self._vocabulary.byte_ids
                    else _FUSED_TOKEN_COUNT
                )
                yield index, (0, self._unknown_score, n_tokens)
