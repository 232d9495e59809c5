"""Byte-pair encoding (BPE) merges with deterministic, hash-based dropout.

A priority queue holds every pair of adjacent symbols that forms a vocabulary piece. Candidates are
popped by highest score, leftmost first on ties. Each is either merged, which enqueues the newly
adjacent pairs, or permanently dropped. The decision is a hash of the document key, the boundary
position and the piece, so it is independent of batching and processing order.

Texts are split into runs, usually words, at boundaries that no piece can span. Short runs are
merged with vectorized operations, one candidate per run per step. Each long run uses its own heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tradehouse.llm.batches import RaggedArray, mix64

TOMBSTONE = -1

# Each candidate is bit-packed into one integer: score rank, position in the run, merged piece id.
_PIECE_BITS, _PLACE_BITS = 24, 8
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_PLACE_MASK = (1 << _PLACE_BITS) - 1
# Sentinels for two symbols that form no piece, and two characters never adjacent in any piece.
_NO_MERGE, _APART = 1 << 61, 1 << 62
_RUN_WIDTHS = (3, 4, 6, 8, 10, 13, 16, 24, 48, 128)
# Boundaries or runs per vectorized operation, sized so that the operands fit in the CPU cache.
_BLOCK = 2**15


class _SymbolBoundaries(NamedTuple):
    """The adjacent symbols and initial merge candidate at the boundary before each character."""

    ending: np.ndarray
    starting: np.ndarray
    first_merge: np.ndarray


class BpeMerger:
    """Apply BPE merges to piece ids. Out-of-vocabulary characters get ids starting at ``size``."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]], size: int) -> None:
        symbols = {piece: symbol_id for piece, (symbol_id, _) in pieces.items()}
        oov_chars = sorted(
            {character for piece in pieces for character in piece} - set(symbols)
        )
        symbols |= {
            character: size + index for index, character in enumerate(oov_chars)
        }
        self._foreign = size + len(oov_chars)
        self._of_character = np.full(0x110000, self._foreign, np.int32)
        self._length = np.ones(self._foreign + 1, np.int64)
        for piece, symbol_id in symbols.items():
            self._length[symbol_id] = len(piece)
            if len(piece) == 1:
                self._of_character[ord(piece)] = symbol_id

        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        ranks = {
            score: rank << (_PLACE_BITS + _PIECE_BITS)
            for rank, score in enumerate(scores)
        }
        self._merges: dict[int, int] = {}
        bigrams = {}
        for piece, (symbol_id, score) in pieces.items():
            for split in range(1, len(piece)):
                bigrams[
                    _pack_pair(symbols[piece[split - 1]], symbols[piece[split]])
                ] = _NO_MERGE
                if piece[:split] in symbols and piece[split:] in symbols:
                    pair = _pack_pair(symbols[piece[:split]], symbols[piece[split:]])
                    self._merges[pair] = ranks[score] | symbol_id
        self._pairs = _PerfectHashMap(bigrams | self._merges, _APART)

    def merge(
        self, code_points: RaggedArray, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Return the symbol starting at each code point, or ``TOMBSTONE``. Takes a key per text."""
        # Surround each text with the unknown symbol to prevent merges across texts.
        separators = code_points.offsets + np.arange(len(code_points.offsets))
        symbols = self._of_character.take(code_points.values)
        symbols = np.insert(symbols, code_points.offsets, self._foreign)
        previous = np.roll(symbols, 1)
        boundaries = _SymbolBoundaries(
            previous, symbols, self._merges_of(previous, symbols)
        )
        splits = np.flatnonzero(boundaries.first_merge == _APART)
        lengths = np.diff(splits)
        mergeable = np.flatnonzero(lengths > 1)
        starts, lengths = splits.take(mergeable), lengths.take(mergeable)
        runs_per_text = np.diff(np.searchsorted(starts, separators))
        base_keys = keys - (separators[:-1] + 1 << _PIECE_BITS)
        run_keys = np.repeat(base_keys, runs_per_text) + (starts << _PIECE_BITS)

        for prev_width, width in zip((1, *_RUN_WIDTHS), _RUN_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for block in _block_slices(len(bucket)):
                run_arrays = (
                    array.take(bucket[block]) for array in (starts, lengths, run_keys)
                )
                self._merge_together(boundaries, *run_arrays, dropout)
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            span = slice(starts[run], starts[run] + lengths[run])
            symbols[span] = self._merge_alone(
                symbols[span].tolist(), int(run_keys[run]), dropout
            )
        return np.delete(symbols, separators)

    def _merge_together(
        self,
        boundaries: _SymbolBoundaries,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge runs in place, using a candidate matrix indexed by boundary and run."""
        num_runs = len(starts)
        positions = np.arange(lengths.max() + 1)[:, None]
        queues = boundaries.first_merge.take(starts + np.minimum(positions, lengths))
        queues |= positions << _PIECE_BITS
        flat_queues = queues.ravel()
        while len(
            run := np.flatnonzero((best := queues[1:-1].min(axis=0)) < _NO_MERGE)
        ):
            best = best.take(run) & _pack_pair(_PLACE_MASK, _PIECE_MASK)
            flat_queues[(best >> _PIECE_BITS) * num_runs + run] = _NO_MERGE
            if dropout:
                accepted = np.flatnonzero(
                    _survives_dropout((keys.take(run) + best).view(np.uint64), dropout)
                )
                run = run.take(accepted)
                best = best.take(accepted)
            run_start = starts.take(run)
            position = best >> _PIECE_BITS
            piece = best & _PIECE_MASK
            boundary = run_start + position
            piece_start = position - self._length.take(boundaries.ending.take(boundary))
            piece_end = piece_start + self._length.take(piece)
            left = run_start + piece_start
            right = run_start + piece_end
            boundaries.starting[left] = boundaries.ending[right] = piece.astype(
                np.int32
            )
            boundaries.starting[boundary] = TOMBSTONE
            prev_id = boundaries.ending.take(left).astype(np.int64)
            next_id = boundaries.starting.take(right)
            flat_queues[piece_start * num_runs + run] = self._candidates(
                prev_id, piece, piece_start
            )
            flat_queues[piece_end * num_runs + run] = self._candidates(
                piece, next_id, piece_end
            )

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        return self._pairs.get(_pack_pair(left, right)) | position << _PIECE_BITS

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merges = np.empty(len(left), np.int64)
        for block in _block_slices(len(left)):
            merges[block] = self._pairs.get(
                _pack_pair(left[block].astype(np.int64), right[block])
            )
        return merges

    def _merge_alone(self, symbols: list[int], key: int, dropout: float) -> list[int]:
        size = len(symbols)
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < size:
                pair = _pack_pair(symbols[left], symbols[next_idx[left]])
                if (merge := self._merges.get(pair)) is not None:
                    heapq.heappush(
                        heap, (merge >> _PIECE_BITS, left, next_idx[left], pair)
                    )

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            piece = self._merges[pair] & _PIECE_MASK
            is_current = _pack_pair(symbols[left], symbols[right]) == pair
            if is_current and _survives_dropout(
                (key + _pack_pair(right, piece)) % 2**64, dropout
            ):
                symbols[left], symbols[right] = piece, TOMBSTONE
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols


def _pack_pair(high: np.ndarray | int, low: np.ndarray | int) -> np.ndarray | int:
    return high << _PIECE_BITS | low


def _block_slices(size: int) -> list[slice]:
    return [slice(start, start + _BLOCK) for start in range(0, size, _BLOCK)]


def _survives_dropout(key: np.ndarray | int, dropout: float) -> np.ndarray | bool:
    return mix64(key) >> 32 >= round(dropout * 2**32)


class _PerfectHashMap:
    """A perfect hash map with non-negative integer keys and vectorized lookups.

    Each key's bucket selects the multiplier that hashes it to a slot. Multipliers are resampled
    until there are no collisions. Values are stored at ``slot + 1``; index 0 holds the default.
    """

    def __init__(self, entries: Mapping[int, int], default: int) -> None:
        keys = np.fromiter(entries, np.uint64, len(entries))
        bits = len(entries).bit_length() + 2
        self._shift = 64 - bits
        rng = np.random.default_rng(0)
        self._multipliers = np.empty(1 << bits - 2, np.uint64)
        to_rehash = np.arange(len(self._multipliers))
        while len(to_rehash):
            self._multipliers[to_rehash] = (
                rng.integers(0, 2**64, len(to_rehash), np.uint64) | 1
            )
            slots = self._slots(keys)
            self._keys = np.full(1 << bits, 2**64 - 1, np.uint64)
            self._keys[slots] = keys
            to_rehash = self._buckets(keys[self._keys[slots] != keys])
        self._values = np.full(1 + (1 << bits), default, np.int64)
        self._values[slots + 1] = list(entries.values())

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys := keys.view(np.uint64))
        is_present = self._keys.take(slots) == keys
        slots += 1
        slots *= is_present
        return self._values.take(slots)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        buckets = keys * np.uint64(0x9E3779B97F4A7C15)
        buckets >>= self._shift + 2
        return buckets.view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = self._multipliers.take(self._buckets(keys))
        slots *= keys
        slots >>= self._shift
        return slots.view(np.int64)
