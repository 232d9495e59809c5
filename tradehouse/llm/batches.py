"""Shared utilities for Python tasks: size-bounded Arrow batch slicing and per-worker state."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class WorkerSingleton(Generic[Value]):
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks.

    The data is a vocabulary or a model, whose size does not depend on the corpus.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Value], source: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Value:
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]


class WordCache:
    """Cache of per-word ``compute`` results, backed by a size-bounded Arrow table.

    When full, the newest quarter is evicted: frequent words appear early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 2**25
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self.known = self._learn(pa.array([], pa.string()))

    def of_each(self, distinct_words: pa.Array) -> pa.Array:
        distinct_words = distinct_words.cast(pa.string())
        input_indices = pc.index_in(self.known["word"], distinct_words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_entries = self._learn(distinct_words.take(miss_indices))
        cached_values = self.known["value"].filter(input_indices.is_valid())
        order = np.empty(len(distinct_words), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(distinct_words))
        self._remember(new_entries)
        return pa.concat_arrays(
            cached_values.chunks + new_entries["value"].chunks
        ).take(order)

    def _learn(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "value": self._compute(words)})

    def _remember(self, new_entries: pa.Table) -> None:
        batches = [*self.known.to_batches(), *new_entries.to_batches()]
        if len(batches) > 1 and batches[-2].nbytes < self._max_bytes // 16:
            batches[-2:] = [pa.concat_batches(batches[-2:])]
        self.known = pa.Table.from_batches(batches, new_entries.schema)
        while self.known.nbytes > self._max_bytes:
            self.known = self.known[: len(self.known) * 3 // 4]


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null rows as empty."""
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(
            sizes_to_offsets(lengths),
            list_array.flatten().to_numpy(zero_copy_only=False),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets: 0 followed by the cumulative sums."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_row_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice texts by ``max_bytes`` with :func:`iter_row_slices` to bound task memory usage."""
    return iter_row_slices(
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), max_bytes
    )


def to_ragged_bytes(values: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of non-null string or binary values."""
    _, offsets_buffer, data_buffer = (
        values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return RaggedArray(
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """Convert each row to one binary value without copying the underlying data."""
    offsets = rows.offsets.astype(np.int64) * rows.values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(utf8: RaggedArray) -> pa.Array:
    """Convert :func:`to_ragged_bytes` output back to strings, without UTF-8 validation."""
    return to_binary_array(utf8).view(pa.large_string())


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Decode non-null strings to Unicode code points."""
    utf32 = str(to_ragged_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray(
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()), np.frombuffer(utf32, "<u4")
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the vocabulary and each text's word ids."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).fill_null(0).to_numpy())
    word_ids = np.delete(encoded.indices.to_numpy(), empty_indices)
    return encoded.dictionary, RaggedArray(
        offsets - np.searchsorted(empty_indices, offsets), word_ids
    )


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the SplitMix64 finalizer to an unsigned 64-bit integer or an array of them."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & 2**64 - 1
    values = (values ^ values >> 27) * 0x94D049BB133111EB & 2**64 - 1
    return values ^ values >> 31
