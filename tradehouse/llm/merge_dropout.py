"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

Randomly dropping merges exposes a model to many segmentations of the same word (Provilkov et al.,
"BPE-Dropout", 2020). Dropout is driven by a hash of the seed and document id, so epochs are
reproducible, task retries produce the same ids, and changing the seed changes the segmentations.

Encoding and decoding set the session's ``spark.sql.execution.arrow.maxBytesPerBatch`` to 4 MB
unless it is already set. The setting is not restored, because Spark reads it at execution time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.types import ArrayType, IntegerType

from tradehouse.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    to_ragged_bytes,
    to_code_points,
    sizes_to_offsets,
    iter_row_slices,
    iter_text_slices,
)
from tradehouse.llm.documents import valid_utf8_text
from tradehouse.llm.merge_agenda import TOMBSTONE, BpeMerger
from tradehouse.llm.piece_vocabulary import PieceVocabulary

_SLICE_BYTES = 2**19
_SLICE_IDS = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_WORKING_BYTES = 30 * 2**20
# Detects normalization using mixed case, a ligature, a full-width letter and irregular whitespace.
_NORMALIZATION_PROBE = "Unchanged  ﬁndings,\tＡ and international tokenization \n"


def encode_pieces(
    docs: DataFrame, model_path: str, *, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize ``text`` into ``piece_ids``, skipping each merge with probability ``dropout``.

    Requires a BPE model with byte fallback and no normalization. Without dropout, the ids match
    SentencePiece's, except that a literal U+2581 is encoded as bytes instead of being treated as
    a space.

    Null or empty texts produce no ids, and long texts are not truncated. Duplicate rows get the
    same ids, identical texts with different document ids are segmented independently, and null
    document ids share one key. An existing ``piece_ids`` column is replaced and all other columns
    are preserved. Empty input produces empty output. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    _limit_arrow_batch_size(docs.sparkSession)
    encoder = _broadcast_coder(docs.sparkSession, PieceEncoder, model_path)

    @arrow_udf(ArrayType(IntegerType(), containsNull=False))
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        _raise_malloc_trim_threshold()
        for texts, keys in batches:
            for rows in iter_text_slices(texts, _SLICE_BYTES):
                yield encoder.get().encode(
                    texts[rows], keys[rows].to_numpy(), dropout
                ).to_arrow()

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    return docs.withColumn("piece_ids", encode(valid_utf8_text(), key))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column that exactly reproduces the original text.

    Null or empty lists decode to an empty string. Control ids are skipped, null or out-of-range
    ids decode to the unknown piece, and invalid UTF-8 becomes U+FFFD. An existing ``decoded``
    column is replaced and all other columns are preserved. Empty input produces empty output.
    """
    _limit_arrow_batch_size(df.sparkSession)
    decoder = _broadcast_coder(df.sparkSession, PieceDecoder, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _raise_malloc_trim_threshold()
        for id_lists in batches:
            for rows in iter_row_slices(
                id_lists.offsets.to_numpy().astype(np.int64), _SLICE_IDS
            ):
                yield decoder.get().decode(RaggedArray.of(id_lists[rows]))

    return df.withColumn("decoded", decode("piece_ids"))


class PieceEncoder:
    def __init__(self, model: bytes) -> None:
        vocabulary = PieceVocabulary(model)
        self._starts_with_space = _adds_dummy_prefix(vocabulary)
        self._size = vocabulary.size
        self._byte_ids = np.array(
            [vocabulary.byte_ids[byte] for byte in range(256)], np.int32
        )
        self._agenda = BpeMerger(vocabulary.pieces, vocabulary.size)
        probe_ids = self.encode(
            pa.array([_NORMALIZATION_PROBE]), np.zeros(1, np.int64), 0.0
        )
        if probe_ids.values.tolist() != vocabulary.library.encode(_NORMALIZATION_PROBE):
            raise ValueError("the model does not segment by merges")

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> RaggedArray:
        """Encode non-null texts as piece ids, using one 64-bit dropout key per text."""
        offsets, code_points = to_code_points(texts)
        if self._starts_with_space:
            has_text = np.diff(offsets) > 0
            code_points = np.insert(code_points, offsets[:-1][has_text], ord(" "))
            offsets = offsets + sizes_to_offsets(has_text)
        symbols = self._agenda.merge(RaggedArray(offsets, code_points), keys, dropout)

        symbol_starts = np.flatnonzero(symbols != TOMBSTONE)
        symbols = symbols.take(symbol_starts)
        offsets = np.searchsorted(symbol_starts, offsets)
        fallback_idx = np.flatnonzero(symbols >= self._size)
        fallback_chars = code_points[symbol_starts[fallback_idx]]
        extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], fallback_chars, "right")
        ids = np.insert(symbols, np.repeat(fallback_idx, extra_bytes), self._size)
        utf8 = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        offset_shifts = sizes_to_offsets(extra_bytes)[
            np.searchsorted(fallback_idx, offsets)
        ]
        return RaggedArray(offsets + offset_shifts, ids)


class PieceDecoder:
    def __init__(self, model: bytes) -> None:
        vocabulary = PieceVocabulary(model)
        self._unknown = vocabulary.library.unk_id()
        surfaces = [
            vocabulary.library.decode([self._unknown]).encode()
        ] * vocabulary.size
        for piece_id in vocabulary.control_ids:
            surfaces[piece_id] = b""
        for byte, piece_id in vocabulary.byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._added_space = np.zeros(vocabulary.size, np.int64)
        has_dummy_prefix = _adds_dummy_prefix(vocabulary)
        for piece, (piece_id, _) in vocabulary.pieces.items():
            surfaces[piece_id] = piece.encode()
            self._added_space[piece_id] = has_dummy_prefix and piece.startswith(" ")
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def decode(self, ids: RaggedArray) -> pa.Array:
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._surfaces))
        valid_ids = np.where(in_vocabulary, ids.values, self._unknown).astype(
            np.int32, copy=False
        )
        utf8 = to_ragged_bytes(
            pc.take(self._surfaces, valid_ids, memory_pool=pa.system_memory_pool())
        )
        starts = utf8.offsets[ids.offsets[:-1]]
        stops = utf8.offsets[ids.offsets[1:]]
        has_text = starts < stops
        first_nonempty = np.searchsorted(utf8.offsets, starts[has_text], "right") - 1
        starts[has_text] += self._added_space[valid_ids[first_nonempty]]
        texts = [
            str(utf8.values[a:b], "utf-8", "replace") for a, b in zip(starts, stops)
        ]
        return pa.array(texts, pa.string())


def _broadcast_coder(
    spark: SparkSession, coder_cls: type, model_path: str
) -> WorkerSingleton:
    return WorkerSingleton(
        spark, partial(_load_coder, coder_cls), Path(model_path).read_bytes()
    )


@lru_cache(maxsize=2)
def _load_coder(coder_cls: type, model: bytes) -> PieceEncoder | PieceDecoder:
    """Build and cache a coder, as alternating encode and decode evicts a worker's broadcasts."""
    return coder_cls(model)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the 64 MB default batch size, because a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large block so that slices reuse memory and avoid slow page faults.

    glibc returns free memory to the OS once it exceeds twice the largest block freed so far.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def _adds_dummy_prefix(vocabulary: PieceVocabulary) -> bool:
    """Return whether the model prepends a space, the only reversible normalization."""
    normalized = vocabulary.normalize(_NORMALIZATION_PROBE)
    if (
        normalized.removeprefix(" ") != _NORMALIZATION_PROBE
        or len(vocabulary.byte_ids) != 256
    ):
        raise ValueError(
            "lossless coding needs a model with byte pieces and no normalization"
        )
    return normalized != _NORMALIZATION_PROBE
