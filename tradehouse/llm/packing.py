"""Pack documents into training sequences using iterative bin packing with optimality checks.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition that reaches its dual-feasible-function lower bound is provably optimal and is final.
In all other partitions, underfilled sequences are shuffled into new partitions and their pieces
are repacked. A new packing is accepted only if it is no worse, so the sequence count never
increases. Packing uses only lengths; token ids are not shuffled between rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tradehouse.llm.batches import (
    RaggedArray,
    to_binary_array,
    positions_within_segments,
    sizes_to_offsets,
)
from tradehouse.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from tradehouse.llm.documents import valid_utf8_text
from tradehouse.llm.tokenizing import broadcast_encoder
from tradehouse.operators.tables import unique_column_name, union_all
from tradehouse.runtime import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_ROUND_SCHEMA = (
    "serial long, length long, sequence_id long, offset long, exchanged boolean, "
    "partition long, sequences long, lower_bound long, saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """The result of :func:`pack`.

    ``placements`` holds the pieces with their ``sequence_id`` and ``offset``. ``certificates`` has
    one row per ``round`` and ``partition``, with the number of ``sequences``, its ``lower_bound``
    and the number ``saved`` in that round. The ``lower_bound`` field is a global lower bound on the
    sequence count of any packing.
    """

    placements: DataFrame
    certificates: DataFrame
    sequences: int
    lower_bound: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length``, and ``token_ids`` as little-endian 32-bit integers. A null or empty text produces
    only ``end_id``. Rows with null or duplicate ids each produce their own pieces. Other columns
    are not read, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids in encoder.get().encode(batch["text"], end_id):
                yield _build_piece_batch(batch["doc_id"][rows], token_ids, capacity)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int, *, partition_size: int = 8192, exchanges: int = 4
) -> PackingResult:
    """Assign each piece to a sequence. Every ``length`` must be between 1 and ``capacity``.

    Each task handles about ``partition_size`` lengths. Repacking stops when all partitions are
    provably optimal, a round saves no sequences, or ``exchanges`` rounds have run; the assignment
    is complete after every round. Ties on length are broken by input order, and duplicate rows are
    placed individually. Existing ``sequence_id`` and ``offset`` columns are replaced and all other
    columns are preserved.
    """
    serial_col = unique_column_name(pieces, "serial")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        serial_col, monotonically_increasing_id()
    )
    materialized = materialize(indexed, "pieces")
    singletons = materialized.selectExpr(
        f"{serial_col} AS serial",
        "bigint(length) AS length",
        f"{serial_col} AS sequence_id",
        "0L AS offset",
    )
    lengths, counts = _collect_length_histogram(singletons, capacity)
    num_sequences = int(counts.sum())
    num_pending = int(counts[lengths < capacity].sum())

    is_full = col("length") == capacity
    finalized, pending, certificates = (
        [singletons.where(is_full)],
        singletons.where(~is_full),
        [],
    )
    for round_idx in range(exchanges + 1):
        num_partitions = max(math.ceil(num_pending / partition_size), 1)
        packed = materialize(
            _shuffle_and_repack(pending, capacity, num_partitions, round_idx), "packed"
        )
        certificate = packed.groupBy(
            lit(round_idx).alias("round"),
            "partition",
            "sequences",
            "lower_bound",
            "saved",
        ).agg(count_if("exchanged").alias("exchanged"))
        num_saved, num_pending = certificate.agg(
            F.sum("saved"), F.sum("exchanged")
        ).first()
        num_sequences -= num_saved or 0
        certificates.append(certificate)
        finalized.append(packed.where("NOT exchanged"))
        pending = packed.where("exchanged")
        if not num_pending or not num_saved:
            break

    placements = union_all(
        df.select(col("serial").alias(serial_col), "sequence_id", "offset")
        for df in [*finalized, pending]
    )
    return PackingResult(
        materialized.join(placements, serial_col).drop(serial_col),
        union_all(certificates),
        num_sequences,
        bin_count_lower_bound(lengths, counts, capacity),
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per sequence and collect its ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: RaggedArray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_ids.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), pieces_per_doc)
    piece_idx = positions_within_segments(pieces_per_doc)
    offsets = np.append(
        token_ids.offsets[doc_idx] + piece_idx * capacity, len(token_ids.values)
    )
    token_bytes = to_binary_array(
        RaggedArray(offsets, token_ids.values.astype("<i4", copy=False))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(offsets),
            "token_ids": token_bytes.cast(pa.binary()),
        }
    )


def _collect_length_histogram(
    pieces: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending lengths and their counts, collecting at most ``capacity`` valid rows."""
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    rows = sorted(pieces.groupBy(length_or_zero).count().collect())
    lengths, counts = np.array(rows, np.int64).reshape(-1, 2).T
    if 0 in lengths:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return lengths, counts


def _shuffle_and_repack(
    placements: DataFrame, capacity: int, num_partitions: int, seed: int
) -> DataFrame:
    """Hash-partition by sequence and repack. The hash is deterministic, so retries are safe."""
    partition = pmod(xxhash64("sequence_id", lit(seed)), lit(num_partitions))
    return (
        placements.select(
            "serial", "length", "sequence_id", partition.alias("partition")
        )
        .groupBy("partition")
        .applyInArrow(lambda pieces: _repack_partition(pieces, capacity), _ROUND_SCHEMA)
    )


def _repack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("serial", "ascending")])
    serials, lengths = pieces["serial"].to_numpy(), pieces["length"].to_numpy()
    previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)
    num_sequences = int(bins.max()) + 1
    lower_bound = bin_count_lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )

    order = np.argsort(bins, kind="stable")
    serials, lengths, bins = serials[order], lengths[order], bins[order]
    bin_starts = sizes_to_offsets(np.bincount(bins))
    token_offsets = sizes_to_offsets(lengths)
    is_underfilled = np.diff(token_offsets[bin_starts]) < capacity
    summary = {
        "partition": pieces["partition"][0].as_py(),
        "sequences": num_sequences,
        "lower_bound": lower_bound,
        "saved": int(previous_bins.max()) + 1 - num_sequences,
    }
    return pa.table(
        {
            "serial": serials,
            "length": lengths,
            "sequence_id": serials[bin_starts[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_starts[bins]],
            "exchanged": is_underfilled[bins] & (num_sequences > lower_bound),
            **{
                name: np.full(len(serials), value, np.int64)
                for name, value in summary.items()
            },
        }
    )
