"""Test packing bounds against exhaustive search and sequences against the reference tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_multiset, collect_rows, table
from tests.llm.corpus import make_documents_df, edge_case_rows
from tradehouse.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from tradehouse.llm.packing import assemble_sequences, tokenize_and_split, pack


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:index], load + length, *loads[index + 1 :])))
            for loads in packings
            for index, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def compute_lower_bound(lengths: list[int], capacity: int) -> int:
    return bin_count_lower_bound(*np.unique(lengths, return_counts=True), capacity)


def sequence_loads(placements) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(placements, "sequence_id", "offset", "length")
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return list(loads.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=9))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in expected_loads if load + length <= 24), default=0
        )
        if best_fit_load:
            expected_loads.remove(best_fit_load)
        expected_loads.append(best_fit_load + length)
    loads = np.bincount(best_fit_decreasing(np.array(lengths), 24), lengths)
    assert sorted(loads) == sorted(expected_loads)
    assert (
        -(-sum(lengths) // 24)
        <= compute_lower_bound(lengths, 24)
        <= optimal_bin_count(lengths, 24)
        <= len(loads)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([80] * 4 + [21] * 8, 6)],
)
def test_lower_bound_accounts_for_individual_item_sizes(lengths, bins):
    assert compute_lower_bound(lengths, 100) == bins


def test_exchanges_between_partitions_with_optimality_gap_reduce_sequence_count(spark):
    rng = random.Random(3)
    pieces = table(
        spark, length=[rng.randint(15, 70) for _ in range(3000)] + [100] * 50
    )
    baseline, repacked = (
        pack(pieces, 100, partition_size=60, exchanges=n) for n in (0, 3)
    )
    loads = sequence_loads(repacked.placements)
    assert max(loads) <= 100
    assert collect_multiset(repacked.placements, "length") == collect_multiset(pieces)
    assert repacked.lower_bound <= len(loads) == repacked.sequences < baseline.sequences
    certificates = collect_rows(
        repacked.certificates, "sequences - lower_bound", "saved", "exchanged"
    )
    assert all(gap >= 0 and saved >= 0 for gap, saved, _ in certificates)
    assert {(gap > 0, exchanged > 0) for gap, _, exchanged in certificates} == {
        (0, 0),
        (1, 1),
    }


def test_splits_only_documents_exceeding_capacity(spark, word_vocabulary):
    docs = make_documents_df(spark, [(n, "a " * n) for n in (3, 4, 8)])
    pieces = tokenize_and_split(docs, word_vocabulary, capacity=4, end_id=0)
    assert sorted(collect_rows(pieces, "doc_id", "piece", "start", "length")) == [
        (3, 0, 0, 4),
        (4, 0, 0, 4),
        (4, 1, 4, 1),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
        (8, 2, 8, 1),
    ]


def test_sequences_preserve_token_ids_of_edge_case_rows(
    odd, word_vocabulary, library_ids
):
    packing = pack(
        tokenize_and_split(odd, word_vocabulary, capacity=128, end_id=0), 128
    )
    actual = Counter()
    for _, token_bytes, doc_ids, offsets in collect_rows(
        assemble_sequences(packing.placements)
    ):
        ids = np.frombuffer(token_bytes, "<u4")
        assert len(ids) <= 128
        actual.update(
            zip(
                doc_ids, (tuple(piece.tolist()) for piece in np.split(ids, offsets[1:]))
            )
        )
    encoded = [(doc_id, (*library_ids(text), 0)) for doc_id, text in edge_case_rows()]
    assert actual == Counter(
        (doc_id, ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )


def test_preserves_extra_columns(spark):
    pieces = table(spark, length=[2, 2, 2], serial=["a", "a", None], offset=[9, 9, 9])
    placements = pack(pieces, 4).placements
    assert collect_multiset(placements, "serial") == {("a",): 2, (None,): 1}
    assert sorted(sequence_loads(placements)) == [2, 4]


@pytest.mark.parametrize("length", [0, 5, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack(table(spark, length=[1, length]), 4)


def test_empty_input_produces_no_sequences(nothing, word_vocabulary):
    packing = pack(
        tokenize_and_split(nothing, word_vocabulary, capacity=8, end_id=0), 8
    )
    assert (packing.placements.count(), packing.sequences, packing.lower_bound) == (
        0,
        0,
        0,
    )
