"""Test BPE merge dropout against SentencePiece and check encode/decode round trips."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.builders import collect_multiset, collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    random_edge_case_text,
    edge_case_rows,
    random_prose,
)
from tests.llm.test_token_counts import UNIGRAM_TRAINER_SPEC, build_unigram_model
from tradehouse.llm import merge_agenda
from tradehouse.llm.batches import RaggedArray
from tradehouse.llm.merge_dropout import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tradehouse.runtime import session_settings

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
RNG = random.Random(11)
TEXTS = [
    *(random_edge_case_text(RNG, RNG.randint(0, 40)) for _ in range(2000)),
    *(random_prose(RNG, 30) for _ in range(300)),
    *(
        character * length
        for character in " -a"
        for length in (2, 17, 127, 128, 129, 700)
    ),
    "international" * 40,
]


@pytest.fixture(scope="module")
def model(piece_vocabulary) -> bytes:
    return Path(piece_vocabulary).read_bytes()


@pytest.fixture(scope="module")
def encode(model):
    encoder = PieceEncoder(model)

    def encode_texts(texts: list[str], dropout: float) -> list[list[int]]:
        keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, len(texts))
        return encoder.encode(pa.array(texts), keys, dropout).to_arrow().to_pylist()

    return encode_texts


def test_ids_match_sentencepiece_without_dropout(model, encode):
    assert encode(TEXTS, 0.0) == SentencePieceProcessor(model_proto=model).encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_text_round_trips_with_dropout(model, encode, dropout):
    texts = [*TEXTS, "▁", "a▁b ▁"]
    ids = encode(texts, dropout)
    assert (
        PieceDecoder(model).decode(RaggedArray.of(pa.array(ids))).to_pylist() == texts
    )
    assert list(map(SentencePieceProcessor(model_proto=model).decode, ids)) == texts


def test_vectorized_merges_match_heap_based_merges(encode, monkeypatch):
    vectorized_ids = encode(TEXTS, 0.3)
    monkeypatch.setattr(merge_agenda, "_RUN_WIDTHS", (1,))
    assert encode(TEXTS, 0.3) == vectorized_ids


def test_ids_are_independent_of_block_size(encode, monkeypatch):
    expected = encode(TEXTS, 0.3)
    monkeypatch.setattr(merge_agenda, "_BLOCK", 61)
    assert encode(TEXTS, 0.3) == expected


def test_each_character_pair_is_looked_up_once(encode, monkeypatch):
    lookup_sizes = []
    original_get = merge_agenda._PerfectHashMap.get

    def counting_get(hash_map, keys):
        lookup_sizes.append(keys.size)
        return original_get(hash_map, keys)

    monkeypatch.setattr(merge_agenda._PerfectHashMap, "get", counting_get)
    text = "international trade " * 500
    encode([text], 1.0)
    assert len(text) <= sum(lookup_sizes) < 1.01 * len(text)


def test_segmentation_distribution_matches_sentencepiece_sampling(model, encode):
    words = ["unrelated"] * 20_000
    processor = SentencePieceProcessor(model_proto=model)
    actual = Counter(map(tuple, encode(words, 0.2)))
    expected = Counter(
        map(tuple, processor.encode(words, enable_sampling=True, alpha=0.2))
    )
    assert len(actual) > 20
    assert (actual - expected).total() < 0.05 * len(words)


def test_sampling_depends_only_on_seed_and_doc_id(spark, piece_vocabulary):
    docs = make_documents_df(spark, [(doc_id, TEXTS[2001]) for doc_id in range(20)])

    def collect_piece_ids(df, seed):
        return dict(
            collect_rows(
                encode_pieces(df, piece_vocabulary, seed=seed), "doc_id", "piece_ids"
            )
        )

    baseline_ids = collect_piece_ids(docs, 1)
    other_seed_ids = collect_piece_ids(docs, 2)
    assert collect_piece_ids(docs.repartition(4), 1) == baseline_ids
    assert (
        len(
            {
                tuple(pieces)
                for pieces in (*baseline_ids.values(), *other_seed_ids.values())
            }
        )
        > 35
    )


def test_edge_case_and_empty_inputs_round_trip(odd, nothing, piece_vocabulary):
    decoded = decode_pieces(encode_pieces(odd, piece_vocabulary), piece_vocabulary)
    assert decoded.columns == [*odd.columns, "decoded"]
    assert collect_multiset(decoded, "doc_id", "decoded") == Counter(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    assert (
        decode_pieces(
            encode_pieces(nothing, piece_vocabulary), piece_vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize(("chosen", "bound"), [(None, 5 * 2**20), ("1m", 2 * 2**20)])
def test_arrow_batch_size_is_bounded(spark, piece_vocabulary, chosen, bound):
    def measure_largest_batch(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 5000) AS text"
    )
    with session_settings(spark, {MAX_BATCH_BYTES_CONF: chosen or "64m"}):
        if not chosen:
            spark.conf.unset(MAX_BATCH_BYTES_CONF)
        [(max_batch_bytes,)] = collect_rows(
            encode_pieces(docs, piece_vocabulary).mapInArrow(
                measure_largest_batch, "size long"
            )
        )
    assert max_batch_bytes < bound


def test_decodes_null_special_and_invalid_ids(spark, model, piece_vocabulary):
    [token_id] = SentencePieceProcessor(model_proto=model).encode("the")
    id_lists = [
        None,
        [],
        [1, token_id, token_id, 2],
        [token_id, None, -5, 10**6],
        [3 + 0xFF],
    ]
    df = table(spark, id=range(5), piece_ids=pa.array(id_lists, pa.list_(pa.int32())))
    decoded = sorted(collect_rows(decode_pieces(df, piece_vocabulary), "id", "decoded"))
    assert [text for _, text in decoded] == [
        "",
        "",
        "the the",
        "the" + " ⁇ " * 3,
        "\ufffd",
    ]


def test_rejects_unsupported_models(model):
    with pytest.raises(ValueError, match="byte pieces"):
        PieceEncoder(build_unigram_model({"a": -1}))
    with pytest.raises(ValueError, match="merges"):
        PieceEncoder(model + UNIGRAM_TRAINER_SPEC)
