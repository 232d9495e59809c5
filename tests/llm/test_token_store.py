"""Tests for token IDs against the ``tokenizers`` library, and for the token store's file layout."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.builders import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    random_edge_case_text,
    edge_case_rows,
    random_prose,
)
from tradehouse.llm.batches import WordCache
from tradehouse.llm.sources import vocabulary_path
from tradehouse.llm.token_store import StorageLayout, TokenStore
from tradehouse.llm.tokenizing import TextEncoder, ids_crc32

RNG = random.Random(4)
ROWS = [
    (doc_id, random_prose(RNG, RNG.randint(0, 80)))
    for doc_id in RNG.sample(range(9000), 900)
]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, word_vocabulary, tmp_path_factory) -> TokenStore:
    token_store = TokenStore(
        spark, str(tmp_path_factory.mktemp("tokens") / request.param)
    )
    layout = StorageLayout(request.param, row_group_bytes=20_000, page_rows=16)
    token_store.write(
        make_documents_df(spark, ROWS),
        word_vocabulary,
        end_id=1,
        layout=layout,
        files=3,
    )
    return token_store


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_reference_on_edge_case_text(vocabulary, by_word):
    rng = random.Random(5)
    path = vocabulary_path(vocabulary)
    texts = [random_edge_case_text(rng, rng.randint(0, 30)) for _ in range(4000)]
    encoder = TextEncoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    [(_, ids)] = encoder.encode(pa.array(texts), end_id=7)
    assert encoder.by_word == by_word
    assert ids.to_arrow().to_pylist() == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_word_cache_respects_size_limit():
    cache = WordCache(pc.utf8_length, max_bytes=1000)
    rng = random.Random(6)
    for _ in range(20):
        words = [
            "first",
            *map(str, rng.sample(range(300), 30)),
            "long" * rng.choice([1, 500]),
        ]
        assert cache.of_each(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache.known.nbytes <= 1000 and cache.known["word"][0].as_py() == "first"


def test_documents_round_trip_with_offsets_in_id_order(
    store, library_ids, either_lookup
):
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in sorted(ROWS)]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert sorted(collect_rows(store.read())) == [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(encoded, offsets)
    ]


def test_files_are_sorted_by_id_and_use_requested_layout(store):
    files = list(
        map(pq.ParquetFile, sorted(Path(store.folder).glob("documents/*.parquet")))
    )
    stored_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert len(files) == 3 and stored_ids == sorted(doc_id for doc_id, _ in ROWS)
    assert all(file.num_row_groups > 1 for file in files)
    row_group = files[0].metadata.row_group(0)
    doc_id_chunk = row_group.column(0)
    token_ids_chunk = row_group.column(row_group.num_columns - 1)
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index
    encoding = (
        "DELTA_BINARY_PACKED" if store.folder.endswith("delta") else "RLE_DICTIONARY"
    )
    assert encoding in token_ids_chunk.encodings


def test_read_span_crosses_document_and_file_boundaries(store, library_ids):
    stream = [token for _, text in sorted(ROWS) for token in (*library_ids(text), 1)]
    for start, stop in [
        (5, 6),
        (700, len(stream) - 900),
        (len(stream) - 3, 2**40),
        (9, 9),
    ]:
        segments = sorted(
            collect_rows(store.read_span(start, stop), "start", "token_ids")
        )
        assert [token for _, ids in segments for token in ids] == stream[start:stop]


def test_reads_use_column_pruning_and_predicate_pushdown(store, capsys):
    store.read_metadata().where("doc_id < 50").explain("formatted")
    plan = capsys.readouterr().out
    assert "token_ids" not in plan and "LessThan(doc_id,50)" in plan
    store.read_span(10, 20).explain("formatted")
    assert "LessThan(part_start,20)" in capsys.readouterr().out


def test_stores_edge_case_rows_without_data_loss(
    spark, odd, word_vocabulary, library_ids, tmp_path
):
    store = TokenStore(spark, str(tmp_path))
    store.write(odd, word_vocabulary, end_id=1, metadata=["lang", "part", "a.b"])
    checksums_df = store.read().withColumn("crc", ids_crc32(col("token_ids")))
    rows = sorted(
        collect_rows(
            checksums_df, "start", "n_tokens", "doc_id", "crc", "metadata.part"
        )
    )
    assert [row[0] for row in rows] == [0, *accumulate(row[1] for row in rows[:-1])]
    assert [row[2] for row in rows[:4]] == [None, None, None, -(2**63)]
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in edge_case_rows()]
    assert Counter(row[2:] for row in rows) == Counter(
        (doc_id, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), "part")
        for doc_id, ids in encoded
    )


def test_empty_input_writes_empty_store(spark, nothing, word_vocabulary, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(nothing, word_vocabulary, end_id=1)
    assert store.read().isEmpty() and store.read_span(0, 5).isEmpty()


def test_identical_rows_are_distributed_across_files(
    spark, word_vocabulary, library_ids, tmp_path
):
    docs_df = spark.range(0, 1200, 1, 12).selectExpr(
        "bigint(NULL) AS doc_id", "'the same' AS text"
    )
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(docs_df, word_vocabulary, end_id=1, files=4)
    rows_per_file_df = (
        spark.read.parquet(f"{store.folder}/documents").groupBy("part").count()
    )
    assert (
        max(row_count for (row_count,) in collect_rows(rows_per_file_df, "count"))
        <= 400
    )
    tokens_per_doc = len(library_ids("the same")) + 1
    assert sorted(collect_rows(store.read(), "start")) == [
        (i * tokens_per_doc,) for i in range(1200)
    ]
