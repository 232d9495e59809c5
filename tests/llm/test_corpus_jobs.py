"""Test the built-in corpus jobs against reference SQL and the pipeline on a synthetic corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.builders import collect_multiset, collect_rows
from tests.llm.corpus import make_documents_df, make_labels_df, random_prose
from tests.second_opinion import assert_matches_sql
from tradehouse.llm import queries
from tradehouse.runtime import materialize


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_copies,
        queries.similar_documents,
        queries.quality_verdicts,
        queries.url_verdicts,
    ],
)
def test_job_matches_reference_sql(spark, samples, job):
    sf_dir = samples / "sf0.01"
    assert_matches_sql(job, job(spark, str(sf_dir)), sf_dir)


def test_packed_and_stored_token_counts_match(spark, samples):
    sf_dir = str(samples / "sf0.001")
    packed = queries.packed_pieces(spark, sf_dir).groupBy("doc_id").sum("length")
    assert collect_multiset(packed) == collect_multiset(
        queries.stored_tokens(spark, sf_dir), "doc_id", "n_tokens"
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write 500 clean documents plus bad ones; return the path and the ids each stage must drop."""
    rng = random.Random(17)
    clean_texts = [random_prose(rng, 80) for _ in range(500)]
    rejects_by_stage = {
        "quality_rules": [None, "too short", "again and " * 40]
        + [random_prose(rng, 80).replace(" ", " | ") for _ in range(30)],
        "toxicity": [f"{random_prose(rng, 80)} grobnik" for _ in range(60)],
        "exact_dedup": clean_texts[:20],
        "jaccard_join": [f"{text} indeed" for text in clean_texts[10:40]],
    }
    drop_stages = [None] * len(clean_texts) + [
        stage for stage, texts in rejects_by_stage.items() for _ in texts
    ]
    texts = clean_texts + [
        text for texts in rejects_by_stage.values() for text in texts
    ]
    quality_labels = make_labels_df(
        spark,
        "quality",
        enumerate(int(stage != "quality_rules") for stage in drop_stages),
    )
    toxicity_labels = make_labels_df(
        spark, "toxic", enumerate(int(stage == "toxicity") for stage in drop_stages)
    )
    corpus_dir = tmp_path_factory.mktemp("planted")
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    quality_labels.join(toxicity_labels, "doc_id").where(
        "doc_id % 4 > 0"
    ).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir), {
        name: {i for i, stage in enumerate(drop_stages) if stage == name}
        for name in rejects_by_stage
    }


def test_each_stage_drops_exactly_the_expected_documents(spark, planted, monkeypatch):
    corpus_dir, expected_dropped_ids = planted
    input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang"]
            input_ids.append({doc_id for (doc_id,) in collect_rows(docs, "doc_id")})
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, corpus_dir)
    assert {
        name: before - after
        for (name, _), before, after in zip(stages, input_ids, input_ids[1:])
    } == expected_dropped_ids
    assert sorted(collect_rows(packed, "doc_id")) == [
        (doc_id,) for doc_id in range(500)
    ]


@pytest.mark.parametrize("table", ["odd", "nothing"])
def test_all_stages_handle_edge_case_and_empty_input(spark, planted, request, table):
    docs = input_docs = request.getfixturevalue(table)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, planted[0]), name)
        assert docs.columns == input_docs.columns
    first_pieces = packing_stage(spark, docs, planted[0]).where("piece = 0")
    assert collect_multiset(first_pieces, "doc_id") == collect_multiset(docs, "doc_id")
    assert docs.isEmpty() == input_docs.isEmpty()
