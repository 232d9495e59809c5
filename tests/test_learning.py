"""Tests for holdout accuracy on the sample tables and for empty or degenerate training data."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.builders import cleaned, collect_rows, make_rows
from tradehouse.learning.clearance_days import predict_clearance_days
from tradehouse.learning.features import LAST_QUARTER_START, split_by_filing_date
from tradehouse.learning.red_channel import score_red_channel
from tradehouse.learning.sectors import SectorModel, fit_sectors, predict_sectors
from tradehouse.model.feed import ITEM
from tradehouse.queries import studies
from tradehouse.queries.workspace import items

COLUMNS = "oficializacion cancelacion canal mercaderia rubro"
TRAIN_ROWS = make_rows(
    COLUMNS, ("30/09/2025", "04/10/2025", "R", "tornillo", "METALES")
)
TEST_ROWS = make_rows(COLUMNS, ("01/10/2025", "02/10/2025", "V", "???", None))


@pytest.fixture
def folder(samples) -> str:
    return str(samples / "sf0.1")


def test_red_channel_auc_exceeds_threshold(spark, folder):
    scores_pdf = studies.red_channel_scores(spark, folder).toPandas()
    n_pos = scores_pdf.is_red.sum()
    n_neg = (~scores_pdf.is_red).sum()
    u_statistic = (
        scores_pdf.score.rank()[scores_pdf.is_red].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) > 0.72
    assert scores_pdf.score.between(0, 1).all()


def test_clearance_predictions_outperform_median_baseline(spark, folder):
    train_df, _ = split_by_filing_date(
        items(spark, folder, "oficializacion", "cancelacion"), LAST_QUARTER_START
    )
    durations_df = train_df.selectExpr(
        "datediff(cancelacion, oficializacion) AS days"
    ).where("days >= 0")
    [(median,)] = collect_rows(durations_df, "median(days)")
    predictions_pdf = studies.clearance_predictions(spark, folder).toPandas()
    mae = (predictions_pdf.actual_days - predictions_pdf.predicted_days).abs().mean()
    assert mae < 0.7 * (predictions_pdf.actual_days - median).abs().mean()
    assert (predictions_pdf.predicted_days >= 0).all()


@pytest.mark.parametrize(("sample", "bar"), [("sf0.1", 0.75), ("sf0.01", 0.35)])
def test_sector_accuracy_exceeds_threshold(spark, samples, sample, bar):
    predictions_df = studies.sector_predictions(spark, str(samples / sample))
    [(accuracy,)] = collect_rows(predictions_df, "avg(int(rubro = predicted_rubro))")
    assert accuracy > bar


def test_sector_model_trains_on_earlier_descriptions_and_ignores_case(spark):
    rows = make_rows(
        "item oficializacion mercaderia rubro",
        ("1", "01/01/2025", "tornillo de acero", "METALES"),
        ("2", "01/01/2025", "CAMISA DE ALGODÓN", "ROPA"),
        ("3", "01/11/2025", "Algodón", "NUEVO"),
        ("4", "01/11/2025", "de " * 9000 + "TORNILLO", "NUEVO"),
        ("5", None, "camisa", None),
    )
    predictions_df = predict_sectors(cleaned(spark, ITEM, rows))
    assert sorted(collect_rows(predictions_df, "item", "predicted_rubro")) == [
        (3, "ROPA"),
        (4, "METALES"),
    ]


def test_saved_model_predicts_from_description_only(spark, tmp_path):
    rows = make_rows("mercaderia rubro", ("tornillo", "METALES"), ("camisa", "ROPA Ñ"))
    train_df = cleaned(spark, ITEM, rows)
    fit_sectors(train_df).save(str(tmp_path / "model"))
    model = SectorModel.load(spark, str(tmp_path / "model"))
    predictions_df = model.transform(train_df.select("mercaderia"))
    assert collect_rows(predictions_df, "predicted_rubro") == [
        ("METALES",),
        ("ROPA Ñ",),
    ]


def test_sector_model_handles_high_cardinality_labels(spark, either_lookup):
    train_df = spark.range(5000).selectExpr(
        "'S' || id AS rubro", "'caja de w' || id AS mercaderia"
    )
    model = fit_sectors(train_df)
    assert collect_rows(
        model.transform(train_df), "count_if(predicted_rubro = rubro)"
    ) == [(5000,)]
    assert model.votes.where("word IN ('CAJA', 'DE')").isEmpty()


@pytest.mark.parametrize(
    ("model", "untrained", "from_one_example"),
    [
        (score_red_channel, 0.5, 2 / 3),
        (predict_clearance_days, 0.0, 4.0),
        (predict_sectors, None, "METALES"),
    ],
)
def test_models_predict_with_zero_or_one_training_row(
    spark, model, untrained, from_one_example
):
    def predict(rows):
        return [row[-1] for row in collect_rows(model(cleaned(spark, ITEM, rows)))]

    assert predict(TEST_ROWS) == [untrained]
    assert predict(TRAIN_ROWS + TEST_ROWS) == [from_one_example]


def test_conflicting_labels_yield_intermediate_predictions(spark):
    conflicting_rows = make_rows(
        COLUMNS, ("30/09/2025", "30/09/2025", "V", "tornillo", "METALES")
    )
    items_df = cleaned(spark, ITEM, TRAIN_ROWS + conflicting_rows + TEST_ROWS)
    assert collect_rows(score_red_channel(items_df), "score") == [(pytest.approx(0.5),)]
    assert 0 <= predict_clearance_days(items_df).first().predicted_days <= 4


def test_models_score_after_session_uses_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    conflicting_rows = make_rows(
        COLUMNS, ("30/09/2025", "30/09/2025", "V", "tornillo", "METALES")
    )
    items_df = cleaned(session, ITEM, TRAIN_ROWS * 3 + conflicting_rows + TEST_ROWS)
    assert 0 <= predict_clearance_days(items_df).first().predicted_days <= 4
    assert collect_rows(score_red_channel(items_df), "score") == [
        (pytest.approx(0.75),)
    ]
