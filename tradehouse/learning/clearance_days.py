"""Predict the number of days between an item's filing and close-out."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tradehouse.learning import features
from tradehouse.runtime import materialize

ITEM_COLUMNS = (*features.FILING_COLUMNS, "canal", "cancelacion")

_EXTRA_CATEGORIES = {"channel": "canal", "weekday": "weekday(oficializacion)"}
_CLEARANCE_DAYS_SQL = "datediff(cancelacion, oficializacion)"


def fit_clearance_days(items: DataFrame) -> PipelineModel:
    """Fit a model that adds ``predicted_days``, clipped to the range seen in training.

    The label is the log-transformed duration, so the model estimates the typical duration rather
    than the mean, which a few items held for months would dominate. Items that are still open, or
    were closed before their filing date, are excluded.
    """
    encoder = features.build_one_hot_encoder(
        features.FILING_CATEGORIES | _EXTRA_CATEGORIES
    )
    encoded_df = encoder.transform(items.where(f"{_CLEARANCE_DAYS_SQL} >= 0"))
    train_df = materialize(
        encoded_df.selectExpr("features", f"log1p({_CLEARANCE_DAYS_SQL}) AS label"),
        "examples",
    )
    min_label, max_label = train_df.selectExpr(
        "nvl(min(label), 0)", "nvl(max(label), 0)"
    ).first()
    if min_label == max_label:
        return PipelineModel(
            [
                features.build_sql_transformer(
                    predicted_days=f"round(expm1({min_label}D))"
                )
            ]
        )
    regression = LinearRegression(**features.REGRESSION_PARAMS).fit(train_df)
    days_sql = f"round(expm1(least(greatest(prediction, {min_label}D), {max_label}D)))"
    return PipelineModel(
        [encoder, regression, features.build_sql_transformer(predicted_days=days_sql)]
    )


def predict_clearance_days(
    items: DataFrame, cutoff: date = features.LAST_QUARTER_START
) -> DataFrame:
    """Train on items filed before ``cutoff`` and predict for closed items filed on or after it."""
    train_df, test_df = features.split_by_filing_date(items, cutoff)
    return (
        fit_clearance_days(train_df)
        .transform(test_df.where(f"{_CLEARANCE_DAYS_SQL} >= 0"))
        .selectExpr(
            "despacho_cifrado",
            "item",
            f"{_CLEARANCE_DAYS_SQL} AS actual_days",
            "predicted_days",
        )
    )
