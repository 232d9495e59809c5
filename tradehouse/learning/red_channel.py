"""Predict the probability that customs assigns an item to the red inspection channel."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tradehouse.learning import features
from tradehouse.runtime import materialize, scratch_folder
from tradehouse.sources.filesystem import FileSystem

ITEM_COLUMNS = (*features.FILING_COLUMNS, "canal")

_HAS_CHANNEL = "canal IN ('V', 'N', 'R')"


def fit_red_channel(items: DataFrame) -> PipelineModel:
    """Fit a logistic regression where ``probability[1]`` is the red-channel probability.

    Only items in the green, orange or red channel are used. If either class is missing from the
    training data, the model predicts the Laplace-smoothed red-channel rate for every item.
    """
    encoder = features.build_one_hot_encoder(features.FILING_CATEGORIES)
    encoded_df = encoder.transform(items.where(_HAS_CHANNEL))
    train_df = materialize(
        encoded_df.selectExpr("features", "int(canal = 'R') AS label"), "examples"
    )
    total_count, red_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < red_count < total_count:
        regression = LogisticRegression(**features.REGRESSION_PARAMS).fit(train_df)
        return PipelineModel(
            [encoder, _strip_training_summary(items.sparkSession, regression)]
        )
    red_prior = (red_count + 1) / (total_count + 2)
    prior_stage = features.build_sql_transformer(
        other_share=f"{1 - red_prior}D", red_share=f"{red_prior}D"
    )
    assembler = VectorAssembler(
        inputCols=["other_share", "red_share"], outputCol="probability"
    )
    return PipelineModel([prior_stage, assembler])


def score_red_channel(
    items: DataFrame, cutoff: date = features.LAST_QUARTER_START
) -> DataFrame:
    """Train on items filed before ``cutoff``; return labels and scores for those filed since."""
    train_df, test_df = features.split_by_filing_date(items, cutoff)
    return (
        fit_red_channel(train_df)
        .transform(test_df.where(_HAS_CHANNEL))
        .withColumn("score", vector_to_array("probability")[1])
        .selectExpr("despacho_cifrado", "item", "canal = 'R' AS is_red", "score")
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession and would be serialized with every scoring task. A
    session that has observed a query, as exports do to count rows, cannot be serialized.
    """
    model_dir = scratch_folder(spark, "regression")
    model.write().session(spark).save(model_dir)
    reloaded_model = LogisticRegressionModel.read().session(spark).load(model_dir)
    FileSystem(spark, model_dir).remove(model_dir)
    return reloaded_model
