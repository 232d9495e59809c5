"""Shared model utilities: the time-based train/test split and features known at filing time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tradehouse.model.feed import DEFAULT_YEAR, ITEM
from tradehouse.operators.tables import alias_exprs

LAST_QUARTER_START = date(DEFAULT_YEAR, 10, 1)

# Categorical features available at filing time. Amounts are bucketed on a log scale.
FILING_CATEGORIES = {
    "procedure": "destinacion",
    "regime": "regimen",
    "office": "aduana",
    "transport": "medio_transporte",
    "origin": "pais_origen",
    "condition": "uso",
    "sector": "rubro",
    "agreement": "acuerdo",
    "value": "floor(ln(imponible_usd))",
    "weight": "floor(ln(kilo_neto))",
}

FILING_COLUMNS = (
    *ITEM.grain,
    "oficializacion",
    "destinacion",
    "regimen",
    "aduana",
    "medio_transporte",
    "pais_origen",
    "uso",
    "rubro",
    "acuerdo",
    "imponible_usd",
    "kilo_neto",
)

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
_NUM_FEATURES = 2**14

# A light ridge penalty on unstandardized one-hot weights shrinks rare categories towards zero.
REGRESSION_PARAMS = {
    "regParam": 0.002,
    "standardization": False,
    "maxIter": 20,
    "tol": 1e-4,
}


def split_by_filing_date(items: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into items filed before ``cutoff`` and on or after it, dropping null filing dates."""
    is_before_cutoff = col("oficializacion") < lit(cutoff.isoformat()).cast("date")
    return items.where(is_before_cutoff), items.where(~is_before_cutoff)


def build_sql_transformer(**columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds the given SQL expressions as columns."""
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(alias_exprs(columns))} FROM __THIS__"
    )


def build_one_hot_encoder(categories: Mapping[str, str]) -> PipelineModel:
    """Build a pipeline stage that hashes the ``categories`` SQL expressions into ``features``."""
    columns = {f"category_{name}": f"string({sql})" for name, sql in categories.items()}
    hasher = FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return PipelineModel([build_sql_transformer(**columns), hasher])
