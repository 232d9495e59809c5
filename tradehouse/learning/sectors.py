"""Predict an item's product sector from its free-text description.

The model is complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance
between sectors. It is stored as a table of word-sector weights, so it scales to any number of
words and sectors and trains on every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log1p, xxhash64

from tradehouse.functions.literals import text
from tradehouse.learning import features
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import create_literal_df, unique_column_name
from tradehouse.runtime import drop_materialized, materialize, run_concurrently

ITEM_COLUMNS = ("despacho_cifrado", "item", "oficializacion", "rubro", "mercaderia")

_WORD_PATTERN = text(r"[\p{L}\p{M}\p{Nd}]+")
_EXPLODE_WORDS_SQL = f"explode(array_distinct(regexp_extract_all(upper(lower(mercaderia)), {_WORD_PATTERN}, 0)))"
_SMOOTHING = 0.5
# A vote's weight is the log ratio of a word's overall frequency to its frequency outside a sector.
# Weights below this threshold are noise. A sector needs about 5% of a word's occurrences to reach
# it, so a word votes for at most 20 sectors, and for none if it is equally frequent in all.
_MIN_VOTE_WEIGHT = 0.05


@dataclass(frozen=True)
class SectorModel:
    """Classifier using ``votes`` (``word``, ``rubro``, ``weight``); falls back to ``commonest``."""

    votes: DataFrame
    commonest: str | None

    def transform(self, items: DataFrame) -> DataFrame:
        """Add ``predicted_rubro``, scoring each distinct ``mercaderia`` once. Break ties by name."""
        join_key = unique_column_name(items, "description")
        description_hash = xxhash64("mercaderia").alias(join_key)
        words_df = (
            items.select("mercaderia")
            .distinct()
            .select(description_hash, expr(_EXPLODE_WORDS_SQL))
        )
        top_sectors_df = (
            lookup_join(
                words_df.toDF(join_key, "word"),
                self.votes,
                "word",
                join_key,
                how="inner",
                unique=False,
            )
            .groupBy(join_key, "rubro")
            .agg(F.sum("weight").alias("score"))
            .groupBy(join_key)
            .agg(expr("min_by(rubro, (-score, rubro)) AS predicted_rubro"))
        )
        prediction = expr(f"nvl(predicted_rubro, {text(self.commonest)})")
        predictions_df = lookup_join(
            items.select("*", description_hash),
            materialize(top_sectors_df, "sectors"),
            join_key,
        )
        return predictions_df.withColumn("predicted_rubro", prediction).drop(join_key)

    def save(self, folder: str) -> None:
        self.votes.write.parquet(f"{folder}/votes")
        fallback_df = create_literal_df(
            self.votes.sparkSession, ["rubro"], [[self.commonest]]
        )
        fallback_df.write.parquet(f"{folder}/commonest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SectorModel:
        most_common_sector = spark.read.parquet(f"{folder}/commonest").first().rubro
        return cls(spark.read.parquet(f"{folder}/votes"), most_common_sector)


def fit_sectors(items: DataFrame) -> SectorModel:
    """Fit on items with non-null ``mercaderia`` and ``rubro``. With none, predictions are null."""
    train_df = items.select("rubro", "mercaderia").dropna()
    sector_sizes_df = train_df.groupBy("rubro").count()
    by_word_and_sector = train_df.selectExpr(
        "rubro", f"{_EXPLODE_WORDS_SQL} AS word"
    ).groupBy("word", "rubro")
    counts_df = materialize(
        by_word_and_sector.agg(count("*").alias("uses")), "word-uses"
    )

    def sum_counts_by(group_col: str) -> DataFrame:
        return materialize(
            counts_df.groupBy(group_col).agg(F.sum("uses").alias(f"of_{group_col}")),
            "word-totals",
        )

    word_totals_df, sector_totals_df, total_count, most_common_sector = (
        run_concurrently(
            items.sparkSession,
            lambda: sum_counts_by("word"),
            lambda: sum_counts_by("rubro"),
            lambda: counts_df.agg(F.sum("uses")).first()[0] or 0,
            lambda: sector_sizes_df.selectExpr(
                "min_by(rubro, (-count, rubro))"
            ).first()[0],
        )
    )

    def log_complement(count_col: str, total: Column | int) -> Column:
        return log1p(-col(count_col) / (total + _SMOOTHING))

    weight = log_complement("of_rubro", total_count) - log_complement(
        "uses", col("of_word")
    )
    joined_df = lookup_join(counts_df, word_totals_df, "word", "rubro")
    joined_df = lookup_join(
        joined_df, sector_totals_df, "rubro", "word", keys_from=counts_df
    )
    pruned_df = joined_df.where(weight >= _MIN_VOTE_WEIGHT)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    votes_df = materialize(
        pruned_df.select("word", "rubro", weight.cast("decimal(8,6)").alias("weight")),
        "votes",
    )
    drop_materialized(counts_df, word_totals_df, sector_totals_df)
    return SectorModel(votes_df, most_common_sector)


def predict_sectors(
    items: DataFrame, cutoff: date = features.LAST_QUARTER_START
) -> DataFrame:
    """Train on items filed before ``cutoff``; classify those filed since that have a description.

    The prediction can be used to impute a missing ``rubro`` or to validate a declared one.
    """
    train_df, test_df = features.split_by_filing_date(items, cutoff)
    predictions_df = fit_sectors(train_df).transform(
        test_df.where("mercaderia IS NOT NULL")
    )
    return predictions_df.select("despacho_cifrado", "item", "rubro", "predicted_rubro")
