"""Audit the feed for data quality issues that violate no constraint but distort the totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tradehouse.functions.evaluation import split_codegen
from tradehouse.functions.literals import text, string_literal_at
from tradehouse.functions.parsing import parse_date, parse_text, parse_as_type
from tradehouse.model.feed import SUBITEM, Level
from tradehouse.model.star import DATE, FACTS, ITEM_FACT, Fact
from tradehouse.operators.cleaning import clean
from tradehouse.operators.lookup import fits_broadcast, lookup_join
from tradehouse.operators.tables import alias_exprs, create_literal_df, stack, union_all
from tradehouse.runtime import materialize


def find_grain_duplicates(raw_dfs: Mapping[Level, DataFrame]) -> DataFrame:
    """Find duplicate items and sub-items, with the number of files and variants of each.

    A first pass over the grain columns finds the few candidate duplicates. Those are compared by
    a 128-bit fingerprint of their cleaned values, which avoids shuffling long text columns.
    """
    hashed_dfs = {
        level: df.selectExpr("*", _grain_hash_expr(level))
        for level, df in raw_dfs.items()
    }
    hashes = union_all(df.selectExpr("grain_hash") for df in hashed_dfs.values())
    duplicate_hashes = (
        hashes.groupBy("grain_hash").count().where("count > 1").drop("count")
    )
    duplicate_hashes = materialize(duplicate_hashes, "repeated-grains")

    def fingerprint_candidates(level: Level) -> DataFrame:
        def filter_candidates(df: DataFrame) -> DataFrame:
            return lookup_join(
                df,
                duplicate_hashes,
                "grain_hash",
                how="left_semi",
                keys_from=hashed_dfs[level],
            )

        # Filter first to skip cleaning the other rows, unless that would shuffle full-width rows.
        if fits_broadcast(duplicate_hashes):
            return _fingerprint_rows(filter_candidates(hashed_dfs[level]), level)
        return filter_candidates(_fingerprint_rows(hashed_dfs[level], level))

    return (
        union_all(map(fingerprint_candidates, raw_dfs))
        .groupBy("nivel", *SUBITEM.grain)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT file_month) AS file_months"),
            expr("count(DISTINCT high, low) AS variants"),
        )
        .where("row_count > 1")
    )


def count_unknown_references(raw_dfs: Mapping[Level, DataFrame]) -> DataFrame:
    """Count rows that map to the unknown member, by cause, for each foreign key of both facts.

    Both levels are counted per value in one aggregation. A value without item rows will be missing
    from a dimension sourced only from items, so no dimension has to be built or joined.
    """
    roles = list(dict.fromkeys(role for fact in FACTS for role in fact.roles))
    count_columns = {fact: f"{fact.level.name}s" for fact in FACTS}

    def unpivot_raw_values(fact: Fact) -> DataFrame:
        stack_rows = [(str(roles.index(role)), role.source) for role in fact.roles]
        count_exprs = (
            f"{int(other_fact is fact)} AS {name}"
            for other_fact, name in count_columns.items()
        )
        return raw_dfs[fact.level].selectExpr(
            stack(stack_rows, ["role", "value"]), *count_exprs
        )

    def sum_by_value(df: DataFrame) -> DataFrame:
        return df.groupBy("role", "value").agg(
            *(F.sum(c).alias(c) for c in count_columns.values())
        )

    is_date = f"{string_literal_at('role', (role.dimension.name for role in roles))} = {text(DATE.name)}"
    clean_expr = f"IF({is_date}, string({parse_date('value')}), {parse_text('value')})"
    raw_counts = sum_by_value(union_all(map(unpivot_raw_values, FACTS)))
    value_counts = sum_by_value(raw_counts.withColumn("value", expr(clean_expr)))
    key_metadata = create_literal_df(
        value_counts.sparkSession,
        ["role", "fact_name", "key_column", "unknown", "may_miss"],
        (
            (
                i,
                f.table,
                role.key,
                role.dimension.unknown,
                role.dimension in f.missable_dimensions,
            )
            for f in FACTS
            for i, role in enumerate(roles)
            if role in f.roles
        ),
    )
    placeholder_df = key_metadata.selectExpr("role", "NULL", "0", "0")
    return (
        value_counts.union(placeholder_df)
        .join(broadcast(key_metadata), "role")
        .selectExpr(
            "*", f"IF(fact_name = {text(ITEM_FACT.table)}, items, subitems) AS uses"
        )
        .groupBy("fact_name", "key_column")
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(IF(value IS NULL, uses, 0)) AS null_source"),
            expr("sum(IF(value = unknown, uses, 0)) AS named_unknown"),
            expr(
                "sum(IF(may_miss AND items = 0 AND value != unknown, uses, 0)) AS unmatched"
            ),
        )
        .selectExpr("*", "null_source + named_unknown + unmatched AS unknown_rows")
    )


def _grain_hash_expr(level: Level) -> str:
    grain_exprs = [
        parse_as_type(field.name, field.type)
        for field in level.fields
        if field.name in level.grain
    ]
    return f"xxhash64({text(level.name)}, {', '.join(grain_exprs)}) AS grain_hash"


def _fingerprint_rows(raw_df: DataFrame, level: Level) -> DataFrame:
    """Hash each row's cleaned values, including a null bitmask because Spark's hash skips nulls."""
    null_mask = " + ".join(
        f"{1 << i}L * int({name} IS NULL)" for i, name in enumerate(level.columns)
    )
    hash_inputs = ", ".join([null_mask, *level.columns])
    columns = {
        "nivel": text(level.name),
        **dict.fromkeys(SUBITEM.grain, "int(NULL)"),
        **{name: name for name in (*level.grain, "file_month", "grain_hash")},
        **{half: f"xxhash64({text(half)}, {hash_inputs})" for half in ("high", "low")},
    }
    return clean(raw_df, level).selectExpr(*alias_exprs(split_codegen(columns)))
