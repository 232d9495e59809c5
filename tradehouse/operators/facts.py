"""Build fact tables from cleaned rows and join them back to their dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradehouse.functions.attributes import date_key, month_start
from tradehouse.functions.literals import text
from tradehouse.model.star import (
    BRAND,
    FILING_MONTH,
    UNKNOWN_KEY,
    Dimension,
    Fact,
    Role,
)
from tradehouse.operators.keys import hash_key_expr
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import alias_exprs


def build_fact(
    fact: Fact,
    cleaned_df: DataFrame,
    lookups: Mapping[Dimension, DataFrame],
    key_offset: int = 0,
) -> DataFrame:
    """Build one fact row per cleaned row, replacing dates and business keys with surrogate keys.

    A value gets its hash key unless it is found in its dimension's table in ``lookups``. That table
    must include every member with a different key, or all members if the fact may reference values
    missing from the dimension. Null and unmatched values map to the unknown member.

    Primary keys are greater than ``key_offset`` and are generated before any lookup shuffles rows.
    They are stable under task retries as long as each partition of ``cleaned_df`` keeps its order.
    """
    df = cleaned_df.selectExpr(
        "*", f"monotonically_increasing_id() + {key_offset + 1} AS {fact.key}"
    )
    key_exprs = {role.key: date_key(role.source) for role in fact.date_roles}
    for role in fact.text_roles:
        key_exprs[role.key] = _default_key_expr(fact, role)
        if role.dimension in lookups:
            columns = {
                role.source: role.dimension.business_key,
                role.key: role.dimension.key,
            }
            members = lookups[role.dimension].selectExpr(*alias_exprs(columns))
            df = lookup_join(df, members, role.source, fact.key, keys_from=cleaned_df)
            key_exprs[role.key] = f"coalesce({role.key}, {key_exprs[role.key]})"
    return df.selectExpr(
        fact.key,
        *fact.level.grain,
        *alias_exprs(key_exprs),
        *fact.carried,
        "file_month",
        f"{month_start('oficializacion')} AS {FILING_MONTH}",
    )


def with_attributes(
    fact: Fact,
    fact_df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    columns_by_role: Mapping[Role, Mapping[str, str]],
) -> DataFrame:
    """Add dimension columns to a fact; ``columns_by_role`` maps aliases to columns for each role.

    Brands are joined first, so the rows are still narrow if that join needs a shuffle.
    """
    df = fact_df
    for role in sorted(columns_by_role, key=lambda role: role.dimension is not BRAND):
        columns = {role.key: role.dimension.key, **columns_by_role[role]}
        members = dimensions[role.dimension].selectExpr(*alias_exprs(columns))
        df = lookup_join(df, members, role.key, fact.key, keys_from=fact_df)
    return df


def with_business_keys(
    fact: Fact, fact_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace each of the fact's non-date foreign keys with its member's business key."""
    columns_by_role = {
        role: {role.source: role.dimension.business_key} for role in fact.text_roles
    }
    return with_attributes(fact, fact_df, dimensions, columns_by_role).selectExpr(
        fact.key,
        *fact.level.grain,
        *(role.key for role in fact.date_roles),
        *(role.source for role in fact.text_roles),
        *fact.carried,
    )


def _default_key_expr(fact: Fact, role: Role) -> str:
    if role.dimension in fact.missable_dimensions:
        return f"{UNKNOWN_KEY}L"
    return hash_key_expr(role.source, text(role.dimension.unknown))
