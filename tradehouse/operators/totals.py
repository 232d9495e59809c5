"""Aggregate named measures from detail rows or from finer-grained aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tradehouse.model.measures import MEASURES


def aggregate_measures(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate cleaned or fact rows. ``group_by`` holds column names or aliased SQL."""
    agg_exprs = (expr(f"{MEASURES[name].sql} AS {name}") for name in measures)
    return df.groupBy(*map(expr, group_by)).agg(*agg_exprs)


def aggregate_grouping_sets(
    df: DataFrame, groupings: Mapping[frozenset[str], Sequence[str]]
) -> DataFrame:
    """Like :func:`aggregate_measures`, for several grouping sets in one pass.

    Each set has its own measures. A row's ``place`` is the index of its set in ``groupings``.
    """
    columns = sorted(set().union(*groupings))
    # Spark's grouping ID has a bit set for each column excluded from the grouping set.
    grouping_ids = {
        group_by: str(
            sum(
                2**bit
                for bit, column in enumerate(reversed(columns))
                if column not in group_by
            )
        )
        for group_by in groupings
    }

    def build_agg_expr(name: str) -> Column:
        matching_ids = ", ".join(
            grouping_ids[group_by]
            for group_by, measures in groupings.items()
            if name in measures
        )
        return expr(
            MEASURES[name].where(f"grouping_id() IN ({matching_ids})").sql
        ).alias(name)

    return df.groupingSets([sorted(group_by) for group_by in groupings], *columns).agg(
        expr(
            f"array_position(array({', '.join(grouping_ids.values())}), grouping_id()) - 1 AS place"
        ),
        *map(build_agg_expr, sorted(set().union(*groupings.values()))),
    )


def roll_up(
    totals_df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Roll up aggregated measures to a coarser grain."""
    return totals_df.groupBy(*group_by).agg(*map(summed, measures))


def summed(measure: str) -> Column:
    """Sum a measure's totals, casting back to its type to leave precision for later arithmetic."""
    return expr(f"CAST(sum({measure}) AS {MEASURES[measure].type}) AS {measure}")
