"""Extract dimension members from the feed.

Dimensions are processed together as one stacked table of members, in which ``dim_name`` names the
dimension and ``clave`` is the business key. Values are deduplicated within each partition before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tradehouse.functions import attributes
from tradehouse.functions.evaluation import columns_with_pushdown_barrier
from tradehouse.functions.literals import text, string_literal_at
from tradehouse.functions.parsing import parse_date, parse_text
from tradehouse.model.feed import Level
from tradehouse.model.star import (
    DATE,
    DIMENSIONS,
    OPERATION,
    Attribute,
    Dimension,
    get_member_source_columns,
)
from tradehouse.operators.tables import alias_exprs, create_literal_df, stack, union_all


def extract_members(
    cleaned_dfs: Mapping[Level, DataFrame], dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return one row per member in the input, plus one per unknown member (``is_unknown``).

    A member with conflicting attributes takes them all from one row: the first when ordered by
    those attributes, nulls last. The unknown member keeps its default attributes.
    """
    return _build_all_members(
        dimensions, lambda group: _extract_candidates(cleaned_dfs, group)
    )


def extract_raw_members(
    raw_dfs: Mapping[Level, DataFrame], dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Like :func:`extract_members`, for raw rows. Only the distinct raw values are cleaned."""
    return _build_all_members(
        dimensions,
        lambda group: _clean_candidates(_extract_candidates(raw_dfs, group), group),
    )


def deduplicate_members(stacked_df: DataFrame) -> DataFrame:
    """Deduplicate stacked dimension rows by business key, as :func:`extract_members` does."""
    columns = (attribute.name for attribute in _get_attributes(DIMENSIONS))
    return _aggregate_candidates(
        stacked_df.select("dim_name", "clave", *columns), DIMENSIONS
    )


def build_unknown_members(
    spark: SparkSession, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Build each dimension's unknown member, which exists even without input rows."""
    all_attributes = _get_attributes(dimensions)

    def build_row(dimension: Dimension) -> list[str | bool | None]:
        defaults = (
            a.unknown if a in dimension.attributes else None for a in all_attributes
        )
        return [dimension.name, dimension.unknown, *defaults, True]

    columns = [
        "dim_name",
        "clave",
        *(attribute.name for attribute in all_attributes),
        "is_unknown",
    ]
    return create_literal_df(spark, columns, map(build_row, dimensions))


def build_dimension_table(keyed_members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's members and project them to its table schema."""
    dimension_df = keyed_members.where(f"dim_name = {text(dimension.name)}")
    return dimension_df.selectExpr(*alias_exprs(dimension_column_exprs(dimension)))


def dimension_column_exprs(dimension: Dimension) -> dict[str, str]:
    """Map each column of a dimension table to a SQL expression over the stacked, keyed members."""
    if dimension is DATE:
        date_expr = "date(clave)"
        columns = {DATE.key: "int(sk)", DATE.business_key: date_expr}
        return (
            columns
            | attributes.month_attributes(date_expr)
            | attributes.day_attributes(date_expr)
        )
    columns = {dimension.key: "sk", dimension.business_key: "clave"}
    columns |= {attribute.name: attribute.name for attribute in dimension.attributes}
    return columns | (
        attributes.operation_flags("clave") if dimension is OPERATION else {}
    )


def union_member_keys(dimension_dfs: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union the keys of the given dimension tables as ``dim_name``, ``sk`` and ``clave``."""
    return union_all(
        df.selectExpr(
            f"{text(dimension.name)} AS dim_name",
            f"bigint({dimension.key}) AS sk",
            f"string({dimension.business_key}) AS clave",
        )
        for dimension, df in dimension_dfs.items()
    )


def _build_all_members(
    dimensions: Sequence[Dimension],
    get_candidates: Callable[[Sequence[Dimension]], DataFrame],
) -> DataFrame:
    """Aggregate dimensions with attributes separately, keeping rows narrow for the many others."""
    key_only_dims = [dimension for dimension in dimensions if not dimension.attributes]
    attribute_dims = [dimension for dimension in dimensions if dimension.attributes]
    if not key_only_dims or not attribute_dims:
        return _aggregate_candidates(get_candidates(dimensions), dimensions)
    return _aggregate_candidates(
        get_candidates(attribute_dims), attribute_dims
    ).unionByName(
        _aggregate_candidates(get_candidates(key_only_dims), key_only_dims),
        allowMissingColumns=True,
    )


def _get_attributes(dimensions: Sequence[Dimension]) -> list[Attribute]:
    return [attribute for dimension in dimensions for attribute in dimension.attributes]


def _extract_candidates(
    dfs: Mapping[Level, DataFrame], dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the distinct combinations of dimension, business key and attributes as strings."""
    all_attributes = _get_attributes(dimensions)
    columns = ["clave", *(attribute.name for attribute in all_attributes)]

    def build_stack_rows(level: Level) -> list[list[str]]:
        return [
            [
                str(index),
                f"string({source})",
                *(
                    a.source if a in dimension.attributes else text(None)
                    for a in all_attributes
                ),
            ]
            for index, dimension in enumerate(dimensions)
            for source in get_member_source_columns(level, dimension)
        ]

    stacked_df = union_all(
        df.selectExpr(stack(build_stack_rows(level), ["number", *columns]))
        for level, df in dfs.items()
        if build_stack_rows(level)
    )
    name_expr = string_literal_at(
        "number", (dimension.name for dimension in dimensions)
    )
    return stacked_df.distinct().selectExpr(f"{name_expr} AS dim_name", *columns)


def _clean_candidates(
    candidates: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    exprs = {
        name: parse_text(name) for name in candidates.columns if name != "dim_name"
    }
    if DATE in dimensions:
        is_date = f"dim_name = {text(DATE.name)}"
        exprs["clave"] = (
            f"IF({is_date}, string({parse_date('clave')}), {exprs['clave']})"
        )
    return candidates.selectExpr(
        "dim_name", columns_with_pushdown_barrier(alias_exprs(exprs))
    )


def _aggregate_candidates(
    candidates: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    all_attributes = _get_attributes(dimensions)
    valid_df = candidates.where("clave IS NOT NULL").selectExpr(
        "*", "false AS is_unknown"
    )
    grouped = valid_df.union(
        build_unknown_members(valid_df.sparkSession, dimensions)
    ).groupBy("dim_name", "clave")
    if not all_attributes:
        return grouped.agg(expr("any(is_unknown) AS is_unknown"))
    sort_keys = ", ".join(f"{a.name} IS NULL, {a.name}" for a in all_attributes)
    deduplicated_df = grouped.agg(
        expr(f"min(struct(NOT is_unknown, is_unknown, {sort_keys})) AS first")
    )
    return deduplicated_df.selectExpr(
        "dim_name",
        "clave",
        "first.is_unknown",
        *(f"first.{a.name}" for a in all_attributes),
    )
