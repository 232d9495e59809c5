"""Convert raw string rows to typed rows and profile the values lost in cleaning."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from tradehouse.functions.evaluation import split_codegen, columns_with_pushdown_barrier
from tradehouse.functions.literals import identifier, text
from tradehouse.functions.parsing import parse_text, parse_as_type
from tradehouse.model.feed import TEXT, Field, Level
from tradehouse.operators.tables import alias_exprs, stack, union_all


def conform_columns(source_df: DataFrame, level: Level) -> DataFrame:
    """Rename and reorder string columns from the feed's headers to match the level's schema.

    Headers are stripped and matched case-sensitively; the first of any duplicates is used. Unknown
    columns are dropped and missing ones are null. This is the entry point for other Spark sources.
    """
    headers = [name.strip() for name in source_df.columns]
    positional_df = source_df.toDF(*(f"field_{index}" for index in range(len(headers))))
    source_exprs = {
        f.name: (
            f"field_{headers.index(f.header)}" if f.header in headers else text(None)
        )
        for f in level.fields
    }
    return positional_df.selectExpr(*alias_exprs(source_exprs))


def clean(
    raw_df: DataFrame, level: Level, subset: Collection[str] | None = None
) -> DataFrame:
    """Parse the level's columns, or a ``subset``, to their types. Other columns pass through.

    Returns one row per input row and supports both batch and streaming DataFrames.
    """
    types = {f.name: f.type for f in level.fields if subset is None or f.name in subset}
    exprs = {
        identifier(name): (
            parse_as_type(name, types[name]) if name in types else identifier(name)
        )
        for name in raw_df.columns
    }
    return raw_df.selectExpr(*alias_exprs(split_codegen(exprs)))


def clean_for_filtering(
    raw_df: DataFrame, level: Level, columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`clean` to the filter ``columns``, placing the cleaned columns first.

    Columns that need no cleaning are unchanged, so filters on them still push down to the scan.
    """
    fields = [name for name in columns if name in level.columns]
    passthrough = (identifier(name) for name in raw_df.columns if name not in fields)
    return clean(raw_df, level, fields).selectExpr(
        columns_with_pushdown_barrier(fields), *passthrough
    )


def profile_cleaning_losses(raw_dfs: Mapping[Level, DataFrame]) -> DataFrame:
    """Count missing, unparseable and valid values per level and column."""
    return union_all(_profile_level(df, level) for level, df in raw_dfs.items())


def _profile_level(raw_df: DataFrame, level: Level) -> DataFrame:
    flags_df = raw_df.selectExpr(
        *alias_exprs(split_codegen({f.name: _is_parseable(f) for f in level.fields}))
    )
    counts_df = flags_df.selectExpr(
        "count(*) AS row_count",
        *(f"count({name}) AS given_{name}" for name in level.columns),
        *(f"count_if({name}) AS kept_{name}" for name in level.columns),
    )
    stack_rows = [
        (text(name), f"given_{name}", f"kept_{name}") for name in level.columns
    ]
    return counts_df.selectExpr(
        "row_count", stack(stack_rows, ["column_name", "given", "kept"])
    ).selectExpr(
        f"{text(level.name)} AS nivel",
        "column_name",
        "row_count - given AS missing",
        "given - kept AS unreadable",
        "kept",
    )


def _is_parseable(field: Field) -> str:
    """Return SQL that is true for a valid value, false if unparseable and null if missing."""
    parseable_case = (
        f"WHEN {parse_as_type(field.name, field.type)} IS NOT NULL THEN true"
    )
    if field.type == TEXT:
        return f"CASE {parseable_case} END"
    return f"CASE {parseable_case} WHEN {parse_text(field.name)} IS NOT NULL THEN false END"
