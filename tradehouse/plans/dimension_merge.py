"""Insert-only merges of new members into stored dimensions. Existing rows and keys never change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehouse.model.star import Dimension
from tradehouse.operators.dimensions import build_dimension_table, union_member_keys
from tradehouse.operators.keys import assign_incremental_keys
from tradehouse.sources.warehouse import Warehouse

STACKED_CODES = "dim_codes"


def merge_dimension(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Append the stacked ``members`` missing from the stored dimension, and return them.

    The merge is idempotent: merging the same members again appends nothing.
    """
    stored = union_member_keys({dimension: warehouse.read(dimension.table)})
    new_members = assign_incremental_keys(members, stored)
    return warehouse.append(
        dimension.table, build_dimension_table(new_members, dimension)
    )


def merge_stacked_codes(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Like :func:`merge_dimension`, for the table that stacks the ten small dimensions."""
    stored = warehouse.read(STACKED_CODES)
    return warehouse.append(
        STACKED_CODES, assign_incremental_keys(members, stored).select(stored.columns)
    )
