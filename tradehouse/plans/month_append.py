"""Incrementally load newly delivered files into the warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tradehouse.functions.literals import string_literal_list
from tradehouse.model.feed import DEFAULT_YEAR, LEVELS, Level
from tradehouse.model.star import FACTS, Fact
from tradehouse.operators.dimensions import extract_members
from tradehouse.plans.exports import export_silver, silver_folder
from tradehouse.plans.staging import (
    build_load_report,
    load_staging,
    exclude_staged_files,
)
from tradehouse.plans.star_load import create_star_if_missing, write_additions
from tradehouse.sources.monthly_feed import MonthlyFeed
from tradehouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def append_months(
    warehouse: Warehouse,
    records: DataFrame,
    months: Iterable[str],
    *,
    year: int = DEFAULT_YEAR,
    silver: bool = True,
) -> DataFrame:
    """Append new files for ``months`` to staging, dimensions and facts in a single commit.

    Files that are already loaded are skipped, so the job is idempotent. A file that arrives late or
    in another delivery folder is appended to its month. Existing facts are not updated: a sub-item
    whose code matched no item at load time references the unknown member until the next rebuild.
    Returns a load report covering the new files and those still missing.
    """
    feed = exclude_staged_files(warehouse, MonthlyFeed.open(records, year, months))
    draft = warehouse.draft(uuid.uuid4().hex)
    load_staging(draft, feed)
    file_names = feed.file_names()
    if not file_names:
        log.warning("there is no file that is not loaded yet")
        return build_load_report(draft)

    def read_affected_months(level: Level) -> DataFrame:
        """Read both new and previously staged rows, since silver is overwritten by month."""
        new = draft.tables[level.staging_table]
        staged = warehouse.scan(
            warehouse.tables.get(level.staging_table, Table(new.schema)) + new
        )
        has_new_file = f"substring_index(file_path, '/', -1) IN ({string_literal_list(file_names)})"
        return staged.where(staged.file_month.isin(feed.months)).where(has_new_file)

    additions = write_staged_additions(warehouse, draft)
    if silver:
        export_silver(
            {lv: read_affected_months(lv) for lv in LEVELS},
            silver_folder(warehouse, year),
        )
    warehouse.commit(append=draft.tables | additions)
    return build_load_report(draft)


def write_staged_additions(
    warehouse: Warehouse, draft: Warehouse, last_keys: Mapping[Fact, int] | None = None
) -> dict[str, Table]:
    """Write and validate the new dimension members and facts from a draft's staging tables."""
    create_star_if_missing(warehouse)
    staged = {level: draft.read(level.staging_table) for level in LEVELS}
    cleaned = {fact: staged[fact.level] for fact in FACTS}
    return write_additions(warehouse, extract_members(staged), cleaned, last_keys)
