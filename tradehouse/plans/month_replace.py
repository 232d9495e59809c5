"""Replace a previously loaded month with its reissued files."""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tradehouse.functions.literals import string_literal_list
from tradehouse.model.feed import DEFAULT_YEAR, ITEM
from tradehouse.model.star import FACTS, FILING_MONTH
from tradehouse.plans.exports import export_silver_month, silver_folder
from tradehouse.plans.month_append import write_staged_additions
from tradehouse.plans.reporting import update_aggregates
from tradehouse.plans.staging import (
    DELIVERED_FILES,
    REJECTED_RECORDS,
    build_load_report,
    load_staging,
)
from tradehouse.plans.star_load import ADDED_FEEDS, create_star_if_missing, last_key
from tradehouse.runtime import map_concurrently
from tradehouse.sources.monthly_feed import MonthlyFeed
from tradehouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_FILE_NAME = "substring_index(file_path, '/', -1)"
_FOLDER_PATH = f"left(file_path, length(file_path) - length({_FILE_NAME}))"
_DATA_FOLDER = re.compile(r"([^/]+/load=\w+(/[^/]+=[^/]+)?)/$")


class AmbiguousMonth(Exception):
    """The warehouse may hold this month for multiple years, which its facts cannot distinguish."""


def replace_month(
    warehouse: Warehouse,
    records: DataFrame,
    month: str,
    *,
    year: int = DEFAULT_YEAR,
    silver: bool = True,
) -> DataFrame:
    """Replace the rows loaded from a month's files with ``records``, regardless of filing date.

    A level with no new file is unchanged; a header-only file empties the month. Staging and facts
    are updated in one commit after the new keys are validated, then the aggregates are refreshed.
    Dimension members and other months' rows keep their keys, and only partitions containing deleted
    rows are rewritten. Returns a load report for the new files.
    """
    feed = MonthlyFeed.open(records, year, [month])
    file_names, (month_number,) = feed.file_names(), feed.months
    draft = warehouse.draft(uuid.uuid4().hex)
    load_staging(draft, feed)
    facts = [
        fact for fact in FACTS if fact.level.file_name(year, month_number) in file_names
    ]
    if not facts:
        log.warning("there is no file of %s %d, so nothing is replaced", month, year)
        return build_load_report(draft)
    if _spans_years(warehouse, file_names):
        raise AmbiguousMonth(
            f"the warehouse may hold {month} of another year than {year}; rebuild"
        )

    create_star_if_missing(warehouse)
    last_keys = dict(
        zip(
            FACTS,
            map_concurrently(warehouse.spark, partial(last_key, warehouse), FACTS),
        )
    )
    additions = write_staged_additions(warehouse, draft, last_keys)
    file_predicate = f"({_FILE_NAME} IN ({string_literal_list(file_names)})) IS TRUE"
    month_predicate = f"file_month <=> {month_number}"
    predicates = dict.fromkeys((DELIVERED_FILES, REJECTED_RECORDS), file_predicate)
    for fact in facts:
        predicates |= dict.fromkeys(
            (fact.level.staging_table, fact.table), month_predicate
        )

    def delete_rows(name: str) -> tuple[str, Table]:
        return name, _delete_where(warehouse, name, predicates[name])

    remaining = map_concurrently(
        warehouse.spark, delete_rows, predicates.keys() & warehouse.tables.keys()
    )
    if silver:
        for level in (fact.level for fact in facts):
            reissued = draft.read(level.staging_table)
            export_silver_month(
                reissued, silver_folder(warehouse, year), level, month_number
            )
    warehouse.commit(
        replace=dict(remaining),
        append=draft.tables | additions,
        marks={fact.key: last_keys[fact] for fact in facts},
    )
    update_aggregates(warehouse)
    return build_load_report(draft)


def _spans_years(warehouse: Warehouse, file_names: list[str]) -> bool:
    """Return whether the warehouse has multiple feeds, or the same files for a different year."""
    feed_count = len(warehouse.marks.get(ADDED_FEEDS, [])) + (
        ITEM.staging_table in warehouse.tables
    )
    if feed_count > 1 or DELIVERED_FILES not in warehouse.tables:
        return feed_count > 1
    suffixes = string_literal_list(name.partition("_")[2] for name in file_names)
    loaded = warehouse.read(DELIVERED_FILES).where("status != 'missing'")
    same_month = loaded.where(
        f"regexp_replace({_FILE_NAME}, '^[0-9]+_', '') IN ({suffixes})"
    )
    return not same_month.where(
        f"{_FILE_NAME} NOT IN ({string_literal_list(file_names)})"
    ).isEmpty()


def _delete_where(warehouse: Warehouse, name: str, predicate: str) -> Table:
    """Return the table without rows matching ``predicate``, rewriting only the affected folders.

    The predicate must never evaluate to null. Its plain negation can then be pushed down to the
    scan, which skips row groups that contain only deleted rows.
    """
    table = warehouse.tables[name]
    folders = warehouse.data_folders(table)
    files = (
        warehouse.read(name)
        .where(predicate)
        .selectExpr("input_file_name() AS file_path")
    )
    paths = files.selectExpr(f"collect_set({_FOLDER_PATH})").first()[0]
    affected_folders = [_DATA_FOLDER.search(path)[1] for path in paths]
    if not affected_folders:
        return table
    scanned_rows = warehouse.scan(replace(table, folders=tuple(affected_folders)))
    retained_rows = scanned_rows.where(f"NOT ({predicate})")
    rewritten = warehouse.write(
        name, retained_rows, FILING_MONTH if table.partitioned else None
    )
    unchanged_folders = tuple(
        folder for folder in folders if folder not in affected_folders
    )
    return replace(table, folders=unchanged_folders + rewritten.folders)
