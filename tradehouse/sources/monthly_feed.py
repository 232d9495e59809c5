"""Read a year's monthly CSV files, mapping columns by header name.

The input is a table of records, so one huge file is processed with the same parallelism as a
thousand small ones. Headers vary between files, so a catalog with one row per file is joined to
the records to resolve column positions.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tradehouse.functions import csv_records
from tradehouse.functions.evaluation import split_codegen, with_pushdown_barrier
from tradehouse.functions.literals import text, string_literal_list
from tradehouse.functions.parsing import strip_whitespace
from tradehouse.model.feed import (
    DEFAULT_YEAR,
    LEVELS,
    MONTHS,
    Level,
    parse_month_numbers,
)
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.numbering import number_in_order
from tradehouse.operators.tables import alias_exprs, repartition_if_small, union_all
from tradehouse.runtime import materialize

log = logging.getLogger(__name__)

# One CSV record, including its line terminator. ``record_id`` increases within a file, and the
# first record is the header.
RECORD_SCHEMA = "record_id bigint, file_path string, raw_bytes binary"

_RECORD_COLUMNS = ("record_id", "file_path", "raw_bytes")
_LINEAGE = ("file_month", "file_path", "record_id")
_RECORD = csv_records.decoded("raw_bytes")
_FILE_NAME = "substring_index(file_path, '/', -1)"
_IS_DATA = f"record_id > header_id AND NOT {csv_records.is_empty_line('raw_bytes')}"
_HAS_EXTRA_FIELDS = csv_records.has_more_fields_than(
    "CAST(raw_bytes AS string)", "header_fields"
)
_IS_VALID_RECORD = f"{_IS_DATA} AND NOT {_HAS_EXTRA_FIELDS}"


@dataclass(frozen=True)
class MonthlyFeed:
    """Reader for the selected months' files across all delivery folders. Other files are ignored.

    A record is *valid* unless it is a header, an empty line or has more fields than its header.
    ``paths`` holds every ``file_path`` in ``records``, possibly with duplicates. ``catalog`` has
    one row per selected monthly file, with its ``nivel``, ``file_month`` and ``header``.
    """

    records: DataFrame
    paths: DataFrame
    catalog: DataFrame
    year: int
    months: Sequence[int]
    levels: Sequence[Level]

    @classmethod
    def open(
        cls,
        records: DataFrame,
        year: int = DEFAULT_YEAR,
        months: Iterable[str] = MONTHS,
        levels: Sequence[Level] = LEVELS,
    ) -> MonthlyFeed:
        """Catalog the selected files in ``records`` (see ``RECORD_SCHEMA``) and their headers.

        This takes a single pass. Each task holds one row per file and no data records are parsed.
        """
        month_numbers = parse_month_numbers(months)
        selects_all = len(month_numbers) == len(MONTHS) and len(levels) == len(LEVELS)
        candidates_df = (
            records
            if selects_all
            else _filter_by_file_names(
                records, _file_names(year, month_numbers, levels)
            )
        )
        files_df = candidates_df.groupBy("file_path").agg(
            # collect_set enables hash aggregation; the binary column alone would force a full sort.
            expr(f"collect_set({_FILE_NAME})[0] AS name"),
            expr("min_by(raw_bytes, record_id) AS raw_bytes"),
            expr("min(record_id) AS header_id"),
            expr("max(record_id) AS last_id"),
            expr("count(*) AS records"),
        )
        header_fields_sql = csv_records.fields(
            csv_records.without_byte_order_mark(_RECORD)
        )
        expected_sql = _expected_files_sql(year, month_numbers, levels)
        metadata_df = files_df.selectExpr(
            "* EXCEPT (name, raw_bytes)",
            f"inline_outer(filter({expected_sql}, file -> file.file_name = name))",
            f"transform({header_fields_sql}, cell -> {strip_whitespace(csv_records.unquoted('cell'))}) AS header",
        )
        listing_df = materialize(metadata_df, "file-listing")
        paths_df = (listing_df if selects_all else records).select("file_path")
        return cls(
            records,
            paths_df,
            listing_df.where("nivel IS NOT NULL"),
            year,
            month_numbers,
            levels,
        )

    def without(self, files_df: DataFrame) -> MonthlyFeed:
        """Return a copy of the feed that skips every ``file_path`` in ``files_df``."""
        remaining_df = self.catalog.join(files_df, "file_path", "left_anti")
        return replace(self, catalog=materialize(remaining_df, "file-catalog"))

    def file_names(self) -> list[str]:
        """Return the distinct file names to read, at most one per month and level."""
        return self.catalog.selectExpr("collect_set(file_name)").first()[0]

    def expected_files(self) -> DataFrame:
        """Return the files expected in each delivery folder, with a ``present`` flag."""
        folder_sql = (
            f"left(file_path, length(file_path) - length({_FILE_NAME})) AS folder"
        )
        selection = self.year, self.months, self.levels
        is_expected = (
            f"{_FILE_NAME} IN ({string_literal_list(_file_names(*selection))})"
        )
        return (
            self.paths.groupBy(expr(folder_sql))
            .agg(
                expr(f"collect_set({_FILE_NAME}) FILTER (WHERE {is_expected}) AS found")
            )
            .selectExpr("*", f"inline({_expected_files_sql(*selection)})")
            .selectExpr(
                "concat(folder, file_name) AS file_path",
                "mes",
                "nivel",
                "array_contains(found, file_name) AS present",
            )
        )

    def warn_of_missing_files(self) -> None:
        """Log a warning per missing file. Load jobs store the list and log a summary instead."""
        for missing_file in (
            self.expected_files().where("NOT present").toLocalIterator()
        ):
            log.warning("%s is missing and is skipped", missing_file.file_path)

    def kept_counts(self) -> DataFrame:
        """Return :meth:`expected_files` with each file's valid record count as ``row_count``."""
        counts_df = (
            self._kept_records().groupBy("file_path").agg(count("*").alias("row_count"))
        )
        return (
            self.expected_files()
            .join(counts_df, "file_path", "left")
            .fillna({"row_count": 0})
        )

    def header_drift(self) -> DataFrame:
        """Report header names that are ``missing`` from a file or ``unmapped`` to any column."""
        level_cases = (
            f"WHEN {text(lv.name)} THEN array({string_literal_list(lv.headers)})"
            for lv in LEVELS
        )
        return (
            self.catalog.selectExpr(
                "*", f"CASE nivel {' '.join(level_cases)} END AS expected"
            )
            .selectExpr(
                "file_path",
                """explode(map('missing', array_except(expected, header),
                               'unmapped', array_except(header, expected))) AS (issue, names)""",
            )
            .selectExpr("file_path", "explode(names) AS header_name", "issue")
        )

    def head(self, rows_per_file: int) -> MonthlyFeed:
        """Return a copy of the feed with each file truncated after ``rows_per_file`` valid records.

        The cutoff is almost always near the header, so only the leading records are checked at
        first. If it lies beyond them in any file, fall back to numbering all valid records.
        """
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1")
        scan_limit_sql = f"nvl(try_add(header_id, {2 * rows_per_file + 100}), last_id)"
        valid_count_template = "count_if(is_kept) OVER (PARTITION BY file_path {})"
        leading_df = materialize(
            self._with_file_details(LEVELS, "last_id")
            .where(f"record_id <= {scan_limit_sql}")
            .selectExpr("*", f"{_IS_VALID_RECORD} AS is_kept")
            .selectExpr(
                *_RECORD_COLUMNS,
                f"{valid_count_template.format('ORDER BY record_id')} - int(is_kept) AS kept_before",
                f"{valid_count_template.format('')} < {rows_per_file} AND last_id > {scan_limit_sql} AS falls_short",
            ),
            "file-tops",
        )
        if leading_df.where("falls_short").isEmpty():
            records_df = leading_df.where(f"kept_before < {rows_per_file}")
        else:
            records_df = self._records_up_to(rows_per_file)
        return replace(self, records=records_df.selectExpr(*_RECORD_COLUMNS))

    def split(self, level: Level) -> DataFrame:
        """Parse a level's data records into string columns, splitting each record only once.

        Empty fields, absent columns and missing trailing fields are null. Each row includes
        ``file_month``, ``file_path`` and ``record_id``. Records with extra fields are flagged
        ``is_rejected``; ``header_fields`` and ``record`` (the raw text) are set only for those.
        """
        positions_sql = f"transform(array({string_literal_list(level.headers)}), h -> array_position(header, h) - 1)"
        column_exprs = {
            name: csv_records.unquoted_or_null(f"get(fields, get(places, {index}))")
            for index, name in enumerate(level.columns)
        }
        column_exprs["record"] = f"IF(size(fields) > header_fields, {_RECORD}, NULL)"
        repartitioned_feed = replace(
            self, records=repartition_if_small(self.records, "file_path")
        )
        return (
            repartitioned_feed._with_file_details(
                [level], f"CAST({positions_sql} AS array<int>) AS places"
            )
            .where(_IS_DATA)
            .selectExpr(
                "*", f"{with_pushdown_barrier(csv_records.fields(_RECORD))} AS fields"
            )
            .selectExpr(
                *alias_exprs(split_codegen(column_exprs)),
                *_LINEAGE,
                "size(fields) > header_fields AS is_rejected",
                "IF(size(fields) > header_fields, header_fields, NULL) AS header_fields",
            )
        )

    def rows(self, level: Level) -> DataFrame:
        """Return the valid records from :meth:`split`."""
        return (
            self.split(level)
            .where("NOT is_rejected")
            .selectExpr(*level.columns, *_LINEAGE)
        )

    def rejected_records(self) -> DataFrame:
        """Return the records that :meth:`rows` drops for having extra fields, with their raw text."""
        columns = ["file_path", "record_id", "header_fields", "record"]
        return union_all(
            self.split(lv).where("is_rejected").select(columns) for lv in self.levels
        )

    def ragged_records(self) -> DataFrame:
        """Report data records whose field count differs from the header's, with the load outcome."""
        field_count_sql = f"IF({_IS_DATA}, size({csv_records.fields(_RECORD)}), NULL)"
        records_df = self._with_file_details(LEVELS)
        if self._has_consecutive_ids():
            numbered_df = records_df.selectExpr(
                "*",
                f"{with_pushdown_barrier(field_count_sql)} AS record_fields",
                "record_id - header_id + 1 AS record_no",
            )
        else:
            field_counts_df = records_df.selectExpr(
                "*", f"{field_count_sql} AS record_fields"
            )
            numbered_df = number_in_order(
                field_counts_df, "file_path", "record_id", "record_no"
            )
        return numbered_df.where("record_fields != header_fields").selectExpr(
            "file_path",
            "record_no",
            "header_fields",
            "record_fields",
            "IF(record_fields > header_fields, 'rejected', 'padded') AS outcome",
        )

    def _has_consecutive_ids(self) -> bool:
        return self.catalog.where("last_id - (records - 1) > header_id").isEmpty()

    def _kept_records(self) -> DataFrame:
        return self._with_file_details(LEVELS).where(_IS_VALID_RECORD)

    def _records_up_to(self, rows_per_file: int) -> DataFrame:
        valid_df = self._kept_records().select("file_path", "record_id")
        cutoffs_df = (
            number_in_order(valid_df, "file_path", "record_id", "row_no")
            .where(f"row_no = {rows_per_file}")
            .selectExpr("file_path", "record_id AS end_id")
        )
        joined_df = lookup_join(
            self.records, materialize(cutoffs_df, "file-ends"), "file_path", "record_id"
        )
        return joined_df.where("end_id IS NULL OR record_id <= end_id")

    def _with_file_details(
        self, levels: Sequence[Level], *extra_exprs: str
    ) -> DataFrame:
        """Join all records for the given levels to their file's catalog metadata."""
        files_df = self.catalog.where(
            f"nivel IN ({string_literal_list(lv.name for lv in levels)})"
        ).selectExpr(
            "file_path",
            "file_month",
            "header_id",
            "size(header) AS header_fields",
            *extra_exprs,
        )
        candidates_df = _filter_by_file_names(
            self.records, _file_names(self.year, self.months, levels)
        )
        return lookup_join(
            candidates_df, files_df, "file_path", "record_id", how="inner"
        )


def _file_names(year: int, months: Sequence[int], levels: Sequence[Level]) -> list[str]:
    return [level.file_name(year, month) for level in levels for month in months]


def _expected_files_sql(
    year: int, months: Sequence[int], levels: Sequence[Level]
) -> str:
    """Build a SQL array of the files expected in a delivery folder."""
    file_structs = (
        f"({text(lv.file_name(year, month))}, {text(lv.name)}, {text(MONTHS[month - 1])}, {month})"
        for lv in levels
        for month in months
    )
    struct_schema = "file_name string, nivel string, mes string, file_month int"
    return f"CAST(array({', '.join(file_structs)}) AS array<struct<{struct_schema}>>)"


def _filter_by_file_names(records_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Filter by path suffix. Predicate pushdown lets the scan skip other files' row groups."""
    return records_df.where(
        " OR ".join(f"endswith(file_path, {text(name)})" for name in names)
    )
