"""Tests for reading monthly files by header name. The malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from tests.builders import collect_multiset, build_csv_record, collect_rows, records
from tradehouse.model.feed import ITEM, SUBITEM
from tradehouse.sources.monthly_feed import MonthlyFeed

JANUARY_ITEMS_PATH = "a/2025_ENERO_Nivel_Item.csv"
JANUARY = "a/2025_ENERO.csv"
FILES = {
    JANUARY_ITEMS_PATH: [
        b'\xef\xbb\xbf" ITEM",MERCADERIA\t,aduana,ITEM\r\n',
        b'1,"tubo 5"", a\r\nb",x,9\r\n',
        b"\r\n",
        b"2,too,many,fields,\n",
        b"3\n",
        b'4,C:\\,"",\n',
        b'5, NA \xff 5" x,,',
    ],
    JANUARY: [b"ADUANA,ITEM\n", b"A,1\n", b"A,1\n", b",\n"],
    "2025_MARZO.csv": [b"ITEM,ADUANA"],
    "a/2024_ENERO.csv": [b"ITEM\n", b"7\n"],
    "b/copy_2025_ENERO.csv": [b"ITEM\n", b"8,8\n"],
}
ID_LAYOUTS = pytest.mark.parametrize(
    "ids",
    [{"first": 50}, {"first": -(2**62), "step": 2**57 + 1}],
    ids=["consecutive", "sparse"],
)


@pytest.fixture(scope="module")
def feed(spark):
    return MonthlyFeed.open(records(spark, FILES))


def test_maps_columns_by_header_name_per_file(feed, either_lookup):
    assert collect_multiset(feed.rows(ITEM), "item", "mercaderia", "aduana") == Counter(
        [
            ("1", 'tubo 5", a\r\nb', None),
            ("3", None, None),
            ("4", "C:\\", None),
            ("5", ' NA \ufffd 5" x', None),
        ]
    )
    assert collect_multiset(feed.rows(SUBITEM), "item", "aduana") == {
        ("1", "A"): 2,
        (None, None): 1,
    }


def test_rejects_record_with_extra_empty_field(feed):
    rejected = collect_rows(feed.rejected_records(), "file_path", "record")
    assert rejected == [(JANUARY_ITEMS_PATH, "2,too,many,fields,")]


@ID_LAYOUTS
def test_ragged_records_are_numbered_from_header(spark, ids):
    ragged_df = MonthlyFeed.open(records(spark, FILES, **ids)).ragged_records()
    assert sorted(collect_rows(ragged_df)) == [
        (JANUARY_ITEMS_PATH, 4, 4, 5, "rejected"),
        (JANUARY_ITEMS_PATH, 5, 4, 1, "padded"),
    ]


@ID_LAYOUTS
@pytest.mark.parametrize("skipped", [1, 200])
def test_head_counts_only_accepted_records(spark, ids, skipped):
    ids = ids | {"step": min(ids.get("step", 1), 2**50)}
    long_file = [
        b"ITEM\n",
        b"1\n",
        *[b"\n", b"0,0\n"] * skipped,
        b"2\n",
        b"0,0\n",
        b"3\n",
    ]
    files = {JANUARY: long_file, "b/2025_ENERO.csv": [b"ITEM\n", b"4\n"]}
    head = MonthlyFeed.open(records(spark, files, **ids)).head(2)
    assert sorted(collect_rows(head.rows(SUBITEM), "item")) == [("1",), ("2",), ("4",)]
    assert head.rejected_records().count() == skipped


def test_missing_files_are_counted_and_logged(spark, caplog):
    feed = MonthlyFeed.open(records(spark, FILES), months=["Marzo", "enero", "ENERO"])
    counts = {path: rest for path, *rest in collect_rows(feed.kept_counts())}
    assert len(counts) == 12
    assert counts[JANUARY_ITEMS_PATH] == ["ENERO", "item", True, 4]
    assert counts["2025_MARZO.csv"] == ["MARZO", "subitem", True, 0]
    assert counts["b/2025_ENERO.csv"] == ["ENERO", "subitem", False, 0]
    feed.warn_of_missing_files()
    assert len(caplog.messages) == 9
    assert "b/2025_ENERO.csv is missing and is skipped" in caplog.messages


def test_selects_files_by_year(spark):
    feed = MonthlyFeed.open(records(spark, FILES), year=2024)
    assert collect_rows(feed.rows(SUBITEM), "item") == [("7",)]


def test_unknown_month_raises(spark):
    with pytest.raises(ValueError, match="JANUARY"):
        MonthlyFeed.open(records(spark, FILES), months=["january"])


def test_misspelled_header_is_reported_as_missing_and_unmapped(feed):
    drift = collect_rows(feed.header_drift())
    issues = {name: issue for path, name, issue in drift if path == JANUARY_ITEMS_PATH}
    missing = set(ITEM.headers) - {"ITEM", "MERCADERIA"}
    assert issues == dict.fromkeys(missing, "missing") | {"aduana": "unmapped"}


def test_random_records_round_trip(spark):
    rng = random.Random(7)
    columns = ["aduana", "regimen", "acuerdo"]
    input_rows = [
        [
            "".join(rng.choices('ab ñ😀,,""\\\n\r\0', k=rng.randint(0, 5)))
            for _ in range(width)
        ]
        for width in rng.choices([2, 3, 3, 3, 4], k=3000)
    ]
    input_rows.append(['long "text", ' * 20_000, "", "end"])
    content = [
        build_csv_record(
            row, rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_ALL, 0])
        )
        for row in [[name.upper() for name in columns], *input_rows]
    ]
    feed = MonthlyFeed.open(records(spark, {JANUARY: content}))
    valid_rows = [(*row, "")[:3] for row in input_rows if len(row) <= 3]
    assert collect_multiset(feed.rows(SUBITEM), *columns) == Counter(
        tuple(f or None for f in r) for r in valid_rows
    )
    assert feed.rejected_records().count() == len(input_rows) - len(valid_rows)


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(8)
    alphabet = b"a\x80\x90\xa0\xbf\xc0\xc3\xd1\xe0\xe2\xed\xf0\xf4\xf5\xff"
    fields = {bytes(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(5000)}
    content = [b"ADUANA,ITEM,ACUERDO\n", *(f + b",1," + f + b"\n" for f in fields)]
    subitems_df = MonthlyFeed.open(records(spark, {JANUARY: content})).rows(SUBITEM)
    decoded = (field.decode(errors="replace") for field in fields)
    assert collect_multiset(subitems_df, "aduana", "item", "acuerdo") == Counter(
        (t, "1", t) for t in decoded
    )
