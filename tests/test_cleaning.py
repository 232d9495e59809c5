"""Tests for the cleaning rules against explicit examples and a Python reference implementation."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tests.builders import (
    collect_multiset,
    collect_rows,
    make_rows,
    raw,
    raw_levels,
    table,
)
from tradehouse.functions.parsing import NULL_TOKENS, parse_as_type
from tradehouse.model.feed import ITEM, MONEY, SUBITEM
from tradehouse.operators.cleaning import (
    clean,
    conform_columns,
    profile_cleaning_losses,
)
from tradehouse.runtime import materialize, session_settings

# The malformed values in this module are synthetic test data.
EXAMPLES = {
    MONEY: {
        "2.048,5": Decimal("2048.50"),
        "2.5": Decimal(25),
        ",7": Decimal("0.7"),
        "5,": Decimal(5),
        "1,005": Decimal("1.01"),
        "-1,005": Decimal("-1.01"),
        "+7": Decimal(7),
        "1,5e3": Decimal(1500),
        "\u20031,5\x1f": Decimal("1.5"),
        "1e-99999999": Decimal(0),
        "0e99999999": Decimal(0),
        "9999999999999999,99": Decimal("9999999999999999.99"),
        "9999999999999999,995": None,
        "1e99999999": None,
        "1,2,3": None,
        "1 000": None,
        "1e2147483647": None,
        "12e2147483646": None,
        "-1e2147483648": None,
        "1e39": None,
        "1e-2147483647": Decimal(0),
        "1,5e-2147483648": Decimal(0),
        "0e2147483647": Decimal(0),
        "inf": None,
        "NaN": None,
        "٣,٥": None,
        "1d": None,
        ",": None,
        ".": None,
        "": None,
    },
    "int": {
        "007": 7,
        "7.0": 7,
        "1e2": 100,
        "-3": -3,
        " 4\xa0": 4,
        "2147483647": 2**31 - 1,
        "-2147483648.000": -(2**31),
        "2147483648": None,
        "7,0": None,
        "7.5": None,
        "7.0000000000000000001": None,
        "1e-400": None,
        "0x10": None,
        "７": None,
    },
    "smallint": {"2025": 2025, "32767": 32767, "32768": None},
    "date": {
        "01/02/2025": date(2025, 2, 1),
        "1/2/2025": date(2025, 2, 1),
        "\t29/02/2024 ": date(2024, 2, 29),
        "05/10/1582": date(1582, 10, 5),
        "01/01/0001": date(1, 1, 1),
        "29/02/2025": None,
        "01/02/25": None,
        "2025-02-01": None,
        "01/02/2025 10:00": None,
        "00/00/0000": None,
        "01/01/0000": None,
        "001/02/2025": None,
    },
    "string": {
        "\t a  b\xa0": "a  b",
        "Ñandú": "Ñandú",
        "~x": "~x",
        " NA ": "NA",
        "na": "na",
        "\u200bx": "\u200bx",
        "NA": None,
        "#N/A N/A": None,
        " \\N": None,
        " \u3000\x1c": None,
    },
}

FUZZ_FRAGMENTS = [
    *"0123456789" * 3,
    *".,.,,+-eE//",
    " ",
    "\n",
    "\xa0",
    "\x1f",
    "\x85",
    "٣",
    "é",
    "x",
    "000",
    "99999",
    "01/",
    "2/",
    "31/12/",
    "2024",
    "\\N",
    *NULL_TOKENS[-8:],
]


def reference_parse(field: str, sql_type: str) -> object:
    value = field.strip()
    if field in NULL_TOKENS or value in ("", "\\N"):
        return None
    if sql_type == "string":
        return value
    if sql_type == "date":
        return reference_parse_date(value)
    normalized = (
        value.replace(".", "").replace(",", ".") if sql_type == MONEY else value
    )
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", normalized, re.ASCII):
        return None
    number = Context(prec=99, traps=[]).create_decimal(normalized)
    if sql_type == MONEY:
        in_range = abs(number) < Decimal("9999999999999999.995")
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
    limit = 2**31 if sql_type == "int" else 2**15
    is_underflow = number == 0 and re.match("[^eE]*[1-9]", normalized)
    return (
        int(number)
        if -limit <= number < limit and number % 1 == 0 and not is_underflow
        else None
    )


def reference_parse_date(value: str) -> date | None:
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", value, re.ASCII)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def parse_with_spark(spark, fields, sql_type: str) -> dict[str, object]:
    fields_df = materialize(table(spark, field=list(fields)), "fields")
    return dict(collect_rows(fields_df, "field", parse_as_type("field", sql_type)))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", EXAMPLES)
def test_parses_examples_regardless_of_ansi_mode_and_time_zone(spark, sql_type, ansi):
    settings = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with session_settings(spark, settings):
        assert (
            parse_with_spark(spark, EXAMPLES[sql_type], sql_type) == EXAMPLES[sql_type]
        )


@pytest.mark.parametrize("sql_type", EXAMPLES)
def test_fuzzed_fields_match_reference_parser(spark, sql_type):
    rng = random.Random(sql_type)
    fields = {
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 6))) for _ in range(30_000)
    }
    expected = {field: reference_parse(field, sql_type) for field in fields}
    assert any(expected.values())
    assert parse_with_spark(spark, fields, sql_type) == expected


def test_cleaning_preserves_duplicates_and_extra_columns(spark):
    raw_df = raw(spark, SUBITEM, [{"item": "1.0", "file_month": 13}] * 2)
    cleaned_df = clean(raw_df.selectExpr("*", "' NA' AS `delivered by`"), SUBITEM)
    assert (
        collect_rows(cleaned_df, "item", "file_month", "`delivered by`")
        == [(1, 13, " NA")] * 2
    )
    assert dict(cleaned_df.dtypes).items() >= {(f.name, f.type) for f in SUBITEM.fields}


def test_conform_columns_matches_trimmed_headers_by_name(spark):
    headers = [" POSICION ", "aduana", "OTRA.COSA", "ITEM", "ITEM"]
    source_df = table(spark, a=["0101"], b=["x"], c=["y"], d=["1"], e=["2"]).toDF(
        *headers
    )
    (row,) = conform_columns(source_df, ITEM).collect()
    assert list(row.asDict()) == ITEM.columns
    assert {k: v for k, v in row.asDict().items() if v} == {
        "posicion": "0101",
        "item": "1",
    }


def test_loss_profile_distinguishes_missing_from_unparseable(spark):
    items = make_rows(
        "fob_usd aduana", ("1,5", " NA"), ("USD 3", "NA"), (" \\N", "x"), (" NA", None)
    )
    profile = collect_multiset(profile_cleaning_losses(raw_levels(spark, items)))
    assert len(profile) == 60
    assert ("item", "fob_usd", 1, 2, 1) in profile
    assert ("item", "aduana", 2, 0, 2) in profile
    assert ("subitem", "aduana", 0, 0, 0) in profile


def test_loss_profile_counts_huge_exponents_as_unparseable(spark):
    items = make_rows(
        "fob_usd", ("1e2147483647",), ("12e2147483646",), ("1e-2147483648",)
    )
    assert ("item", "fob_usd", 0, 2, 1) in collect_multiset(
        profile_cleaning_losses(raw_levels(spark, items))
    )
