"""SQL expressions that parse raw feed fields: text, comma decimals, integers and day-first dates.

Unparseable values become null and never fail the job, with or without ANSI mode. Each parser
validates the format before casting, because a failing ``try_cast`` costs an exception per row
and because casts accept values outside the feed's format, such as non-ASCII digits.
The most common format of each type is checked first as a fast path.
"""

from __future__ import annotations

from tradehouse.functions.literals import text, string_literal_list

# Null markers that must match the entire untrimmed field: " NA " parses as the string NA.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Null markers that match regardless of surrounding whitespace.
BLANK_TOKENS = ("", "\\N")

# Unicode whitespace plus U+001C to U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_PADDING_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*"
_NUMERIC_PATTERN = text(
    rf"^{_PADDING_PATTERN}[-+.,eE]*[0-9][-+.,eE0-9]*{_PADDING_PATTERN}\z"
)
_PLAIN_ZERO = text(",0")
_PLAIN_DECIMAL_PATTERN = text(r"^[0-9]{0,14},[0-9]+\z")
_PLAIN_INTEGER_PATTERN = text(r"^[0-9]{1,4}\z")
_PLAIN_DATE_PATTERN = text(r"^\d\d/\d\d/[1-9]\d\d\d\z")
_DAY_FIRST_DATE_PATTERN = text(
    rf"^{_PADDING_PATTERN}(\d\d?)/(\d\d?)/(?!0000)(\d\d\d\d){_PADDING_PATTERN}\z"
)
_NONZERO_MANTISSA_PATTERN = text("^[^eE]*[1-9]")
_EXCESS_PRECISION_PATTERN = text("^[^eE1-9]*[1-9][0-9.]{11,}[1-9]")


def strip_whitespace(raw: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"btrim({raw}, {text(WHITE_SPACE)})"


def parse_text(raw: str) -> str:
    """Trim text, preserving case, accents and inner whitespace. Null markers become null."""
    last_byte = f"substr(binary({raw}), -1)"
    is_trimmed = f"{raw} >= '!' AND {raw} <= '~' AND {last_byte} >= x'21' AND {last_byte} <= x'7e'"
    return f"""CASE
        WHEN {raw} IN ({string_literal_list(NULL_TOKENS + BLANK_TOKENS)}) THEN NULL
        WHEN {is_trimmed} THEN {raw}
        WHEN {strip_whitespace(raw)} NOT IN ({string_literal_list(BLANK_TOKENS)}) THEN {strip_whitespace(raw)}
    END"""


def parse_decimal(raw: str, decimal_type: str) -> str:
    """Parse a number with a comma as the decimal separator, ignoring dots: ``2.048,5``.

    Extra digits round half away from zero. Values that round to zero at any scale, or overflow
    any type, are detected as doubles first: rescaling ``1e-99999999`` exactly would stall the
    task, and ``1e2147483647`` makes even ``try_cast`` throw.
    """
    normalized = f"translate({strip_whitespace(raw)}, ',.', '.')"
    magnitude = f"abs(try_cast({normalized} AS double))"
    castable = f"CASE WHEN {magnitude} < 1e-20 THEN '0' WHEN {magnitude} < 1e39 THEN {normalized} END"
    parsed = f"""try_cast(CASE
        WHEN {raw} RLIKE {_PLAIN_DECIMAL_PATTERN} THEN replace({raw}, ',', '.')
        WHEN {raw} RLIKE {_NUMERIC_PATTERN} THEN {castable}
    END AS {decimal_type})"""
    return f"IF({raw} = {_PLAIN_ZERO}, CAST(0 AS {decimal_type}), {parsed})"


def parse_integer(raw: str, integer_type: str) -> str:
    """Parse an integer, allowing decimal-point or exponent notation: ``7.0``, ``1e2``.

    These formats are cast via double. The cast is exact because values with more significant
    digits than a 32-bit integer, and values that underflow to zero, are rejected.
    """
    as_double = f"try_cast({strip_whitespace(raw)} AS double)"
    return f"""CASE
        WHEN {raw} RLIKE {_PLAIN_INTEGER_PATTERN} THEN try_cast({raw} AS {integer_type})
        WHEN {raw} RLIKE {_NUMERIC_PATTERN} AND NOT {raw} RLIKE {_EXCESS_PRECISION_PATTERN}
            AND {as_double} % 1 = 0 AND ({as_double} != 0 OR NOT {raw} RLIKE {_NONZERO_MANTISSA_PATTERN})
        THEN try_cast({as_double} AS {integer_type})
    END"""


def parse_date(raw: str) -> str:
    """Parse a day/month/year date with a four-digit year, independent of the session time zone."""
    iso_date = (
        f"concat_ws('-', substr({raw}, 7), substr({raw}, 4, 2), substr({raw}, 1, 2))"
    )
    return f"""try_cast(CASE
        WHEN {raw} RLIKE {_PLAIN_DATE_PATTERN} THEN {iso_date}
        WHEN {raw} RLIKE {_DAY_FIRST_DATE_PATTERN} THEN regexp_replace({raw}, {_DAY_FIRST_DATE_PATTERN}, '$3-$2-$1')
    END AS date)"""


def parse_as_type(raw: str, sql_type: str) -> str:
    """Return the parsing expression for a column's declared SQL type."""
    if sql_type == "string":
        return parse_text(raw)
    if sql_type == "date":
        return parse_date(raw)
    if sql_type in ("smallint", "int"):
        return parse_integer(raw, sql_type)
    if sql_type.startswith("decimal"):
        return parse_decimal(raw, sql_type)
    raise ValueError(f"the feed has no format for type {sql_type}")
