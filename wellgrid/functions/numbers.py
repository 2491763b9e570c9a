"""Parse and clean numeric values, and round them to match published figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts also accept "1d", "0x1p3", "NaN" and "inf", which are not valid numbers in an export.
DECIMAL_PATTERN = (
    r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"


def is_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    return F.expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def nan_to_null(column: str) -> Column:
    return F.expr(f"nanvl({column}, NULL)")


def replace_infinite(column: str, replacement: float = 0.0) -> Column:
    """Replace positive and negative infinity, leaving NaN and null unchanged."""
    return F.expr(f"if(abs({column}) = double('inf'), {replacement!r}D, {column})")


def to_number(text: str) -> Column:
    """Parse a finite decimal as a double, ignoring surrounding spaces. Return null if invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' AND abs({value}) < double('inf') "
        f"THEN {value} END"
    )


def to_integer(text: str) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces. Return null if invalid."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    )


def format_county_code(code: str) -> Column:
    """Cast a county code to string, keeping leading zeros. Missing codes become empty strings."""
    return F.expr(f"coalesce(nullif(CAST({code} AS STRING), 'nan'), '')")


def extract_state_code(county_code: str) -> Column:
    """Extract the state code from a numeric county code by dropping the last three digits."""
    return F.expr(f"floor({county_code} / 1000)")


def round_scaled(value: str, decimals: int) -> Column:
    """Scale the double, round half to even and scale back.

    Spark's ``round`` and ``bround`` work on the decimal digits instead, and differ from this in the
    last place for values such as 1.125 and 1.225.
    """
    return F.expr(f"rint(({value}) * {10**decimals}) / {10**decimals}")


def percent(part: str, total: str, decimals: int) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return round_scaled(f"try_divide({part}, {total}) * 100", decimals)
