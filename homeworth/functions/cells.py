"""SQL builders that convert columns to numbers, strings or category levels and normalize missing values to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
)

from homeworth.functions.sql import is_one_of, quoted

MISSING_LEVEL = "Missing"

# Strings that represent missing values in spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal number, optionally padded with spaces. A plain cast would also accept '1.5d', 'inf' and hexadecimal forms.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(expression: str) -> str:
    """Convert NaN and infinite doubles to null, and -0 to 0. ``x - x`` is NaN exactly when x is not finite."""
    return f"nanvl({expression} + ({expression} - {expression}), CAST(NULL AS DOUBLE))"


def parse_number(expression: str) -> str:
    """Parse a string as a finite double, or null. Numbers sort before ':', so that check skips the regex for words."""
    is_number = f"{expression} < ':' AND {expression} RLIKE r'{_NUMBER_PATTERN}'"
    return finite_or_null(
        f"CAST(CASE WHEN {is_number} THEN {expression} END AS DOUBLE)"
    )


def format_number(expression: str) -> str:
    """Format a double as a string, rendering whole numbers as '21' rather than '21.0'."""
    bigint_expr = f"try_cast({expression} AS BIGINT)"
    return f"if({bigint_expr} = {expression}, CAST({bigint_expr} AS STRING), CAST({expression} AS STRING))"


def null_if_missing(expression: str) -> str:
    """Replace strings listed in ``MISSING_TOKENS`` with null."""
    return (
        f"CASE WHEN NOT {is_one_of(expression, MISSING_TOKENS)} THEN {expression} END"
    )


def is_numeric(df: DataFrame, name: str) -> bool:
    """Return whether a column has a numeric or boolean type. Booleans are treated as 0 and 1."""
    return isinstance(df.schema[name].dataType, (NumericType, BooleanType))


def split_by_type(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric and non-numeric columns."""
    return [name for name in columns if is_numeric(df, name)], [
        name for name in columns if not is_numeric(df, name)
    ]


def number(df: DataFrame, name: str) -> str:
    """Cast a column of any type to a finite double, with null for missing or non-numeric values."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return finite_or_null(f"CAST({quoted(name)} AS DOUBLE)")
    if is_numeric(df, name):
        return f"CAST({quoted(name)} AS DOUBLE)"
    return parse_number(f"CAST({quoted(name)} AS STRING)")


def has_number(df: DataFrame, name: str) -> str:
    """Build a filter for rows where ``number`` is not null, in a form that allows Parquet predicate pushdown."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"({quoted(name)} > double('-inf') AND {quoted(name)} < double('inf'))"
    return f"({number(df, name)} IS NOT NULL)"


def as_string(df: DataFrame, name: str) -> str:
    """Cast a column of any type to a string, preserving missing-value tokens."""
    if is_numeric(df, name) and not isinstance(df.schema[name].dataType, IntegralType):
        return format_number(number(df, name))
    return f"CAST({quoted(name)} AS STRING)"


def text(df: DataFrame, name: str) -> str:
    """Cast a column of any type to a string, with null for missing values."""
    return (
        as_string(df, name)
        if is_numeric(df, name)
        else null_if_missing(as_string(df, name))
    )


def as_level(df: DataFrame, name: str) -> str:
    """Convert a column to a string category level, with 'Missing' for missing values."""
    return f"coalesce({text(df, name)}, '{MISSING_LEVEL}')"


def normalize_missing(df: DataFrame, name: str) -> str:
    """Replace missing values with null, yielding an integer, double or string according to the column's type."""
    if isinstance(df.schema[name].dataType, IntegralType):
        return quoted(name)
    return number(df, name) if is_numeric(df, name) else text(df, name)
