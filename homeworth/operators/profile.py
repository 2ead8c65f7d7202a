"""Data profiling of raw column values, before any encoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from homeworth.functions import cells
from homeworth.functions.tokens import file_token, token
from homeworth.operators.joins import broadcast_if_small, join_lookup
from homeworth.operators.reshape import (
    posexplode_columns,
    fill_missing_summary_rows,
    build_column_name_expr,
    text_value_counts,
    value_counts,
)
from homeworth.schema import ID
from homeworth.sources.storage import checkpoint

# A column with at most this many distinct values is treated as categorical, even if the values are numeric.
MAX_CODE_VALUES = 10


def looks_numeric(n_numeric: Column, n_rows: Column, n_distinct: Column) -> Column:
    """Return true if over 90% of rows are numeric and the cardinality is too high for a categorical column."""
    return (n_numeric * 10 > n_rows * 9) & (n_distinct > MAX_CODE_VALUES)


def coercion_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's numeric, non-numeric and missing values. Each distinct string is parsed only once."""
    parsed = value_counts(
        df, {name: cells.as_string(df, name) for name in columns}
    ).selectExpr(
        "column_name",
        "n",
        f"{cells.null_if_missing('value')} AS text",
        f"{cells.parse_number('value')} AS number",
    )
    summary = parsed.groupBy("column_name").agg(
        F.expr("sum(n) FILTER (WHERE text IS NULL) AS n_missing"),
        F.expr("sum(n) FILTER (WHERE number IS NOT NULL) AS n_number"),
        F.expr("sum(n) FILTER (WHERE text IS NOT NULL AND number IS NULL) AS n_other"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.count("text").alias("n_distinct"),
    )
    n_rows = F.expr("n_missing + n_number + n_other")
    return fill_missing_summary_rows(
        summary, columns, ["n_missing", "n_number", "n_other", "n_distinct"]
    ).withColumns(
        {
            "all_missing": F.col("n_number") == 0,
            "numeric_like": looks_numeric(
                F.col("n_number"), n_rows, F.col("n_distinct")
            ),
        }
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact statistics (column_name, n_rows, n_missing, n_distinct, min_value, max_value, mean_value).

    Integral, fractional and string columns are each counted in their own type. Min, max and mean are null for strings.
    """
    numeric_cols, string_cols = cells.split_by_type(df, df.columns)
    integral_cols = [
        name
        for name in numeric_cols
        if isinstance(df.schema[name].dataType, IntegralType)
    ]

    def summarise(columns: Sequence[str], numeric_expr: str) -> DataFrame:
        counts = value_counts(
            df, {name: cells.normalize_missing(df, name) for name in columns}
        )
        return counts.groupBy("column_name").agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n) FILTER (WHERE value IS NULL) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
            F.expr(f"min({numeric_expr}) AS min_value"),
            F.expr(f"max({numeric_expr}) AS max_value"),
            F.expr(
                f"sum({numeric_expr} * n) / sum(n) FILTER (WHERE value IS NOT NULL) AS mean_value"
            ),
        )

    fractional_cols = [name for name in numeric_cols if name not in integral_cols]
    type_groups = (
        (integral_cols, "double(value)"),
        (fractional_cols, "value"),
        (string_cols, "double(NULL)"),
    )
    summary = reduce(
        DataFrame.unionByName,
        (
            summarise(columns, numeric_expr)
            for columns, numeric_expr in type_groups
            if columns
        ),
    )
    return fill_missing_summary_rows(
        summary, df.columns, ["n_rows", "n_missing", "n_distinct"]
    )


def find_unlisted_codes(
    df: DataFrame,
    code_book: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    id_col: str = ID,
) -> DataFrame:
    """Return rows (``group_by``, column_name, raw_value, n, first_id) for values that are not in the code book."""
    valid_codes = broadcast_if_small(
        code_book.selectExpr("column_name", "code AS raw_value", "true AS listed")
    )
    return (
        posexplode_columns(
            df, [cells.as_string(df, name) for name in columns], [*group_by, id_col]
        )
        .groupBy(*group_by, "position", "value")
        .agg(F.count("*").alias("n"), F.min(id_col).alias("first_id"))
        .selectExpr("*", build_column_name_expr(columns), "value AS raw_value")
        # An anti join would be pushed below the aggregation, where it would process every cell with skewed join keys.
        .join(valid_codes, ["column_name", "raw_value"], "left")
        .filter(
            f"coalesce(NOT listed, {cells.null_if_missing('raw_value')} IS NOT NULL)"
        )
        .select(*group_by, "column_name", "raw_value", "n", "first_id")
    )


def build_token_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct value with its count, token, file token and the number of values sharing its token."""
    values = checkpoint(
        text_value_counts(df, columns)
        .filter("value IS NOT NULL")
        .selectExpr(
            "column_name",
            "value AS raw_value",
            "n",
            f"{token('value')} AS token",
            f"{file_token('value')} AS file_token",
        )
    )
    spelling_counts = values.groupBy("column_name", "token").agg(
        F.count("*").alias("n_spellings")
    )
    return join_lookup(values, spelling_counts, ["column_name", "token"]).select(
        *values.columns, "n_spellings"
    )
