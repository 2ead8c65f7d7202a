"""Reshaping operators: unpivoting, multi-column projections and deduplication by key."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, ByteType, DoubleType, StructType

from homeworth.functions import cells
from homeworth.functions.sql import array_of, is_one_of, literal, quoted
from homeworth.operators.scans import batch_columns
from homeworth.session import run_concurrently


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Replace, append and drop columns in a single projection, like ``withColumns`` for SQL expressions."""
    if not expressions and not drop:
        return df
    columns = {name: quoted(name) for name in df.columns if name not in drop}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def cast_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, replacing non-numeric and non-finite values with null."""
    return with_expressions(df, {name: cells.number(df, name) for name in columns})


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows with a numeric value in all of ``columns``, and cast those columns to double."""
    complete_df = df.where(" AND ".join(cells.has_number(df, name) for name in columns))
    return cast_to_numeric(
        complete_df,
        [name for name in columns if df.schema[name].dataType != DoubleType()],
    )


def _build_feature_exprs(df: DataFrame, features: Sequence[str]) -> list[str]:
    existing_cols = set(df.columns)
    return [
        f"coalesce({cells.number(df, name)}, 0D)" if name in existing_cols else "0D"
        for name in features
    ]


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Align a DataFrame to a model's input schema: ``keep``, then ``features`` in order as finite doubles.

    Missing features and null or non-numeric values are filled with 0. All other columns are dropped.
    """
    feature_exprs = (
        f"{sql} AS {quoted(name)}"
        for name, sql in zip(features, _build_feature_exprs(df, features))
    )
    return df.selectExpr(*map(quoted, keep), *feature_exprs)


def build_feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the feature values of ``align_features`` as a single array column."""
    return F.expr(array_of(_build_feature_exprs(df, features)))


def pack_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[Column, Column, list[bool]]:
    """Pack the values of ``align_features`` to reduce the per-value overhead of transferring rows to Python.

    Returns an array of doubles, an array of 64-bit words and a mask of the features packed into those words. Tinyint
    and boolean columns are packed eight per word, least significant byte first.
    """
    byte_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ByteType, BooleanType))
    }
    doubles = _build_feature_exprs(
        df, [name for name in features if name not in byte_cols]
    )
    unsigned = (
        f"coalesce(bigint({quoted(name)}), 0L) & 255L"
        for name in features
        if name in byte_cols
    )
    shifted = [f"shiftleft({value}, {8 * (i % 8)})" for i, value in enumerate(unsigned)]
    words = (
        " | ".join(shifted[start : start + 8]) for start in range(0, len(shifted), 8)
    )
    arrays = F.expr(array_of(doubles)).cast("array<double>"), F.expr(
        array_of(words)
    ).cast("array<bigint>")
    return *arrays, [name in byte_cols for name in features]


def posexplode_columns(
    df: DataFrame, expressions: Collection[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row (``keep``, position, value) per input row and SQL expression in ``expressions``.

    Long format lets a single scan and a single aggregate handle any number of columns. Building the array first keeps
    the rest of the stage narrow enough for whole-stage code generation, and ``posexplode_outer`` prevents the
    optimizer from building the array a second time to check whether it is empty.
    """
    keep_cols = [quoted(name) for name in keep]
    packed_df = df.selectExpr(*keep_cols, f"{array_of(expressions)} AS _cells")
    return packed_df.selectExpr(
        *keep_cols,
        f"{'posexplode_outer' if expressions else 'posexplode'}(_cells) AS (position, value)",
    )


def build_column_name_expr(names: Iterable[str]) -> str:
    """Build the SQL expression that maps the position from ``posexplode_columns`` to column_name."""
    return f"string({array_of(map(literal, names))}[position]) AS column_name"


def melt(
    df: DataFrame, expressions: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows (``keep``, column_name, value). ``expressions`` maps each name to its SQL expression."""
    return posexplode_columns(df, expressions.values(), keep).selectExpr(
        *map(quoted, keep), build_column_name_expr(expressions), "value"
    )


def melt_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` as numeric values. String columns are parsed after unpivoting, with a single expression."""
    numeric_cols, text_cols = cells.split_by_type(df, columns)
    numeric_df = melt(df, {name: cells.number(df, name) for name in numeric_cols}, keep)
    if not text_cols:
        return numeric_df
    parsed_df = cast_to_numeric(
        melt(df, {name: cells.as_string(df, name) for name in text_cols}, keep),
        ["value"],
    )
    return numeric_df.unionByName(parsed_df) if numeric_cols else parsed_df


def count_numeric_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of numeric values in each column."""
    numeric_cols, text_cols = cells.split_by_type(df, columns)
    count_exprs = (
        array_of(f"count({cells.normalize_missing(df, name)})" for name in batch)
        for batch in batch_columns(numeric_cols) or [[]]
    )
    numeric_actions = [
        df.selectExpr("count(*) AS n_rows", f"{sql} AS counts").first
        for sql in count_exprs
    ]
    text_counts_df = (
        melt_numeric_columns(df, text_cols)
        .where("value IS NOT NULL")
        .groupBy("column_name")
        .count()
    )
    *batch_results, text_counts = run_concurrently(
        df.sparkSession,
        [*numeric_actions, text_counts_df.collect if text_cols else list],
    )
    counts = (count for result in batch_results for count in result.counts)
    return batch_results[0].n_rows, dict.fromkeys(columns, 0) | dict(
        zip(numeric_cols, counts)
    ) | dict(text_counts)


def value_counts(
    df: DataFrame, expressions: Mapping[str, str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct value, including null, and return rows (``group_by``, column_name, value, n).

    Counts are partially aggregated before the shuffle, so a dominant value does not become a hot key.
    """
    counts_df = (
        posexplode_columns(df, expressions.values(), group_by)
        .groupBy(*group_by, "position", "value")
        .count()
    )
    return counts_df.selectExpr(
        *map(quoted, group_by),
        build_column_name_expr(expressions),
        "value",
        "count AS n",
    )


def numeric_value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` for ``columns`` cast to numeric values."""
    return value_counts(
        df, {name: cells.number(df, name) for name in columns}, group_by
    )


def text_value_counts(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    verbatim: Sequence[str] = (),
) -> DataFrame:
    """Return ``value_counts`` for ``columns`` cast to strings.

    Missing-value tokens count as null, except in the ``verbatim`` columns. They are matched after aggregation, so the
    check runs on distinct values instead of every row.
    """
    value_expr = f"if({is_one_of('column_name', verbatim)}, value, {cells.null_if_missing('value')}) AS value"
    raw_counts_df = value_counts(
        df, {name: cells.as_string(df, name) for name in columns}, group_by
    )
    return raw_counts_df.groupBy(*group_by, "column_name", F.expr(value_expr)).agg(
        F.sum("n").alias("n")
    )


def fill_missing_summary_rows(
    summary_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add rows with ``count_cols`` set to 0 for columns missing from a summary that is unique by column_name."""
    names_df = summary_df.sparkSession.sql(
        f"SELECT explode({array_of(map(literal, columns))}) AS column_name"
    )
    return names_df.join(F.broadcast(summary_df), "column_name", "left").fillna(
        0, list(count_cols)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by``. Nulls sort lowest.

    The boolean columns in ``sticky`` are ORed across all rows of a key. Because this is an aggregate, it shuffles one
    row per key per task regardless of the number of duplicates.
    """
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, *sticky)]
    latest_expr = f"max_by(struct({', '.join(value_cols)}), struct({', '.join(map(quoted, order_by))})) AS winner"
    latest_df = df.groupBy(*keys).agg(
        F.expr(latest_expr), *(F.bool_or(name).alias(name) for name in sticky)
    )
    return latest_df.select(*keys, "winner.*", *sticky)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect fitted parameters, raising instead of truncating if there are more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of fitted values. Using Arrow produces a local relation, which needs no Spark task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
