"""Shared test helpers."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from homeworth.functions.cells import MISSING_TOKENS
from homeworth.queries.sql import load_sql_statements


def column(df: DataFrame, expression: str) -> list:
    return [row[0] for row in df.selectExpr(expression).collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named query's reference SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.sql(load_sql_statements()[name])


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas, replacing infinities and missing-value tokens with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.mask(pdf.isin([np.inf, -np.inf, *MISSING_TOKENS]))


def read_csv_dir(directory: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(file, float_precision="round_trip")
        for file in directory.glob("part-*.csv")
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql(name, data_dir)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def r_squared(y_true: pd.Series, y_pred: pd.Series) -> float:
    return 1 - ((y_true - y_pred) ** 2).mean() / y_true.var(ddof=0)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()
