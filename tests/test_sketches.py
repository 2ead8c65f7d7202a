"""Tests that sketches stay within their error bounds on tables large enough to force approximation."""

import numpy as np
import pandas as pd
import pytest

from homeworth.operators import sketches
from homeworth.queries import sketches as queries
from homeworth.schema import NUMERIC_COLUMNS
from tests.helpers import read_pandas


@pytest.fixture(scope="module")
def frame():
    rng, n = np.random.default_rng(3), 150_000
    price = rng.lognormal(12, 0.4, n).round(-1)
    columns = {
        "saleprice": np.where(rng.random(n) < 0.01, np.nan, price),
        "related": price * rng.lognormal(0, 0.5, n),
        "almost_always_zero": np.where(price > np.quantile(price, 0.9999), price, 0),
        "mostly_zero": price * (rng.random(n) < 0.05),
        "only_for_the_dearest": np.where(
            price > np.quantile(price, 0.9995),
            -price * rng.lognormal(0, 0.1, n),
            np.nan,
        ),
        "ten_values": rng.integers(0, 10, n),
        "eleven_values": np.minimum(np.arange(n), 10),
        "constant": 1.0,
        "empty": np.nan,
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def df(spark, frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("sketches") / "table.parquet"
    frame.to_parquet(path)
    return spark.read.parquet(str(path)).repartition(3)


def check_medians(result_df, frame):
    assert result_df.count() == frame.shape[1]
    for name, n, estimate in result_df.collect():
        values = frame[name].dropna()
        assert n == len(values) and (estimate is None) == (n == 0)
        assert (
            n == 0
            or max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * n + 1
        )


def check_deciles(result_df, frame):
    prices = frame.saleprice.dropna()
    rows = sorted(result_df.collect())
    assert [row[0] for row in rows] == list(range(1, 11)) and rows[
        -1
    ].upper_edge == prices.max()
    for (decile, n, upper_edge, _), cumulative_count in zip(
        rows, np.cumsum([row[3] for row in rows])
    ):
        assert (
            n == len(prices)
            and cumulative_count
            == (prices <= upper_edge).sum()
            >= (decile / 10 - 0.001) * n - 1
        )
        assert (prices < upper_edge).sum() <= (decile / 10 + 0.001) * n + 1


def check_spearman(result_df, frame):
    for name, n, estimate, *_ in result_df.collect():
        pairs = frame[[name, "saleprice"]].dropna()
        exact = pairs.rank().corr().iloc[0, 1] if pairs.nunique().min() > 1 else None
        assert n == len(pairs) and estimate == pytest.approx(exact, abs=0.01), name


def check_cardinalities(result_df, frame):
    assert result_df.count() == frame.shape[1]
    for name, n, estimate, numeric_like in result_df.collect():
        n_distinct = frame[name].nunique()
        assert n == frame[name].count() and abs(estimate - n_distinct) <= max(
            2, 0.05 * n_distinct
        )
        assert numeric_like == (
            pd.to_numeric(frame[name], errors="coerce").notna().mean() > 0.9
            and n_distinct > 10
        )


def test_approx_medians(spark, df, frame, awkward_dir):
    check_medians(sketches.estimate_medians(df, df.columns), frame)
    numeric_pdf = read_pandas(awkward_dir, "homes_train")[list(NUMERIC_COLUMNS)]
    check_medians(queries.approx_train_medians(spark, awkward_dir), numeric_pdf)


def test_approx_deciles(spark, df, frame, awkward_dir):
    check_deciles(sketches.estimate_bins(df, "saleprice"), frame)
    check_deciles(
        queries.approx_price_deciles(spark, awkward_dir),
        read_pandas(awkward_dir, "homes_train"),
    )
    assert sketches.estimate_bins(df, "empty").isEmpty()


def test_approx_spearman(spark, df, frame, awkward_dir):
    check_spearman(sketches.estimate_spearman(df, df.columns[1:], "saleprice"), frame)
    check_spearman(
        queries.approx_spearman_report(spark, awkward_dir),
        read_pandas(awkward_dir, "homes_train"),
    )


def test_approx_cardinalities(spark, df, frame, awkward_dir):
    check_cardinalities(sketches.estimate_cardinalities(df), frame)
    check_cardinalities(
        queries.approx_column_cardinality(spark, awkward_dir),
        read_pandas(awkward_dir, "homes_train"),
    )
