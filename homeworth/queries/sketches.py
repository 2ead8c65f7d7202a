"""Low-cost approximate statistics with documented error bounds, for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators import sketches
from homeworth.operators.correlation import with_status
from homeworth.queries.inputs import load_train_houses
from homeworth.schema import NUMERIC_COLUMNS, PRICE


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians to within 0.1% rank error."""
    return sketches.estimate_medians(
        load_train_houses(spark, data_dir), NUMERIC_COLUMNS
    )


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price decile edges to within 0.1% rank error, with exact counts to show bin balance."""
    return sketches.estimate_bins(load_train_houses(spark, data_dir), PRICE).toDF(
        "decile", "n", "upper_edge", "n_houses"
    )


def approx_spearman_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's Spearman correlation with the price to within 0.01."""
    return with_status(
        sketches.estimate_spearman(
            load_train_houses(spark, data_dir), NUMERIC_COLUMNS, PRICE
        ),
        "r_estimate",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's cardinality to within 5%, and flag numeric-like columns using an exact check."""
    return sketches.estimate_cardinalities(load_train_houses(spark, data_dir))
