"""Stratification, fold assignment and sample weights for houses with a sale price."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators.splits import (
    EARLY_STOPPING_FRACTION,
    assign_folds,
    to_conditional_fractions,
    with_strata,
)
from homeworth.operators.weights import with_price_weights
from homeworth.queries.inputs import load_train_houses
from homeworth.schema import ID, PRICE


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_train_houses(spark, data_dir).select(ID, PRICE)


def price_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labeled row by its price relative to the median, raised to the power 1.5."""
    return with_price_weights(_prices(spark, data_dir), PRICE)


def price_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled row to its exact price decile."""
    return with_strata(_prices(spark, data_dir))


def split_for_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled rows into 15% test, 10% calibration and 75% training."""
    return assign_folds(
        _prices(spark, data_dir),
        to_conditional_fractions({"test": 0.15, "calibration": 0.10}),
        "train",
    )


def split_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled rows for a final fit: 10% for calibration, then 10% of the remainder for early stopping."""
    holdout_fractions = {
        "calibration": Fraction(1, 10),
        "evaluation": EARLY_STOPPING_FRACTION,
    }
    return assign_folds(_prices(spark, data_dir), holdout_fractions, "fit")
