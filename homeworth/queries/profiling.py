"""Data quality checks on raw values, to catch issues that encoding would otherwise hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.features.categories import build_level_table, find_unencoded_levels
from homeworth.operators.profile import (
    coercion_profile,
    build_token_table,
    find_unlisted_codes,
)
from homeworth.operators.reshape import text_value_counts
from homeworth.queries.inputs import (
    load_all_houses,
    load_feed_messages,
    load,
    load_train_houses,
)
from homeworth.schema import (
    CATEGORICAL_COLUMNS,
    FEED_TEXT_COLUMNS,
    NEIGHBORHOOD,
    NOMINAL_COLUMNS,
    TEXT_COLUMNS,
)


def numeric_coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, numeric and non-numeric values in each text column of the feed."""
    return coercion_profile(load_feed_messages(spark, data_dir), FEED_TEXT_COLUMNS)


def code_book_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categorical values in the training and test sets that are not in the code book."""
    return find_unlisted_codes(
        load_all_houses(spark, data_dir),
        load(spark, data_dir, "code_book"),
        CATEGORICAL_COLUMNS,
        ["dataset"],
    )


def unseen_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test set levels that get no one-hot column because they are rare or unseen in training."""
    columns = [*NOMINAL_COLUMNS, NEIGHBORHOOD]
    test = load(spark, data_dir, "homes_test")
    training_levels = build_level_table(
        text_value_counts(load_train_houses(spark, data_dir), columns), columns
    )
    unencoded_levels = find_unencoded_levels(
        training_levels, text_value_counts(test, columns)
    )
    return unencoded_levels.withColumn(
        "test_share", F.try_divide("n_test", F.lit(test.count()))
    )


def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every categorical value to its column and file name tokens, and report token collisions."""
    return build_token_table(load_all_houses(spark, data_dir), TEXT_COLUMNS)
