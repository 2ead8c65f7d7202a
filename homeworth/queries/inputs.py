"""Loaders for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.features.config import FeatureConfig, ranks_from_code_book
from homeworth.plans.preparation import PreparationResult, prepare_tables
from homeworth.schema import HOUSE_COLUMNS, ID, PRICE, require_columns
from homeworth.session import apply_defaults
from homeworth.sources.storage import new_work_dir
from homeworth.sources.tables import read_table


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(apply_defaults(spark), table_path(data_dir, table_name))


def load_train_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "homes_train")


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test sets, recording each row's source in ``dataset``. Test rows have no price."""
    return train.withColumn("dataset", F.lit("train")).unionByName(
        test.withColumn("dataset", F.lit("test")), allowMissingColumns=True
    )


def load_all_houses(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = HOUSE_COLUMNS
) -> DataFrame:
    """Load the union of the training and test sets as rows of (dataset, id, ``columns``)."""
    train = load_train_houses(spark, data_dir)
    test = load(spark, data_dir, "homes_test")
    require_columns(train, columns, "homes_train")
    require_columns(test, (name for name in columns if name != PRICE), "homes_test")
    return union_train_test(train, test).selectExpr("dataset", ID, *columns)


def load_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the feed. Redelivered messages are exact duplicates."""
    return load(spark, data_dir, "home_feed").distinct()


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "home_csv_lines")


def load_feature_config(spark: SparkSession, data_dir: str) -> FeatureConfig:
    return FeatureConfig(
        ordinal_ranks=ranks_from_code_book(load(spark, data_dir, "code_book"))
    )


def prepared_houses(
    spark: SparkSession,
    data_dir: str,
    with_test: bool = False,
    compact: bool = False,
    **settings,
) -> PreparationResult:
    """Prepare the training set and, optionally, the test set. ``settings`` override fields of ``FeatureConfig``."""
    return prepare_tables(
        spark,
        table_path(data_dir, "homes_train"),
        table_path(data_dir, "homes_test") if with_test else None,
        new_work_dir(spark, "prepared"),
        replace(load_feature_config(spark, data_dir), **settings),
        compact=compact,
    )
