"""Streaming jobs, each run until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeworth.features.config import MIN_LEVEL_COUNT
from homeworth.features.parameters import FeatureParameters
from homeworth.features.summaries import compact_features
from homeworth.operators.reshape import text_value_counts
from homeworth.plans.ensembles import Valuer
from homeworth.queries.inputs import load_feature_config, load_train_houses, table_path
from homeworth.queries.models import train_gated_ensemble
from homeworth.schema import (
    FEED_SCHEMA,
    FEED_TEXT_COLUMNS,
    NEIGHBORHOOD,
    NOMINAL_COLUMNS,
    SALES_SCHEMA,
    SCORE_LOG_SCHEMA,
    TEXT_COLUMNS,
)
from homeworth.sources.storage import new_work_dir
from homeworth.sources.tables import read_parquet_stream, write_table
from homeworth.streaming.houses import FeatureUpsert, HouseScoring, LevelDrift
from homeworth.streaming.sales import RunningCorrelation
from homeworth.streaming.scores import DailyMetrics, StreamingBlend


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "home_feed"), FEED_SCHEMA)


def _read_score_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "score_log"), SCORE_LOG_SCHEMA
    )


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each house's latest prepared features from the feed into a table, and return it in compact form."""
    parameters = FeatureParameters.fit(
        load_train_houses(spark, data_dir), load_feature_config(spark, data_dir)
    )
    job = FeatureUpsert(spark, new_work_dir(spark, "feature-upsert"), parameters)
    features = job.catch_up(_read_feed_stream(spark, data_dir))
    return compact_features(features, parameters, ["id", "message_id"])


def stream_score_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gated ensemble, then use it to score each feed message once."""
    work_dir = new_work_dir(spark, "house-scoring")
    train_gated_ensemble(spark, data_dir, work_dir)
    return HouseScoring(
        spark, work_dir, Valuer.load(spark, f"{work_dir}/model")
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily counts of the feed's categorical values that are missing, or were rare or unseen in training."""
    columns = [
        name
        for name in (NEIGHBORHOOD, *NOMINAL_COLUMNS)
        if name in TEXT_COLUMNS and name in FEED_TEXT_COLUMNS
    ]
    work_dir = new_work_dir(spark, "level-drift")
    frequent_levels = text_value_counts(
        load_train_houses(spark, data_dir), columns
    ).filter(f"n >= {MIN_LEVEL_COUNT}")
    known_levels = write_table(frequent_levels, f"{work_dir}/known_levels.parquet")
    return LevelDrift(spark, work_dir, columns, known_levels).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_gated_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a gated blend of the two deployed models' latest estimates for each house."""
    return StreamingBlend(spark, new_work_dir(spark, "live-blend")).catch_up(
        _read_score_log_stream(spark, data_dir)
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each deployed model's daily error metrics against actual sale prices."""
    job = DailyMetrics(
        spark, new_work_dir(spark, "daily-metrics"), load_train_houses(spark, data_dir)
    )
    return job.catch_up(_read_score_log_stream(spark, data_dir))


def stream_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each numeric column's price correlation and trend line as sales arrive."""
    sales = read_parquet_stream(
        spark, table_path(data_dir, "homes_train"), SALES_SCHEMA
    )
    return RunningCorrelation(
        spark, new_work_dir(spark, "running-correlation")
    ).catch_up(sales)
