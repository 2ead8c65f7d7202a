"""Evaluation and blending of the estimates from two external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.functions.estimates import linear_blend
from homeworth.operators import blending
from homeworth.operators.blending import BASE_MODELS, ESTIMATE_COLUMNS, LogRidgeStacker
from homeworth.operators.joins import hint_shuffle_join
from homeworth.operators.metrics import METRIC_COLUMNS, model_metrics
from homeworth.operators.reshape import (
    drop_incomplete_rows,
    with_expressions,
    cast_to_numeric,
)
from homeworth.operators.splits import fit_strata
from homeworth.operators.weights import with_residual_weights
from homeworth.plans.ensembles import write_calibration_predictions
from homeworth.queries.inputs import load, load_train_houses
from homeworth.schema import ID, NEIGHBORHOOD, PRICE
from homeworth.sources.storage import new_work_dir


def _load_base_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "base_estimates")


def _filter_calibration_rows(estimates: DataFrame) -> DataFrame:
    return estimates.filter(F.col("holdout") == "calibration")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared per model and holdout, over the rows that the model has scored."""
    metrics = model_metrics(
        _load_base_estimates(spark, data_dir), BASE_MODELS, ["holdout"]
    )
    return metrics.select("holdout", "model_name", *METRIC_COLUMNS)


def blend_weight_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 101 linear blend weights on the calibration rows and flag the best."""
    return blending.weight_grid(
        _filter_calibration_rows(_load_base_estimates(spark, data_dir))
    )


def log_ridge_stacker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge stacker to the two log-transformed estimates on the calibration rows."""
    return blending.ridge_coefficients(
        _filter_calibration_rows(_load_base_estimates(spark, data_dir))
    )


def stacked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stacker on the calibration rows, apply it to every row, and write the calibration predictions."""
    estimates = _load_base_estimates(spark, data_dir)
    stacked = LogRidgeStacker.fit(_filter_calibration_rows(estimates)).transform(
        cast_to_numeric(estimates, ["y_true"])
    )
    write_calibration_predictions(
        _filter_calibration_rows(stacked), new_work_dir(spark, "stacked")
    )
    return stacked.select(ID, "holdout", *ESTIMATE_COLUMNS, "p_blend")


def gated_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend linearly with the best calibration weight, falling back to the baseline where the models disagree."""
    estimates = _load_base_estimates(spark, data_dir)
    weight_b = blending.fit_blend_weight(_filter_calibration_rows(estimates))
    blended = blending.with_gated_blend(
        estimates, weight_b, blending.gate_for_fold("holdout")
    )
    return blended.select(ID, "holdout", "weight_b", "rel_diff", "gated", "p_blend")


def gate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the models disagree by more than 35, 40 and 60 percent, for each disagreement metric."""
    return blending.disagreement_rates(
        _load_base_estimates(spark, data_dir), (35, 40, 60), ["holdout"]
    )


def blend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models and their linear, gated and stacked blends on the same complete rows."""
    estimates = drop_incomplete_rows(
        _load_base_estimates(spark, data_dir), ESTIMATE_COLUMNS
    )
    weight_b = blending.fit_blend_weight(_filter_calibration_rows(estimates))
    stacker = LogRidgeStacker.fit(_filter_calibration_rows(estimates))
    stacked = stacker.transform(estimates, "p_stacked")
    blended = blending.with_gated_blend(
        stacked, weight_b, blending.gate_for_fold("holdout")
    )
    blended = blended.withColumn(
        "p_linear", linear_blend(F.col("p_a"), F.col("p_b"), weight_b)
    )
    blends = {**BASE_MODELS, "linear": "p_linear", "gated": "p_blend"} | (
        {"stacked": "p_stacked"} if stacker.n else {}
    )
    metrics = model_metrics(blended, blends, ["holdout"])
    return metrics.selectExpr("holdout", "model_name AS blend_name", *METRIC_COLUMNS)


def residual_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sample weights from the baseline's residuals for a refit under a cubic loss."""
    weighted = with_residual_weights(
        _load_base_estimates(spark, data_dir), "y_true", "p_a", loss_power=3
    )
    return weighted.select(ID, "residual", "residual_scale", "weight")


def pair_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the score log to each model's latest estimate per house, and join the sale price where available."""
    scores = blending.filter_valid_scores(load(spark, data_dir, "score_log")).distinct()
    latest_scores = scores.groupBy(ID).agg(
        *blending.latest_estimates(), F.count("*").alias("n_scores")
    )
    prices = drop_incomplete_rows(
        load_train_houses(spark, data_dir).select(ID, PRICE), [PRICE]
    )
    return latest_scores.join(hint_shuffle_join(prices), ID, "left").select(
        ID, F.col(PRICE).alias("y_true"), "p_a", "p_b", "n_scores"
    )


def errors_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' error metrics per holdout and price decile, to show how accuracy varies with price."""
    estimates = drop_incomplete_rows(
        _load_base_estimates(spark, data_dir), ESTIMATE_COLUMNS
    )
    stratified = with_expressions(
        estimates, {"stratum": fit_strata(estimates, "y_true").index("y_true")}
    )
    metrics = model_metrics(stratified, BASE_MODELS, ["holdout", "stratum"])
    return metrics.select(
        "holdout",
        "stratum",
        "model_name",
        "n",
        "mean_price",
        "rmse",
        "mae",
        "mean_error",
    )


def errors_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE and MAE per neighborhood, and identify the model with the lower RMSE."""
    houses = load_train_houses(spark, data_dir)
    neighborhoods = houses.selectExpr(
        ID, f"{cells.text(houses, NEIGHBORHOOD)} AS {NEIGHBORHOOD}"
    )
    agg_exprs = [F.count("*").alias("n")]
    for model, column in BASE_MODELS.items():
        error = F.col(column) - F.col("y_true")
        agg_exprs += [
            F.sqrt(F.avg(error * error)).alias(f"rmse_{model}"),
            F.avg(F.abs(error)).alias(f"mae_{model}"),
        ]
    return (
        drop_incomplete_rows(_load_base_estimates(spark, data_dir), ESTIMATE_COLUMNS)
        .join(hint_shuffle_join(neighborhoods), ID, "left")
        .fillna(cells.MISSING_LEVEL, [NEIGHBORHOOD])
        .groupBy(NEIGHBORHOOD)
        .agg(*agg_exprs)
        .withColumn(
            "better_model",
            F.when(F.col("rmse_b") < F.col("rmse_a"), "b").otherwise("a"),
        )
    )
