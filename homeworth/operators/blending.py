"""Blending of a baseline estimate ``p_a`` with a more detailed model's ``p_b``, fitted against the price ``y_true``.

Each fit is a single aggregation: both the linear weights and the ridge stacker need only a few sufficient statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.functions.estimates import (
    DIFFERENCE_MODES,
    floored_log,
    linear_blend,
    relative_difference,
)
from homeworth.operators.reshape import drop_incomplete_rows, cast_to_numeric

BASE_MODELS = {"a": "p_a", "b": "p_b"}
ESTIMATE_COLUMNS = ("y_true", "p_a", "p_b")

# Relative difference thresholds above which the blend falls back to the baseline: the default, the one for
# calibration rows, and the one for unseen rows.
DEFAULT_GATE = 0.35
CALIBRATION_GATE = 0.4
SCORING_GATE = 0.6

EVEN_WEIGHT = 0.5

_TIE_TOLERANCE = 1e-12


def weight_grid(calibration: DataFrame, steps: int = 100) -> DataFrame:
    """Return rows (grid_step, weight_b, n, rmse, is_best) from a grid search over the weights 0, 1/steps, ..., 1.

    ``is_best`` marks the smallest weight with the lowest RMSE, or the middle weight if there are no complete rows.
    """
    error_a = F.col("p_a") - F.col("y_true")
    error_b = F.col("p_b") - F.col("y_true")
    moments = drop_incomplete_rows(calibration, ESTIMATE_COLUMNS).agg(
        F.count("*").alias("n"),
        F.avg(error_a * error_a).alias("aa"),
        F.avg(error_a * error_b).alias("ab"),
        F.avg(error_b * error_b).alias("bb"),
    )

    def compute_rmse(step: Column) -> Column:
        b = step / steps
        return F.sqrt(
            F.abs(
                (1 - b) * (1 - b) * F.col("aa")
                + 2 * b * (1 - b) * F.col("ab")
                + b * b * F.col("bb")
            )
        )

    curve = moments.select(
        "n",
        F.transform(F.sequence(F.lit(0), F.lit(steps)), compute_rmse).alias("curve"),
    )
    is_minimum = F.transform(
        "curve", lambda rmse: rmse <= F.array_min("curve") * (1 + _TIE_TOLERANCE)
    )
    best_step = F.when(
        F.col("n") > 0, F.array_position(is_minimum, True) - 1
    ).otherwise(round(EVEN_WEIGHT * steps))
    return curve.select(
        "n",
        best_step.alias("best_step"),
        F.posexplode("curve").alias("grid_step", "rmse"),
    ).selectExpr(
        "grid_step",
        f"grid_step / {steps} AS weight_b",
        "n",
        "rmse",
        "grid_step = best_step AS is_best",
    )


def fit_blend_weight(calibration: DataFrame, steps: int = 100) -> float:
    return weight_grid(calibration, steps).filter("is_best").first().weight_b


def gate_for_fold(fold_col: str) -> Column:
    """Return each row's gate threshold: the stricter one for calibration rows, the scoring threshold otherwise."""
    return F.when(F.col(fold_col) == "calibration", CALIBRATION_GATE).otherwise(
        SCORING_GATE
    )


def with_gated_blend(
    df: DataFrame,
    weight_b: float,
    gate: Column | float = DEFAULT_GATE,
    mode: str = "mean",
) -> DataFrame:
    """Add weight_b, rel_diff, gated and p_blend, a linear blend that falls back to p_a if rel_diff exceeds ``gate``."""
    p_a, p_b = F.col("p_a"), F.col("p_b")
    is_gated = F.col("rel_diff") > gate
    blend = F.when(is_gated, p_a).otherwise(linear_blend(p_a, p_b, weight_b))
    return (
        cast_to_numeric(df, ["p_a", "p_b"])
        .withColumns(
            {
                "weight_b": F.lit(weight_b),
                "rel_diff": relative_difference(p_a, p_b, mode),
            }
        )
        .withColumns({"gated": is_gated, "p_blend": blend})
    )


def disagreement_rates(
    df: DataFrame, gate_percents: Sequence[int], group_by: Sequence[str]
) -> DataFrame:
    """Return (``group_by``, diff_mode, gate_pct, n, n_gated, gate_rate) per mode and threshold, in one aggregation."""
    p_a, p_b = F.col("p_a"), F.col("p_b")
    differences = {
        mode: relative_difference(p_a, p_b, mode) for mode in DIFFERENCE_MODES
    }
    gated_counts = [
        F.struct(
            F.lit(mode).alias("diff_mode"),
            F.lit(percent).alias("gate_pct"),
            F.count_if(difference > percent / 100).alias("n_gated"),
        )
        for mode, difference in differences.items()
        for percent in gate_percents
    ]
    return (
        cast_to_numeric(df, ["p_a", "p_b"])
        .groupBy(*group_by)
        .agg(F.count(p_b - p_a).alias("n"), F.array(*gated_counts).alias("cases"))
        .select(*group_by, "n", F.inline("cases"))
        .select(
            *group_by,
            "diff_mode",
            "gate_pct",
            "n",
            "n_gated",
            F.try_divide("n_gated", "n").alias("gate_rate"),
        )
    )


def ridge_coefficients(calibration: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of the log price on the two log estimates and return one row (n, w_a, w_b, bias).

    The bias is not penalised and the inputs are not rescaled, so the weights solve a 2x2 system of centred sums.
    """
    if penalty <= 0:
        raise ValueError("the ridge penalty must be positive")
    y, a, b = (floored_log(F.col(name)) for name in ESTIMATE_COLUMNS)
    n = F.count("*")
    sums = drop_incomplete_rows(calibration, ESTIMATE_COLUMNS).agg(
        n.alias("n"),
        F.avg(y).alias("mean_y"),
        F.avg(a).alias("mean_a"),
        F.avg(b).alias("mean_b"),
        (n * F.var_pop(a) + penalty).alias("aa"),
        (n * F.var_pop(b) + penalty).alias("bb"),
        (n * F.covar_pop(a, b)).alias("ab"),
        (n * F.covar_pop(a, y)).alias("ay"),
        (n * F.covar_pop(b, y)).alias("yb"),
    )
    return sums.selectExpr(
        "*",
        "try_divide(bb * ay - ab * yb, aa * bb - ab * ab) AS w_a",
        "try_divide(aa * yb - ab * ay, aa * bb - ab * ab) AS w_b",
    ).selectExpr("n", "w_a", "w_b", "mean_y - w_a * mean_a - w_b * mean_b AS bias")


@dataclass(frozen=True)
class LogRidgeStacker:
    """Ridge stacking model: ln(price) = bias + w_a ln(p_a) + w_b ln(p_b).

    If fitted on no rows, the coefficients are None and the predictions are null.
    """

    n: int
    w_a: float | None
    w_b: float | None
    bias: float | None

    @classmethod
    def fit(cls, calibration: DataFrame, penalty: float = 1.0) -> LogRidgeStacker:
        return cls(**ridge_coefficients(calibration, penalty).first().asDict())

    def transform(self, df: DataFrame, output_col: str = "p_blend") -> DataFrame:
        w_a, w_b, bias = (
            F.lit(value).cast("double") for value in (self.w_a, self.w_b, self.bias)
        )
        blend = F.exp(
            bias + w_a * floored_log(F.col("p_a")) + w_b * floored_log(F.col("p_b"))
        )
        return cast_to_numeric(df, ["p_a", "p_b"]).withColumn(output_col, blend)


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep the score records from the two base models that have a finite estimate."""
    return score_log.filter(F.col("model_name").isin(*BASE_MODELS)).filter(
        cells.has_number(score_log, "estimate")
    )


def latest_estimates() -> list[Column]:
    """Return aggregate expressions for each model's latest estimate, aliased p_a and p_b.

    Apply them to the output of ``filter_valid_scores``, grouped by house.
    """
    score_record = F.struct("scored_at", "score_id", "estimate")
    return [
        F.max(F.when(F.col("model_name") == model, score_record))["estimate"].alias(
            column
        )
        for model, column in BASE_MODELS.items()
    ]
