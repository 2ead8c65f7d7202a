"""Edge case tests for blending, metrics and blend weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeworth.functions.estimates import relative_difference
from homeworth.operators.blending import (
    LogRidgeStacker,
    fit_blend_weight,
    with_gated_blend,
)
from homeworth.operators.reshape import create_local_dataframe
from homeworth.queries import blending
from tests.helpers import column, get_physical_plan


def make_estimates_df(spark, rows):
    return create_local_dataframe(spark, "y_true double, p_a double, p_b double", rows)


@pytest.mark.parametrize(
    ("rows", "weight"),
    [
        ([(10, 7.1, 7.1), (20, 23.3, 23.3)], 0.0),
        ([(10, 1e12, 10), (20, 0, 20)], 1.0),
        ([(10, 13, 3), (20, 26, 6)], 0.3),
        ([(None, 1, 2)], 0.5),
    ],
)
def test_fit_blend_weight(spark, rows, weight):
    assert fit_blend_weight(make_estimates_df(spark, rows)) == weight


def test_stacker_matches_ridge_regression_solution(spark):
    values = np.random.default_rng(1).lognormal(12, 0.4, (50, 3))
    values[0] = -1, 0, 5
    log_values = np.log(np.maximum(values, 1e-9))
    design_matrix = np.vstack(
        [np.column_stack([log_values[:, 1:], np.ones(50)]), np.eye(2, 3)]
    )
    expected, *_ = np.linalg.lstsq(design_matrix, np.append(log_values[:, 0], [0, 0]))
    stacker = LogRidgeStacker.fit(make_estimates_df(spark, values.tolist()))
    assert [stacker.w_a, stacker.w_b, stacker.bias] == pytest.approx(expected, rel=1e-9)


def test_stacker_without_valid_training_rows_predicts_null(spark):
    df = make_estimates_df(spark, [(None, 1, 2)])
    assert column(LogRidgeStacker.fit(df).transform(df), "p_blend") == [None]


def test_gating_applies_only_above_threshold(spark):
    df = make_estimates_df(
        spark, [(0, 1e9, 1.5e9), (0, 1e9, 1.5e9 + 1), (0, 0, 0), (0, 1, None)]
    )
    blended_df = with_gated_blend(df, 0.5, gate=0.5, mode="a").select(
        "gated", "p_blend"
    )
    assert blended_df.collect() == [
        (False, 1.25e9),
        (True, 1e9),
        (False, 0),
        (None, None),
    ]
    with pytest.raises(ValueError, match="mode"):
        relative_difference(F.col("p_a"), F.col("p_b"), "median")


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(blending.log_ridge_stacker(spark, data_dir))
    assert "EqualTo(holdout,calibration)" in plan and "LessThan(p_a,Infinity)" in plan
    assert "struct<id:bigint,neighborhood:string>" in get_physical_plan(
        blending.errors_by_neighborhood(spark, data_dir)
    )
