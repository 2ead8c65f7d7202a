"""Tests that splits have exact sizes, are proportional within strata and are independent of row order."""

import math
from fractions import Fraction

import pandas as pd
import pytest

from homeworth.operators.reshape import create_local_dataframe
from homeworth.operators.splits import (
    assign_folds,
    to_conditional_fractions,
    with_strata,
)
from homeworth.queries import splits
from tests.helpers import assert_same_rows, column, read_pandas


def make_prices_df(spark, values):
    return create_local_dataframe(
        spark, "id bigint, saleprice double", enumerate(values)
    )


@pytest.mark.parametrize(
    ("query", "holdouts", "rest"),
    [
        (
            splits.split_for_evaluation,
            {"test": Fraction(3, 20), "calibration": Fraction(2, 17)},
            "train",
        ),
        (
            splits.split_for_scoring,
            {"calibration": Fraction(1, 10), "evaluation": Fraction(1, 10)},
            "fit",
        ),
    ],
)
def test_holdouts_have_exact_sizes_and_are_stratified_by_deciles_of_remaining_rows(
    spark, data_dir, query, holdouts, rest
):
    remaining_pdf = query(spark, data_dir).toPandas()
    assert sorted(remaining_pdf.id) == sorted(
        read_pandas(data_dir, "homes_train").dropna(subset="saleprice").id
    )
    assert (
        remaining_pdf.stratum == pd.qcut(remaining_pdf.saleprice, 10, labels=False)
    ).all()
    for fold, fraction in holdouts.items():
        in_fold = remaining_pdf.fold == fold
        by_stratum = in_fold.groupby(pd.qcut(remaining_pdf.saleprice, 10, labels=False))
        assert in_fold.sum() == math.ceil(fraction * len(remaining_pdf))
        assert ((by_stratum.sum() - by_stratum.size() * in_fold.mean()).abs() < 1).all()
        assert abs(in_fold.corr(remaining_pdf.id.rank())) < 0.1
        remaining_pdf = remaining_pdf[~in_fold]
    assert set(remaining_pdf.fold) == {rest}


def test_fold_assignment_depends_on_seed_not_row_order(spark):
    df = make_prices_df(spark, [value % 17 for value in range(200)])

    def collect_folds(input_df, seed):
        return sorted(
            assign_folds(
                input_df, {"test": Fraction(1, 4)}, "train", seed=seed
            ).collect()
        )

    assert (
        collect_folds(df, 1)
        == collect_folds(df.orderBy("saleprice").repartition(5), 1)
        != collect_folds(df, 2)
    )


def test_selects_lowest_hashes_when_stratum_needs_more_than_two_passes(spark):
    df = spark.range(600_000).selectExpr(
        "id", "1D AS saleprice", "xxhash64(42L, 'test', id) AS draw"
    )
    folds_df = assign_folds(df, {"test": Fraction(1, 7)}, "train")
    test_filter = "FILTER (WHERE fold = 'test')"
    result_df = folds_df.selectExpr(
        f"count(*) {test_filter}",
        f"max(draw) {test_filter} < min(draw) FILTER (WHERE fold = 'train')",
    )
    assert result_df.first() == (85_715, True)


@pytest.mark.parametrize(
    ("values", "folds"),
    [([], []), ([5.0, None], ["test"]), ([5.0] * 3, ["calibration", "test", "train"])],
)
def test_assign_folds_handles_empty_and_small_tables(spark, values, folds):
    holdouts = to_conditional_fractions({"test": 0.15, "calibration": 0.1})
    assert (
        sorted(
            column(
                assign_folds(make_prices_df(spark, values), holdouts, "train"), "fold"
            )
        )
        == folds
    )


def test_holdout_fractions_must_sum_to_less_than_one():
    with pytest.raises(ValueError, match="less than 1"):
        to_conditional_fractions({"test": 0.6, "calibration": 0.4})


def test_bin_edges_are_deduplicated_and_single_bin_yields_null_stratum(spark):
    assert column(
        with_strata(make_prices_df(spark, [1] * 6 + [2, 3, 4, 5]), bins=5), "stratum"
    ) == [0] * 6 + [1, 1, 2, 2]
    unstratified = [(key, 7.0, None, None, None, None) for key in (0, 1)]
    assert_same_rows(with_strata(make_prices_df(spark, [7, 7])).collect(), unstratified)
