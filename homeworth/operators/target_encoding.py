"""Target encoding: mean price per category level, smoothed toward the global mean to regularize rare levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.operators.joins import join_lookup
from homeworth.operators.reshape import (
    drop_incomplete_rows,
    posexplode_columns,
    build_column_name_expr,
)
from homeworth.schema import PRICE
from homeworth.sources.storage import checkpoint

# Weight of the global mean, as an equivalent number of observations per level.
PRIOR_WEIGHT = 10


def _smoothed_mean(
    total: Column, n: Column, global_mean: Column, prior_weight: float
) -> Column:
    return F.try_divide(total + global_mean * prior_weight, n + prior_weight)


def compute_smoothed_means(
    df: DataFrame,
    columns: Sequence[str],
    price_col: str = PRICE,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Aggregate the rows with a valid price into (column_name, level_name, n, mean_price, smoothed_mean)."""
    priced_df = drop_incomplete_rows(df, [price_col])
    global_mean = F.lit(priced_df.agg(F.avg(price_col)).first()[0]).cast("double")
    level_name = F.expr(
        f"coalesce({cells.null_if_missing('value')}, '{cells.MISSING_LEVEL}') AS level_name"
    )
    n, total = F.sum("n"), F.sum("total")
    return (
        posexplode_columns(
            priced_df,
            [cells.as_string(priced_df, name) for name in columns],
            [price_col],
        )
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"), F.sum(price_col).alias("total"))
        .groupBy(F.expr(build_column_name_expr(columns)), level_name)
        .agg(
            n.alias("n"),
            (total / n).alias("mean_price"),
            _smoothed_mean(total, n, global_mean, prior_weight).alias("smoothed_mean"),
        )
    )


def with_out_of_fold_means(
    df: DataFrame,
    level_col: str,
    fold_col: str,
    num_folds: int,
    price_col: str = PRICE,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Add ``encoded``, the smoothed mean price of the row's level over the ``n`` out-of-fold rows with a valid price.

    Training rows have a fold from 0 to ``num_folds - 1``. Rows with a null fold are excluded from the statistics and
    encoded using all folds. The other folds are summed directly, which prevents target leakage even through rounding.
    """
    train_df = drop_incomplete_rows(df, [price_col]).filter(F.col(fold_col).isNotNull())
    oof_prices = [
        F.when(F.col(fold_col) != fold, F.col(price_col))
        for fold in range(num_folds + 1)
    ]
    global_means = F.lit(list(train_df.agg(*map(F.avg, oof_prices)).first())).cast(
        "array<double>"
    )
    level_stats_df = train_df.groupBy(level_col).agg(
        F.array(*map(F.count, oof_prices)).alias("_counts"),
        F.array(*map(F.sum, oof_prices)).alias("_totals"),
    )
    fold_index = F.coalesce(F.col(fold_col), F.lit(num_folds))
    n = F.coalesce(F.get("_counts", fold_index), F.lit(0))
    total = F.coalesce(F.get("_totals", fold_index), F.lit(0.0))
    return (
        join_lookup(df, checkpoint(level_stats_df), [level_col])
        .withColumns(
            {
                "n": n,
                "encoded": _smoothed_mean(
                    total, n, F.get(global_means, fold_index), prior_weight
                ),
            }
        )
        .drop("_counts", "_totals")
    )
