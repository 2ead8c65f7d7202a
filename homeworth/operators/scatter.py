"""Scatter plot data, aggregated or sampled to a size that is independent of the input size.

All functions take the output of ``correlation.complete_pairs`` and exclude columns where x or y is constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeworth.operators.correlation import linear_fits
from homeworth.operators.splits import SEED
from homeworth.schema import ID
from homeworth.sources.storage import checkpoint


def compute_trend_lines(pairs_df: DataFrame, num_points: int = 100) -> DataFrame:
    """Return evenly spaced points on each column's least-squares line, from its minimum to its maximum."""
    return (
        linear_fits(pairs_df)
        .filter("varied")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .selectExpr("*", f"x_min + point_no * (x_max - x_min) / {num_points - 1} AS x")
        .selectExpr(
            "column_name",
            "point_no",
            "n",
            "slope",
            "intercept",
            "x",
            "intercept + slope * x AS y",
        )
    )


def compute_density_grid(pairs_df: DataFrame, bins: int = 50) -> DataFrame:
    """Return each column's equal-width 2D histogram as rows (column_name, x_bin, y_bin, n, mean_price)."""
    ranges_df = (
        linear_fits(pairs_df)
        .filter("varied")
        .select("column_name", "x_min", "x_max", "y_min", "y_max")
    )
    bin_exprs = [
        F.expr(
            f"int(least({bins} * ({axis} - {axis}_min) / ({axis}_max - {axis}_min), {bins - 1})) AS {axis}_bin"
        )
        for axis in "xy"
    ]
    return (
        pairs_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", *bin_exprs)
        .agg(F.count("*").alias("n"), F.avg("y").alias("mean_price"))
    )


def sample_points(
    pairs_df: DataFrame, size: int = 500, seed: int = SEED, id_col: str = ID
) -> DataFrame:
    """Uniformly sample ``size`` pairs per column, independent of row order, by lowest seeded hash of the id.

    A hash threshold prefilters to about twice the sample size, which keeps all other rows out of the shuffle. If a
    column gets too few rows, sampling is retried with a higher threshold.
    """
    totals_df = checkpoint(
        linear_fits(pairs_df)
        .filter("varied")
        .select("column_name", F.col("n").alias("n_pairs"))
    )
    hashed_df = pairs_df.join(F.broadcast(totals_df), "column_name").withColumn(
        "draw", F.xxhash64(F.lit(seed), id_col)
    )
    expected_count = sum(min(size, row.n_pairs) for row in totals_df.collect())
    window = Window.partitionBy("column_name")
    num_candidates = 2 * size
    while True:
        sample_df = checkpoint(
            hashed_df.filter(
                F.col("draw") / 2.0**64 + 0.5
                <= float(num_candidates) / F.col("n_pairs")
            )
            .withColumn(
                "place", F.row_number().over(window.orderBy("draw", id_col, "x", "y"))
            )
            .filter(F.col("place") <= size)
            .withColumn(
                "point_no", F.row_number().over(window.orderBy(id_col, "x", "y"))
            )
            .select("column_name", "point_no", id_col, "x", "y", "n_pairs")
        )
        if sample_df.count() == expected_count:
            return sample_df
        num_candidates *= 4
