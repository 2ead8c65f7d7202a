"""Approximate statistics from fixed-size sketches, for when shuffling every distinct value is too expensive.

Sketches are merged in two stages, so no single task has to merge one from every partition of a very large table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.functions.sql import array_of, literal
from homeworth.functions.statistics import correlation_from_moments
from homeworth.kernels.matrices import grid_rank_sums
from homeworth.operators.profile import MAX_CODE_VALUES, looks_numeric
from homeworth.operators.reshape import (
    fill_missing_summary_rows,
    melt,
    build_column_name_expr,
    text_value_counts,
)
from homeworth.sources.storage import checkpoint

# A KLL sketch of this size has a rank error below 0.04%, at 99% confidence.
_KLL_SIZE = 8192
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUP_EXPR = "spark_partition_id() % 512 AS merge_group"
# Spark falls back to sort-based aggregation once a task holds sketches for 128 groups.
_SKETCHED_COLUMNS_PER_SCAN = 120
_RANK_GRID_POINTS = 2048


def _sketch_quantiles(
    df: DataFrame, expressions: Sequence[str], ranks: Sequence[float]
) -> DataFrame:
    """Return one row (position, n_present, quantiles) per SQL expression in ``expressions``. The count is exact."""
    names = [f"value_{i}" for i in range(len(expressions))]
    merge_expr = array_of(f"kll_merge_agg_double({name})" for name in names)
    quantiles_expr = (
        f"kll_sketch_get_quantile_double(sketch, {array_of(map(literal, ranks))})"
    )
    return (
        df.selectExpr(
            _MERGE_GROUP_EXPR,
            *(f"{sql} AS {name}" for sql, name in zip(expressions, names)),
        )
        .groupBy("merge_group")
        .agg(
            *(
                F.expr(f"kll_sketch_agg_double({name}, {_KLL_SIZE}) AS {name}")
                for name in names
            )
        )
        .selectExpr(f"{merge_expr} AS sketches")
        .selectExpr("posexplode_outer(sketches) AS (position, sketch)")
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n_present")
        .selectExpr(
            "position",
            "n_present",
            f"if(n_present > 0, {quantiles_expr}, NULL) AS quantiles",
        )
    )


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows (column_name, n_present, median_estimate) with a rank error well below 0.1%. The count is exact."""
    return _sketch_quantiles(
        df, [cells.number(df, name) for name in columns], [0.5]
    ).selectExpr(
        build_column_name_expr(columns), "n_present", "quantiles[0] AS median_estimate"
    )


def estimate_bins(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Return rows (bin_no, n, upper_edge, n_rows) with approximate quantile edges and exact counts per bin.

    The last edge is the exact maximum. The result is empty if the column has no numeric values.
    """
    values_df = df.filter(cells.has_number(df, column)).selectExpr(
        f"{cells.number(df, column)} AS value"
    )
    inner_edges = (
        _sketch_quantiles(values_df, ["value"], [i / bins for i in range(1, bins)])
        .first()
        .quantiles
        or []
    )
    count_exprs = [
        f"count_if(value > {literal(lower)} AND value <= {literal(upper)})"
        for lower, upper in zip([-np.inf, *inner_edges], [*inner_edges, np.inf])
    ]
    edges_expr = array_of([*map(literal, inner_edges), "max(value)"])
    return (
        values_df.selectExpr(
            "count(*) AS n",
            f"{edges_expr} AS edges",
            f"{array_of(count_exprs)} AS counts",
        )
        .filter("n > 0")
        .selectExpr("n", "counts", "posexplode(edges) AS (position, upper_edge)")
        .selectExpr(
            "position + 1 AS bin_no", "n", "upper_edge", "counts[position] AS n_rows"
        )
    )


def estimate_spearman(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Estimate Spearman's r to within 0.01 and return rows (column_name, n, r_estimate).

    Uses two scans and shuffles no input rows. The first builds quantile grids for x and y from each column's complete
    pairs; the second looks up every row's ranks in those grids. A value that spans many grid points gets their
    midrank, as with ties. A constant x or y gets a single rank, so r_estimate is null exactly where r is.
    """
    valid_df = df.filter(cells.has_number(df, target_col))
    x_exprs = [cells.number(df, name) for name in columns]
    y_expr = cells.number(df, target_col)
    ranks = np.linspace(0, 1, _RANK_GRID_POINTS).tolist()
    quantiles_df = _sketch_quantiles(
        valid_df,
        [*x_exprs, *(f"if({x} IS NULL, NULL, {y_expr})" for x in x_exprs)],
        ranks,
    )
    grids = [np.array(row.quantiles or []) for row in sorted(quantiles_df.collect())]
    compute_rank_sums = partial(
        grid_rank_sums, grids=list(zip(grids, grids[len(x_exprs) :]))
    )
    sum_cols = ("n", "x", "y", "xx", "yy", "xy")
    r = correlation_from_moments(
        *map(F.expr, ("n * xy - x * y", "n * xx - x * x", "n * yy - y * y"))
    )
    summary_df = (
        valid_df.selectExpr(f"{y_expr} AS target", f"{array_of(x_exprs)} AS cells")
        .mapInArrow(
            compute_rank_sums,
            "position int, " + ", ".join(f"{name} double" for name in sum_cols),
        )
        .groupBy(F.expr(build_column_name_expr(columns)))
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select("column_name", F.col("n").cast("bigint"), r.alias("r_estimate"))
    )
    return fill_missing_summary_rows(summary_df, columns, ["n"])


def _build_partial_distinct_sketches(
    df: DataFrame, columns: Sequence[str], is_numeric: bool
) -> DataFrame:
    """Compute counts and an HLL sketch per merge group and column. ``columns`` must be all numeric or all text."""
    if is_numeric:
        hash_exprs = {
            name: f"nullif(xxhash64({cells.normalize_missing(df, name)}), xxhash64(NULL))"
            for name in columns
        }
        melted_df = melt(df, hash_exprs)
        present_expr = "value"
        number_expr = "value"
    else:
        melted_df = melt(df, {name: cells.as_string(df, name) for name in columns})
        present_expr = cells.null_if_missing("value")
        number_expr = cells.parse_number("value")
    return (
        melted_df.selectExpr(
            _MERGE_GROUP_EXPR,
            "column_name",
            f"{present_expr} AS present",
            f"{number_expr} AS number",
        )
        .selectExpr("*", "if(present IS NULL, NULL, xxhash64(present)) AS hash")
        .groupBy("merge_group", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("hash").alias("n_present"),
            F.count("number").alias("n_numbers"),
            F.hll_sketch_agg("hash", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return one row (column_name, n_present, distinct_estimate, numeric_like) per column.

    numeric_like is exact: the few columns whose estimate is near ``MAX_CODE_VALUES`` get an exact distinct count in a
    second scan.
    """
    partial_sketches = [
        _build_partial_distinct_sketches(
            df, columns[start : start + _SKETCHED_COLUMNS_PER_SCAN], is_numeric
        )
        for columns, is_numeric in zip(
            cells.split_by_type(df, df.columns), (True, False)
        )
        for start in range(0, len(columns), _SKETCHED_COLUMNS_PER_SCAN)
    ]
    count_cols = ("n_rows", "n_present", "n_numbers")
    merged_df = (
        reduce(DataFrame.unionByName, partial_sketches)
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "column_name",
            *count_cols,
            F.hll_sketch_estimate("sketch").alias("estimate"),
        )
    )
    estimates_df = checkpoint(
        fill_missing_summary_rows(merged_df, df.columns, [*count_cols, "estimate"])
    )
    low_cardinality_rows = estimates_df.filter(
        f"n_numbers > 0 AND estimate <= {2 * MAX_CODE_VALUES}"
    ).collect()
    value_counts_df = text_value_counts(
        df, [row.column_name for row in low_cardinality_rows]
    )
    exact_counts_df = value_counts_df.groupBy("column_name").agg(
        F.count("value").alias("n_distinct")
    )
    distinct_count = F.coalesce("n_distinct", "estimate")
    return estimates_df.join(
        F.broadcast(exact_counts_df), "column_name", "left"
    ).select(
        "column_name",
        "n_present",
        distinct_count.alias("distinct_estimate"),
        looks_numeric(F.col("n_numbers"), F.col("n_rows"), distinct_count).alias(
            "numeric_like"
        ),
    )
