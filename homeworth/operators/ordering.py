"""Exact ranks without sorting a whole column in a single partition.

Ranking starts from value counts, so ties are already aggregated. The distinct values are range-partitioned. A value's
global rank follows from the running sum within its partition plus the total of all preceding partitions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from homeworth.functions import cells
from homeworth.functions.sql import quoted
from homeworth.kernels.ranges import add_running_sums, edge_sums
from homeworth.operators.joins import join_lookup
from homeworth.operators.reshape import numeric_value_counts
from homeworth.sources.storage import checkpoint


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str] = ("n",),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total`` for each weight.

    Requires at least one grouping column and no null group keys. Weights must be non-null bigint or double; the order
    of ties in ``order_by`` is undefined. The data is shuffled once, and two rows of sums per partition are collected.
    Range boundaries are resampled on every execution, so the checkpoint is needed to keep rows and offsets consistent.
    """
    group_cols = [quoted(name) for name in group_by]
    sort_cols = [quoted(name) for name in (*group_by, *order_by)]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned_df = checkpoint(sorted_df.withColumn("_range", F.spark_partition_id()))
    weights_df = partitioned_df.select("_range", *group_cols, *weights)
    boundary_sums = weights_df.mapInArrow(
        partial(edge_sums, group_by=group_by, weights=weights), weights_df.schema
    ).collect()
    totals = defaultdict(Counter)
    edges = defaultdict(list)
    for row in sorted(boundary_sums, key=lambda row: row["_range"]):
        total = totals[tuple(row[name] for name in group_by)]
        edges[row["_range"]].append((total.copy(), total))
        total.update({name: row[name] for name in weights})

    new_fields = [
        StructField(f"{w}_{suffix}", df.schema[w].dataType)
        for w in weights
        for suffix in ("before", "total")
    ]
    add_sums = partial(
        add_running_sums, group_by=group_by, weights=weights, edges=edges
    )
    return partitioned_df.mapInArrow(
        add_sums, StructType([*partitioned_df.schema, *new_fields])
    ).drop("_range")


def with_average_ranks(df: DataFrame, rank_names: dict[str, str]) -> DataFrame:
    """Add an ascending rank column per entry in ``rank_names``. Ties get their average rank; missing values get null."""
    counts = numeric_value_counts(df, list(rank_names)).filter("value IS NOT NULL")
    ranks = checkpoint(
        running_totals(counts, ["column_name"], ["value"]).selectExpr(
            "column_name", "value AS _value", "n_before + (n + 1) / 2 AS rank"
        )
    )
    for name, rank_name in rank_names.items():
        lookup = ranks.filter(F.col("column_name") == name).select(
            "_value", F.col("rank").alias(rank_name)
        )
        df = join_lookup(
            df.withColumn("_value", F.expr(cells.number(df, name))), lookup, ["_value"]
        ).drop("_value")
    return df
