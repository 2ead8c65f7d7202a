"""Exact quantiles of many columns, without sorting or shuffling their values.

The first scan builds a bounded-size histogram for each column, tracking every bucket's minimum and maximum. A quantile
is resolved once its bucket contains a single distinct value, which is immediate for small integers such as years,
counts and most areas. Otherwise, each further scan reads only the unresolved columns and splits the bucket containing
the quantile into 4,096 sub-buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.functions.sql import array_of, literal
from homeworth.operators.reshape import posexplode_columns, create_local_dataframe

# Returns rows (position, value, n) for the requested names, where position is the name's index in the request.
LongForm = Callable[[Sequence[str]], DataFrame]

_SIGNIFICANT_BITS = 11
_BUCKETS_PER_REFINEMENT = 4096
_HISTOGRAMS_PER_SCAN = 256


class Histogram(NamedTuple):
    """The minimum, maximum and count of each bucket, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray


class Quantiles(NamedTuple):
    n_present: int
    values: tuple[float, ...]


class _QuantileSearch(NamedTuple):
    """Search state: the target has zero-based rank ``place`` among the values in [``low``, ``high``]."""

    low: float
    high: float
    place: int


def _histograms(values: DataFrame, key: str, bucket_expr: str) -> dict[int, Histogram]:
    summary = values.groupBy(key, F.expr(bucket_expr)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("count"),
    )
    table = (
        summary.select(key, "low", "high", "count")
        .toArrow()
        .sort_by([(key, "ascending"), ("low", "ascending")])
    )
    keys, offsets = np.unique(table[key].to_numpy(), return_index=True)
    column_splits = (
        np.split(column.to_numpy(), offsets[1:]) for column in table.columns[1:]
    )
    return dict(zip(keys.tolist(), map(Histogram, *column_splits)))


def coarse_histograms(values: DataFrame) -> dict[int, Histogram]:
    """Build a histogram per position from (position, value, n) rows, bucketed by rounding to 11 significant bits.

    Magnitudes above 2^60 or below 2^-33 collapse into shared buckets, so there are always under 200,000 buckets. The
    rounding (Veltkamp splitting) takes three arithmetic operations and preserves order.
    """
    clamped_expr = "least(greatest(value, -1e18), 1e18) + 1048576D - 1048576D"
    scaled_expr = f"limited * {literal(2.0 ** (53 - _SIGNIFICANT_BITS) + 1)}"
    non_null_df = values.filter("value IS NOT NULL").selectExpr(
        "*", f"{clamped_expr} AS limited"
    )
    return _histograms(
        non_null_df, "position", f"{scaled_expr} - ({scaled_expr} - limited)"
    )


def _narrow_search(histogram: Histogram, rank: int) -> _QuantileSearch:
    cumulative_counts = histogram.counts.cumsum()
    bucket = np.searchsorted(cumulative_counts, rank, side="right")
    start = cumulative_counts[bucket] - histogram.counts[bucket]
    return _QuantileSearch(
        float(histogram.lows[bucket]), float(histogram.highs[bucket]), int(rank - start)
    )


def _refine_searches(
    long_form: LongForm, searches: Mapping[tuple[str, int], _QuantileSearch]
) -> dict[tuple[str, int], _QuantileSearch]:
    """Narrow the interval of every unresolved search in a single scan."""
    intervals = sorted(
        {(name, search.low, search.high) for (name, _), search in searches.items()}
    )
    structs_by_name: dict[str, list[str]] = {}
    for index, (name, low, high) in enumerate(intervals):
        structs_by_name.setdefault(name, []).append(
            f"struct({index}, {literal(low)}, {literal(high)})"
        )
    in_range_df = (
        long_form(list(structs_by_name))
        .selectExpr(
            "value",
            "n",
            f"inline({array_of(map(array_of, structs_by_name.values()))}[position]) AS (span, low, high)",
        )
        .filter("value >= low AND value <= high")
    )
    histograms = _histograms(
        in_range_df,
        "span",
        f"floor((value - low) / (high - low) * {_BUCKETS_PER_REFINEMENT})",
    )
    return {
        (name, rank): _narrow_search(
            histograms[intervals.index((name, search.low, search.high))], search.place
        )
        for (name, rank), search in searches.items()
    }


def exact_quantiles(
    long_form: LongForm,
    names: Sequence[str],
    denominator: int,
    numerators: Sequence[int],
) -> dict[str, Quantiles]:
    """Return the linearly interpolated quantiles at ``numerator / denominator`` for each name with a non-null value."""
    histograms = {
        names[position]: histogram
        for position, histogram in coarse_histograms(long_form(names)).items()
    }
    sizes = {
        name: int(histogram.counts.sum()) for name, histogram in histograms.items()
    }
    targets = {
        name: [divmod(numerator * (size - 1), denominator) for numerator in numerators]
        for name, size in sizes.items()
    }
    searches = {
        (name, rank): _narrow_search(histogram, rank)
        for name, histogram in histograms.items()
        for lower_rank, remainder in targets[name]
        for rank in (lower_rank, lower_rank + bool(remainder))
    }
    while unresolved := {
        key: search for key, search in searches.items() if search.low < search.high
    }:
        searches |= _refine_searches(long_form, unresolved)

    def interpolate(name: str, rank: int, remainder: int) -> float:
        lower = searches[name, rank].low
        upper = searches[name, rank + bool(remainder)].low
        fraction = remainder / denominator
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        name: Quantiles(
            sizes[name], tuple(interpolate(name, *target) for target in targets[name])
        )
        for name in sizes
    }


def numeric_long_form(df: DataFrame) -> LongForm:
    """Return a function that unpivots the requested columns of ``df`` to long form, with values cast to numeric."""
    return lambda names: posexplode_columns(
        df, [cells.number(df, name) for name in names]
    ).selectExpr("*", "1L AS n")


def column_quantiles(
    df: DataFrame, columns: Sequence[str], denominator: int, numerators: Sequence[int]
) -> dict[str, Quantiles]:
    return exact_quantiles(numeric_long_form(df), columns, denominator, numerators)


def exact_medians(
    long_form: LongForm, names: Sequence[str]
) -> dict[str, tuple[int, float | None]]:
    """Return the non-null count and median for each name. The median is None if there are no values."""
    quantiles: dict[str, Quantiles] = {}
    for start in range(0, len(names), _HISTOGRAMS_PER_SCAN):
        quantiles |= exact_quantiles(
            long_form, names[start : start + _HISTOGRAMS_PER_SCAN], 2, [1]
        )
    return {
        name: (
            (quantiles[name].n_present, *quantiles[name].values)
            if name in quantiles
            else (0, None)
        )
        for name in names
    }


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column without numeric values."""
    return {
        name: median
        for name, (_, median) in exact_medians(numeric_long_form(df), columns).items()
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row (column_name, n_present, n_missing, median_value) for each of ``columns``."""
    n_rows = df.count()
    rows = [
        (name, n, n_rows - n, median)
        for name, (n, median) in exact_medians(numeric_long_form(df), columns).items()
    ]
    schema = (
        "column_name string, n_present bigint, n_missing bigint, median_value double"
    )
    return create_local_dataframe(df.sparkSession, schema, rows)
