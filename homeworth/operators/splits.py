"""Reproducible random splits of exact size, stratified by price.

Each row gets a seeded hash of its id (``draw``), and a holdout takes the lowest hashes in each stratum. Only the hash
cutoffs are fitted, from small histograms. Fold assignment is then a plain expression: the table is neither shuffled nor
sorted, and the result doesn't depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from homeworth.functions.sql import literal, lookup, quoted
from homeworth.operators.quantiles import column_quantiles
from homeworth.operators.reshape import drop_incomplete_rows, with_expressions
from homeworth.schema import ID, PRICE, require_columns

SEED = 42
EARLY_STOPPING_FRACTION = Fraction(1, 10)

_HISTOGRAM_BITS = 9


@dataclass(frozen=True)
class Strata:
    """Right-inclusive bins between strictly increasing ``edges``. The first bin also includes the minimum."""

    edges: tuple[float, ...]

    def index(self, column: str) -> str:
        """Return the SQL expression for the zero-based bin index of ``column``."""
        inner_edges = self.edges[1:-1]
        cases = " ".join(
            f"WHEN {quoted(column)} <= {literal(edge)} THEN {i}"
            for i, edge in enumerate(inner_edges)
        )
        return f"CASE {cases} ELSE {len(inner_edges)} END" if inner_edges else "0"


def fit_strata(df: DataFrame, column: str, bins: int = 10) -> Strata:
    """Bin a column by its exact quantiles, dropping duplicate edges."""
    quantiles = column_quantiles(df, [column], bins, range(bins + 1))
    return Strata(tuple(sorted(set(quantiles[column].values))) if quantiles else ())


def with_strata(df: DataFrame, column: str = PRICE, bins: int = 10) -> DataFrame:
    """Keep the rows with a numeric ``column`` value and add stratum, lower_edge, upper_edge and stratum_size.

    All four are null if fewer than two bins are non-empty, since there is then nothing to stratify by.
    """
    valid_df = drop_incomplete_rows(df, [column])
    strata = fit_strata(valid_df, column, bins)
    valid_df = with_expressions(valid_df, {"stratum": strata.index(column)})
    sizes = dict(valid_df.groupBy("stratum").count().collect())
    nonempty_strata = list(sizes) if len(sizes) > 1 else []
    return with_expressions(
        valid_df,
        {
            "stratum": f"int({lookup('stratum', {s: s for s in nonempty_strata}, None)})",
            "lower_edge": f"double({lookup('stratum', {s: strata.edges[s] for s in nonempty_strata}, None)})",
            "upper_edge": f"double({lookup('stratum', {s: strata.edges[s + 1] for s in nonempty_strata}, None)})",
            "stratum_size": f"bigint({lookup('stratum', {s: sizes[s] for s in nonempty_strata}, None)})",
        },
    )


def to_conditional_fractions(
    overall_fractions: Mapping[str, float],
) -> dict[str, Fraction]:
    """Convert fractions of the whole table to fractions of the rows remaining after earlier holdouts."""
    remaining, conditional_fractions = Fraction(1), {}
    for fold, fraction in overall_fractions.items():
        exact_fraction = Fraction(str(fraction))
        if not 0 <= exact_fraction < remaining:
            raise ValueError(
                f"holdout shares must not be negative and must add up to less than 1: {overall_fractions}"
            )
        conditional_fractions[fold] = exact_fraction / remaining
        remaining -= exact_fraction
    return conditional_fractions


def assign_folds(
    df: DataFrame,
    holdouts: Mapping[str, Fraction],
    default_fold: str,
    id_col: str = ID,
    price_col: str = PRICE,
    seed: int = SEED,
) -> DataFrame:
    """Keep the rows with a valid price and add ``stratum`` (price decile) and ``fold``.

    Each holdout in order takes its fraction, rounded up, of the remaining rows, stratified by the deciles of those
    rows. Unassigned rows go to ``default_fold``. Sizes are exact if ids are unique; rows with the same id and price
    get the same fold.
    """
    require_columns(df, [id_col, price_col], "splitting")
    priced_df = drop_incomplete_rows(df, [price_col])
    remaining_df = priced_df.select(quoted(id_col), quoted(price_col))
    overall_strata = fit_strata(remaining_df, price_col)
    case_exprs: list[str] = []
    for fold, fraction in holdouts.items():
        if fraction == 0:
            continue
        stratum_expr = (
            fit_strata(remaining_df, price_col) if case_exprs else overall_strata
        ).index(price_col)
        hash_expr = f"xxhash64({seed}L, {literal(fold)}, {quoted(id_col)})"
        cutoffs = _find_cutoffs(
            remaining_df.selectExpr(
                f"{stratum_expr} AS stratum", f"{hash_expr} AS draw"
            ),
            fraction,
        )
        in_holdout = (
            f"coalesce({hash_expr} <= {lookup(stratum_expr, cutoffs, None)}, false)"
        )
        case_exprs.append(f"CASE WHEN {in_holdout} THEN {literal(fold)} END")
        remaining_df = remaining_df.filter(f"NOT {in_holdout}")
    fold_expr = f"coalesce({', '.join([*case_exprs, literal(default_fold)])})"
    return with_expressions(
        priced_df, {"stratum": overall_strata.index(price_col), "fold": fold_expr}
    )


def _allocate_stratum_quotas(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ``ceil(fraction * total_rows)`` rows in proportion to stratum size, by the largest remainder method."""
    total_rows = sum(sizes.values())
    holdout_size = math.ceil(fraction * total_rows)
    quotas = {
        stratum: holdout_size * size // total_rows for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(holdout_size * sizes[stratum] % total_rows), stratum),
    )
    for stratum in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return {stratum: quota for stratum, quota in quotas.items() if quota}


def _compute_histograms(
    hashes_df: DataFrame, shift_bits: int
) -> dict[int, list[tuple[int, int]]]:
    """Return the (hash prefix, row count) pairs of each stratum, in ascending order."""
    prefixes_df = hashes_df.selectExpr(
        "stratum", f"shiftright(draw, {shift_bits}) AS prefix"
    )
    histograms = defaultdict(list)
    for stratum, prefix, count in sorted(
        prefixes_df.groupBy("stratum", "prefix").count().collect()
    ):
        histograms[stratum].append((prefix, count))
    return histograms


def _find_cutoffs(hashes_df: DataFrame, fraction: Fraction) -> dict[int, int]:
    """Find the highest hash to include in the holdout for each stratum.

    Each pass counts rows by the next bits of the hash and narrows to the bucket where the quota is reached, so it
    collects at most 512 counts per stratum. A million rows take two passes, and a trillion take five.
    """
    shift_bits = 64 - _HISTOGRAM_BITS
    histograms = _compute_histograms(hashes_df, shift_bits)
    quotas = _allocate_stratum_quotas(
        {
            stratum: sum(count for _, count in buckets)
            for stratum, buckets in histograms.items()
        },
        fraction,
    )
    while True:
        cutoffs, max_bucket_size = {}, 0
        for stratum in quotas:
            for prefix, count in histograms[stratum]:
                if count >= quotas[stratum]:
                    cutoffs[stratum], max_bucket_size = prefix, max(
                        max_bucket_size, count
                    )
                    break
                quotas[stratum] -= count
        if shift_bits == 0 or not quotas:
            return cutoffs
        in_bucket = (
            f"shiftright(draw, {shift_bits}) = {lookup('stratum', cutoffs, None)}"
        )
        shift_bits = (
            max(shift_bits - _HISTOGRAM_BITS, 0)
            if max_bucket_size > 2**_HISTOGRAM_BITS
            else 0
        )
        histograms = _compute_histograms(hashes_df.filter(in_bucket), shift_bits)
