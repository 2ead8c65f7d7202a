"""Column expressions over aggregated rows: correlation coefficients, p-values and chart captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are rounding noise in a correlation, a loading or a z-score.
NEGLIGIBLE = 1e-9

_SMALLEST_P_VALUE = 1e-300
_PERFECT_CORRELATION = 1 - 1e-15


def zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < NEGLIGIBLE, 0.0).otherwise(value)


def correlation_from_moments(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute the correlation from centered sums of products, clipped to [-1, 1]; null if either variance is zero."""
    r = F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))
    return F.when(F.abs(r) >= _PERFECT_CORRELATION, F.signum(r)).otherwise(r)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided t-test p-value of a correlation over ``n`` pairs; null for fewer than three pairs.

    With n - 2 degrees of freedom, this is the regularized incomplete beta function at 1 - r^2. It is evaluated with
    Apache Commons Math, which ships with every Spark distribution.
    """
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2,
        F.lit(0.5),
    ).cast("double")
    p = F.when(F.abs(r) == 1, 0.0).when(beta < _SMALLEST_P_VALUE, 0.0).otherwise(beta)
    return F.when(r.isNotNull() & (n > 2), p)


def correlation_caption(
    target: str, method: str, column_name: Column, r: Column, p: Column, n: Column
) -> Column:
    """Build a chart title such as 'saleprice vs lotarea — Spearman r=0.456 (p=1.2e-05), n=1460'."""
    formatted_p = F.regexp_replace(
        F.format_string("%.2g", p), r"^(\d+)(?:\.0*|(\.\d*[1-9])0*)(?=e|$)", "$1$2"
    )
    return F.concat(
        F.format_string(
            "%s vs %s — %s r=%.3f", F.lit(target), column_name, F.lit(method.title()), r
        ),
        F.when(p.isNotNull(), F.format_string(" (p=%s)", formatted_p)).otherwise(""),
        F.format_string(", n=%d", n),
    )
