"""Column expressions for prices and predictions: blending, relative differences and sample weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps logarithms and ratios defined for zero and negative prices.
PRICE_FLOOR = 1e-9

# Denominators for the relative difference between two predictions: their mean, the baseline or the larger one.
DIFFERENCE_MODES = ("mean", "a", "max")


def clip_lower(value: Column, floor: float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < floor, floor).otherwise(value)


def floored_log(price: Column) -> Column:
    return F.log(clip_lower(price, PRICE_FLOOR))


def log_price(price: Column) -> Column:
    """Return ln(1 + price), or null where it is undefined."""
    return F.when(price > -1, F.log1p(price))


def linear_blend(pred_a: Column, pred_b: Column, weight_b: float) -> Column:
    return (1.0 - weight_b) * pred_a + weight_b * pred_b


def relative_difference(pred_a: Column, pred_b: Column, mode: str = "mean") -> Column:
    """Return the absolute difference between two predictions, divided by the magnitude selected by ``mode``."""
    abs_diff = F.abs(pred_b - pred_a)
    abs_a = F.abs(pred_a)
    abs_b = F.abs(pred_b)
    match mode:
        case "mean":
            return 2 * abs_diff / (abs_a + abs_b + PRICE_FLOOR)
        case "a":
            return abs_diff / (abs_a + PRICE_FLOOR)
        case "max":
            return abs_diff / (F.greatest(abs_a, abs_b) + PRICE_FLOOR)
    raise ValueError(f"mode must be one of {DIFFERENCE_MODES}, not {mode!r}")


def price_weight(price: Column, median_price: float, power: float) -> Column:
    """Return a sample weight that is 1 at the median price and increases with price."""
    return F.pow(clip_lower(price / max(median_price, PRICE_FLOOR), PRICE_FLOOR), power)


def residual_weight(
    residual: Column, scale: float, loss_power: float, bounds: tuple[float, float]
) -> Column:
    """Return the sample weight that makes squared error act like ``|error| ** loss_power``, clipped to ``bounds``."""
    min_weight, max_weight = bounds
    weight = F.pow(F.abs(residual) / scale, max(loss_power - 2.0, 0.0))
    return F.when(weight > max_weight, max_weight).otherwise(
        clip_lower(weight, min_weight)
    )
