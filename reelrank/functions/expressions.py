"""Scalar expressions: capping, errors, outcome classes, dot products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits kept when comparing or ranking computed doubles, so that float noise
#: in the last bits cannot reorder rows or move them across a threshold.
COMPARE_DIGITS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round9(c: Column | str) -> Column:
    return F.round(_col(c), COMPARE_DIGITS)


def cap(prediction: Column | str, upper: float = 5.0) -> Column:
    """Cap from above only; NULL and NaN pass through unchanged (``least`` would turn them into the cap)."""
    p = _col(prediction)
    return F.when(~F.isnan(p) & (p > F.lit(upper)), F.lit(upper)).otherwise(p)


def abs_error(actual: Column | str, predicted: Column | str) -> Column:
    return F.abs(_col(actual) - _col(predicted))


def error_outcome(
    error: Column | str, actual: Column | str, predicted: Column | str, threshold: float = 1.5
) -> Column:
    """'true_positive' within the threshold (inclusive), else over- or under-prediction."""
    e = round9(error)
    a, p = _col(actual), _col(predicted)
    return (
        F.when(e <= F.lit(threshold), "true_positive")
        .when(p > a, "false_positive")
        .when(p < a, "false_negative")
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """NULL instead of an error when the denominator is zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def dot(left: Column | str, right: Column | str) -> Column:
    """Dot product of two float arrays, each product and the running sum in double.

    Higher-order functions run interpreted, but measured faster here than a
    sum unrolled over the 30 positions, whose expression repeats wherever a
    filter on the score is pushed down.
    """
    products = F.zip_with(
        _col(left), _col(right), lambda x, y: x.cast("double") * y.cast("double")
    )
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
