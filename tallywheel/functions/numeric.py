"""Numeric expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_CLIP = 1e-15
MIN_INTEGRAL_DOUBLE = 2.0**52

# A feature whose values differ by less than this is treated as constant. For example, the sine encodings of 01:00 and
# 11:00 differ only by floating-point error, which scaling would amplify.
CONSTANT_TOLERANCE = 1e-12


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column) -> Column:
    """Return whether a value is finite, or null if it is null. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def floor_double(value: Column) -> Column:
    """Return the floor as a double so that values outside the 64-bit integer range remain distinct."""
    return F.when(
        F.abs(value) < MIN_INTEGRAL_DOUBLE, F.floor(value).cast("double")
    ).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sigmoid(margin: Column) -> Column:
    """Compute a numerically stable sigmoid. The exponent is never positive, which prevents overflow."""
    exp_term = F.exp(-F.abs(margin))
    return F.when(margin >= 0, 1.0).otherwise(exp_term) / (1.0 + exp_term)


def cross_entropy(label: Column, probability: Column) -> Column:
    """Compute per-row log loss, clipping the probability so that confidently wrong predictions have a finite loss."""
    clipped = F.greatest(
        F.least(probability, F.lit(1.0 - PROBABILITY_CLIP)), F.lit(PROBABILITY_CLIP)
    )
    return -F.log(F.when(label == 1, clipped).otherwise(1.0 - clipped))


def whole_count(estimate: Column) -> Column:
    """Round an estimate half to even and clamp it at zero. Return null if it is not finite or overflows a long."""
    return F.when(
        is_finite(estimate), F.greatest(F.rint(estimate), F.lit(0.0)).try_cast("long")
    )
