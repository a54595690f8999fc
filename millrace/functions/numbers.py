"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def strictly_between(value: Column, lower: float, upper: float) -> Column:
    """Check ``lower < value < upper``. False for NaN, which Spark orders above every number."""
    return (value > lower) & (value < upper)


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither NaN nor infinite."""
    return strictly_between(value, -math.inf, math.inf)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def whole_number_text(value: Column) -> Column:
    """Format ``value`` as a plain integer string, rounding half to even."""
    without_negative_zero = F.rint(value) + 0.0
    return F.format_string("%.0f", without_negative_zero)
