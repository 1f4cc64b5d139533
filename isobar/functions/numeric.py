"""Banding, exact rounding of means and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.cleaning import as_col


def bucketize(value: Column | str, bands: list[tuple[float, str]]) -> Column:
    """Label of the left-closed band holding value; null for null or below the first band."""
    v = as_col(value)
    expr = None
    # Walk bands from the top so each test is a single lower-bound compare.
    for low, label in reversed(bands):
        cond = v >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(label: Column | str, bands: list[tuple[float, str]]) -> Column:
    """1-based position of a band label in ascending band order; null if none."""
    lab = as_col(label)
    expr = None
    for i, (_, name) in enumerate(bands, start=1):
        cond = lab == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def to_units(value: Column | str, decimals: int) -> Column:
    """A decimal measure as an exact count of 10**-decimals units (bigint)."""
    return F.round(as_col(value) * F.lit(10**decimals)).cast("bigint")


def rounded_mean(sum_units: str, count: str, unit_decimals: int, places: int = 2) -> Column:
    """Exact mean of integer units, rounded to ``places`` with halves away from zero.

    ``sum_units`` and ``count`` name columns holding the exact sum (in units of
    10**-unit_decimals) and the number of values. The rounding is done in
    integer arithmetic, so it is reproducible and never suffers from binary
    fractions; the result is the double nearest the rounded decimal.
    """
    if unit_decimals > places:
        raise ValueError("unit_decimals must not exceed places")
    scale = 10 ** (places - unit_decimals)
    steps = F.expr(
        f"(2 * abs(`{sum_units}`) * {scale} + `{count}`) div (2 * `{count}`)"
    )
    signed = F.when(F.col(sum_units) < 0, -steps).otherwise(steps)
    return F.when(F.col(count) > 0, signed.cast("double") / F.lit(float(10**places)))


def plain_decimal_text(value: Column | str) -> Column:
    """A double as plain decimal text (no exponent) that reads back to the same double."""
    v = as_col(value)
    shortest = v.cast("string")
    # Shortest text uses an exponent outside [1e-3, 1e7); widen those to plain digits.
    widened = F.regexp_replace(
        shortest.try_cast("decimal(38,30)").cast("string"), r"(\.[0-9]*?)0+$|\.0+$", "$1"
    )
    big = F.regexp_replace(shortest.try_cast("decimal(38,4)").cast("string"), r"\.?0+$", "")
    has_exp = shortest.contains("E")
    return (
        F.when(~has_exp, shortest)
        .when(F.abs(v) < F.lit(1.0), widened)
        .otherwise(big)
    )
