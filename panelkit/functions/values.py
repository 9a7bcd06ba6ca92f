"""Scalar expressions: numeric text, NaN-aware tests and null-safe comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional surrounding white space, optional sign, ASCII digits with an optional
# point and fraction, an optional exponent; or NaN / Infinity, case ignored.
NUMERIC_TEXT = (
    r"\A\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*\z"
)

# Three letters of any script, nothing trimmed.
ISO3_PATTERN = r"\A\p{L}{3}\z"
# ASCII digits only.
ASCII_DIGITS = r"\A[0-9]+\z"
# Digits of any script, at least one.
ANY_DIGITS = r"\A\p{Nd}+\z"


def text_to_double(text: Column) -> Column:
    """Read text as a double under NUMERIC_TEXT; anything else gives NULL."""
    core = F.regexp_extract(text, r"\A\s*(.*?)\s*\z", 1)
    return F.when(text.rlike(NUMERIC_TEXT), core.try_cast("double"))


def is_reported(c: Column) -> Column:
    """A value that is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def same_value(a: Column, b: Column) -> Column:
    """Equality where NULL equals NULL and NaN equals NaN (Spark's <=> already does both)."""
    return a.eqNullSafe(b)


def safe_growth(v: Column, p: Column) -> Column:
    """(v - p) / p; NULL when either is NULL or p is 0. NaN propagates."""
    return F.when(p != 0, F.try_divide(v - p, p))


def is_finite(c: Column) -> Column:
    """Neither NULL, NaN nor infinite (Spark orders NaN above infinity)."""
    return F.coalesce(F.abs(c) < float("inf"), F.lit(False))
