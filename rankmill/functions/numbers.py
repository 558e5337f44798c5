"""Numeric parsing, and floating-point comparisons that tolerate rounding differences from summation order."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log10, rint, when

from rankmill.functions import ColumnOrName

# Tolerances for comparing an actual value with the expected one, and the sum of ranks with 1.
ABSOLUTE_TOLERANCE = 1e-10
RELATIVE_TOLERANCE = 1e-4
RANK_SUM_TOLERANCE = 1e-6

# Scores that are equal to this many significant digits are ties.
TIE_DIGITS = 9

# Multiplying a score by this factor gives a strict lower bound on all scores that tie with it.
TIE_LOWER_BOUND_FACTOR = 1 - 10.0 ** (2 - TIE_DIGITS)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit decimal integer, or return null if the text is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A cast alone would accept ``NaN`` and ``1f``."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def tolerance(expected: ColumnOrName) -> Column:
    """Return the maximum allowed deviation from ``expected``."""
    return ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)


def is_close(actual_col: str, expected_col: str) -> Column:
    """Check whether the actual value is within tolerance of the expected value."""
    return F.abs(col(actual_col) - col(expected_col)) <= tolerance(expected_col)


def tie_key(score_col: str) -> Column:
    """Return a sort key shared by positive scores equal to ``TIE_DIGITS`` significant digits, or null for 0.

    Values at that precision are numbered consecutively across exponents, so 9.9999999996 and 10 get the same key.
    """
    value = col(score_col)
    scale = 10 ** (TIE_DIGITS - 1)
    exponent = when(value > 0, greatest(floor(log10(value)), lit(-300)))
    return exponent * (9 * scale) + rint(value / F.pow(10.0, exponent) * scale)


def tie_keys(scores: np.ndarray) -> np.ndarray:
    """Compute ``tie_key`` for a NumPy array inside a task, with negative infinity in place of null."""
    values = np.where(scores > 0, scores, 1.0)
    scale = 10 ** (TIE_DIGITS - 1)
    exponents = np.maximum(np.floor(np.log10(values)), -300)
    return np.where(
        scores > 0,
        exponents * (9 * scale) + np.rint(values / 10.0**exponents * scale),
        -np.inf,
    )


def score_desc_order(score_col: str, tiebreak_col: str) -> list[ColumnOrName]:
    """Return sort keys that order by non-negative score descending, then by ``tiebreak_col`` ascending."""
    return [tie_key(score_col).desc(), tiebreak_col]
