"""Decimal division without double rounding.

Spark rounds a quotient to a scale derived from the operand types. Rounding it again can give
the wrong result near a midpoint: 0.00000049999999999997 becomes 0.0000005 and then 0.000001.
These functions choose operand types that avoid the second rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Dividing operands of these types yields a quotient with a scale of exactly six.
_NUMERATOR = "decimal(38,14)"
_DENOMINATOR = "decimal(38,8)"
_QUOTIENT_PLACES = 6
_PRECISION_SETTING = "spark.sql.decimalOperations.allowPrecisionLoss"

_DIGIT_GROUP = 10**14


def rounded_quotient(numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """Divide and round once to `scale` decimal places (6 to 12), with ties away from zero.

    The denominator may have up to 8 decimal places. The numerator may have up to 14, and up to
    24 integer digits, minus one for each requested decimal place beyond six.
    """
    if SparkSession.active().conf.get(_PRECISION_SETTING).lower() != "true":
        raise RuntimeError(
            f"exact division needs {_PRECISION_SETTING} at its default, true"
        )
    extra_scale = scale - _QUOTIENT_PLACES
    if extra_scale == 0:
        return numerator.cast(_NUMERATOR) / denominator.cast(_DENOMINATOR)
    shifted = rounded_quotient(
        numerator.cast(_NUMERATOR) * F.lit(Decimal(10**extra_scale)), denominator
    )
    return shifted.cast("decimal(30,6)") * F.lit(Decimal(1).scaleb(-extra_scale))


def quotient_digits(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that order quotients of two non-negative decimal(20,8) values exactly.

    Long division yields the integer part, then 42 decimal places in three groups. Two distinct
    quotients of 20-digit numbers differ within their first 40 decimal places.
    """
    dividend = to_scaled_integer(numerator, 8, "decimal(20,0)")
    divisor = to_scaled_integer(denominator, 8, "decimal(20,0)")
    remainder = dividend % divisor
    digits = [(dividend - remainder) / divisor]
    for _ in range(3):
        digits.append(F.call_function("div", remainder * _DIGIT_GROUP, divisor))
        remainder = remainder * _DIGIT_GROUP % divisor
    return digits


def to_scaled_integer(
    value: Column, scale: int, integer_type: str = "bigint"
) -> Column:
    """Convert a decimal with the given `scale` to an integer count of its smallest unit."""
    return (value * 10**scale).cast(integer_type)
