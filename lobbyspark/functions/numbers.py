"""Lenient number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lobbyspark.functions.text import trim_ws

# A decimal number in plain or exponent form, e.g. "47000.0", "-12.5", "4.7e+04".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Money is parsed and summed as an exact decimal; reports cast to double at the end.
MONEY = DecimalType(38, 6)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c, dtype: DecimalType = MONEY) -> Column:
    """Trimmed text read as a decimal number, else null (junk such as "$12,000" or "abc")."""
    t = trim_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_year(c) -> Column:
    """Trimmed text read as a number and truncated to an integer year, else null ("2021.0" gives 2021)."""
    t = trim_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double").try_cast("int"))


def to_money(c) -> Column:
    """Text or number as exact money: plain or exponent numbers, else null."""
    return parse_decimal(c)


def round_half_even(c, places: int) -> Column:
    """Scale by 10**places, round to the nearest integer with ties to even, scale back.

    This is the rounding of the published reports: 14.085 gives 14.08 and
    13.035 gives 13.04.  Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
