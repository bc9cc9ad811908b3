"""Signed 32-bit arithmetic on top of exact 64-bit sums.

Sums are taken exactly as BIGINT and narrowed once at the end, which gives the
same value as wrapping 32-bit addition at every step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2**31
_TWO_32 = 2**32


def wrap_int32(exact: Column) -> Column:
    """The exact integer modulo 2^32, placed in -2147483648..2147483647, as INT."""
    return (F.pmod(exact.cast("bigint") + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def combine_level(total: Column, amount: Column) -> Column:
    """Stock level from a running total and a counted amount.

    Wrapped sum when both are present, else the one present, else null.
    """
    both = wrap_int32(total.cast("bigint") + amount.cast("bigint"))
    return F.coalesce(both, total.cast("int"), amount.cast("int"))
