"""Exact comparison of fractions of whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS, BITS = 4, 20


def fraction_order(numerator: Column, denominator: Column) -> Column:
    """An array of numbers that sorts exactly as ``numerator / denominator`` does.

    It holds the whole part and four digits of 20 bits.  Two different fractions whose
    denominators are below 2^40 differ within these 80 bits, where doubles may be equal.
    """
    rest, digits = numerator.cast("bigint"), []
    denominator = denominator.cast("bigint")
    for place in range(DIGITS + 1):
        value = rest if place == 0 else F.shiftleft(rest, BITS)
        digits.append(F.call_function("div", value, denominator))
        rest = value % denominator
    return F.array(*digits)
