"""Text column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c, sep: str) -> Column:
    """Split at every occurrence of the one-character separator ``sep``.

    Leading and inner empty fields are kept and trailing empty fields are
    dropped, so ``'a,b,,'`` gives ``['a', 'b']``, ``' a'`` split at a space gives
    ``['', 'a']``, a line made only of separators gives ``[]`` and the empty
    string gives ``['']``.  A NULL input gives NULL.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def strip_controls(c) -> Column:
    """Remove every character up to U+0020 (spaces, tabs, CR, LF and other controls) from both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def decode_utf8(c) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed byte subsequence by one U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def status_value(token) -> Column:
    """A token read as a 32-bit signed integer: optional sign, ASCII digits only, else NULL.

    ``try_cast`` alone would accept surrounding blanks, so the pattern is checked first.
    """
    token = _col(token)
    return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("int"))


def shortest_decimal(c, max_decimals: int = 17) -> Column:
    """Write a double in plain decimal notation with the fewest decimals that read back as the same value.

    Meant for values between 1e-3 and 1e7, such as confidences and ratios;
    ``1.0`` is written ``'1.0'`` and ``0.6916340334638661`` as itself.
    """
    c = _col(c)
    candidates = [
        F.when(F.format_string(f"%.{d}f", c).cast("double") == c, F.format_string(f"%.{d}f", c))
        for d in range(1, max_decimals + 1)
    ]
    text = F.coalesce(*candidates)
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", ".0")
