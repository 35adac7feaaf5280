"""Number parsing and rounding as JVM-side column expressions.

``parse_decimal`` accepts what a person would write as a plain number in any
script: surrounding white space, an optional sign, digits with at most one
decimal point and an optional exponent. Decimal digits of every script
(Arabic-Indic, Devanagari, full-width, mathematical, ...) count as their
ASCII values. The digit table is derived from the Unicode database at import
time rather than written out.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number once digits are ASCII: sign, digits with at most one point,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Surrounding white space, Unicode-aware.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


@lru_cache(maxsize=1)
def unicode_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit (category Nd) and its ASCII value, as two
    equally long strings for ``translate``."""
    chars = [
        chr(cp)
        for cp in range(0x80, sys.maxunicode + 1)
        if unicodedata.decimal(chr(cp), None) is not None
    ]
    return "".join(chars), "".join(str(unicodedata.decimal(c)) for c in chars)


def ascii_digits(text: Column) -> Column:
    """``text`` with every decimal digit of any script replaced by its ASCII digit."""
    src, dst = unicode_digits()
    return F.translate(text, src, dst)


def normalized_number(text: Column) -> Column:
    """Trimmed text with ASCII digits, or NULL when it is not a plain number."""
    cleaned = ascii_digits(F.regexp_replace(text, EDGE_SPACE_PATTERN, ""))
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned)


def parse_decimal(text: Column, type_name: str = "decimal(18,2)") -> Column:
    """The number in ``text`` rounded half away from zero to the scale of
    ``type_name``; NULL when the text is not a plain number or overflows."""
    return normalized_number(text).try_cast(type_name)


def divide_half_up(numerator: Column, denominator: Column, scale: int = 2, type_name: str = "decimal(18,2)") -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    places; NULL when either is NULL, the denominator is 0 or the result
    overflows ``type_name``.

    Decimal division keeps the operands' types: ``decimal(18,2) / int`` is
    computed to 13 places, and a quotient of integers with a denominator
    below 2**31 is never within 1e-13 of a rounding tie it does not equal,
    so rounding that quotient to 2 places is exact (1250.025 rounds up).
    """
    rounded = F.round(F.try_divide(numerator, denominator), scale)
    return rounded.try_cast(type_name)
