"""Money held as dirty text, and exact money arithmetic.

Point-of-sale exports write cents as text with currency marks, separators and
junk.  A value parses when, after treating NULL as empty, uppercasing, removing
``USD`` and then every ``$``, comma and space, what remains is one or more
ASCII digits that fit a signed 64-bit integer; those digits are the cents.
Anything else (signs, decimal points, trailing newlines, ``n/a``, ``U SD5``,
overflowing digit strings) is Unknown and carries NULL cents.

Sums of cents are accumulated as ``decimal(38,0)`` so totals cannot overflow
64 bits, and converted to dollars once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSED = "Parsed"
UNKNOWN = "Unknown"

_DIGITS_ONLY = r"\A[0-9]+\z"


def money_text(raw: Column) -> Column:
    """The raw text with case folded and currency marks, commas and spaces removed."""
    upper = F.upper(F.coalesce(raw, F.lit("")))
    return F.translate(F.replace(upper, F.lit("USD"), F.lit("")), "$, ", "")


def parse_cents(raw: Column) -> Column:
    """Cents as a long, or NULL when the text is not a clean digit string."""
    text = money_text(raw)
    return F.when(text.rlike(_DIGITS_ONLY), text.try_cast("bigint"))


def parse_status(cents: Column) -> Column:
    """``Parsed`` when cents were recovered, else ``Unknown``."""
    return F.when(cents.isNotNull(), F.lit(PARSED)).otherwise(F.lit(UNKNOWN))


def to_dollars(cents: Column) -> Column:
    """Cents (integer or decimal) as a double number of dollars."""
    return cents.cast("double") / F.lit(100.0)


def cents_sum(cents: Column) -> Column:
    """Exact sum of cents; NULL when no value is present."""
    return F.sum(cents.cast("decimal(38,0)"))


def dollars_sum(cents: Column) -> Column:
    """Exact sum of cents, returned as dollars."""
    return to_dollars(cents_sum(cents))
