"""Normalisation of free-text columns: names, codes and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spelled-out home states mapped to their postal codes; other values pass through.
STATE_CODES = {
    "CALIFORNIA": "CA",
    "NEW YORK": "NY",
    "FLORIDA": "FL",
    "TEXAS": "TX",
}


def trim_upper(text: Column) -> Column:
    """Uppercase and strip leading and trailing spaces; NULL stays NULL."""
    return F.trim(F.upper(text))


def attraction_name_clean(name: Column) -> Column:
    """Uppercase (full Unicode), ``-`` to a space, drop ``! ? . ,``, trim.

    Inner spaces are kept as they are, so ``A - B`` does not match ``A B``.
    """
    return F.trim(F.translate(F.upper(name), "-!?.,", " "))


def home_state_clean(state: Column) -> Column:
    cleaned = trim_upper(state)
    out = None
    for name, code in STATE_CODES.items():
        out = (F.when if out is None else out.when)(cleaned == name, F.lit(code))
    return out.otherwise(cleaned)


def yes_flag(flag: Column, accepted: tuple[str, ...] = ("YES", "Y")) -> Column:
    """``Y`` when the trimmed uppercased flag is one of ``accepted``, else ``N``."""
    return F.when(trim_upper(F.coalesce(flag, F.lit(""))).isin(*accepted), F.lit("Y")).otherwise(F.lit("N"))


def is_blank(text: Column) -> Column:
    """NULL, empty, or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def promotion_code_clean(code: Column) -> Column:
    """Uppercase and drop ``- _ .`` and spaces; nothing left (or NULL) is ``NONE``."""
    squeezed = F.translate(F.upper(F.coalesce(code, F.lit(""))), "-_. ", "")
    return F.when(squeezed == "", F.lit("NONE")).otherwise(squeezed)


def full_name(first: Column, last: Column) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
