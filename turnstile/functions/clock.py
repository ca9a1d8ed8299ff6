"""Clock times read by position, the way the gate system's reports do.

Hours are the integer at the start of characters 1-2 and minutes the integer
at the start of characters 4-5 (leading spaces and a sign allowed, 0 when no
digits are there).  ``09:30:59`` is 570 minutes, ``9:30`` is 540, an empty
string is 0 and NULL stays NULL.  Nothing wraps at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_INT = r"^\s*([+-]?[0-9]+)"


def _leading_int(text: Column) -> Column:
    digits = F.regexp_extract(text, _LEADING_INT, 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight read positionally from ``text``; NULL for NULL."""
    return _leading_int(F.substring(text, 1, 2)) * 60 + _leading_int(F.substring(text, 4, 2))


def stay_minutes(entry: Column, exit_: Column) -> Column:
    """Exit minus entry in minutes; NULL when either time is NULL."""
    return (clock_minutes(exit_) - clock_minutes(entry)).cast("int")


def clock_hour(text: Column) -> Column:
    """Hour of day when ``text`` starts with two ASCII digits 00-23 and ``:``."""
    hour = F.substring(text, 1, 2).try_cast("int")
    return F.when(text.rlike(r"\A([01][0-9]|2[0-3]):"), hour)


def minute_of_day(text: Column) -> Column:
    """Minutes after midnight when ``text`` starts with a time of day, ``H:MM`` or ``HH:MM``; else NULL.

    What follows the minutes is ignored, so ``18:35 PM`` is 18:35.
    """
    time = r"\A([01]?[0-9]|2[0-3]):([0-5][0-9])"
    part = lambda group: F.regexp_extract(text, time, group).try_cast("int")
    return part(1) * 60 + part(2)
