"""Calendar keys and attributes derived from visit dates.

A visit date counts only when its first ten characters read strictly as
``yyyy-MM-dd``: unpadded (``2024-7-4``), junk, empty, NULL and impossible dates
(``2023-02-30``) yield no date.  A time suffix is ignored because only the
first ten characters are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def strict_date(text: Column) -> Column:
    """The date the first ten characters of ``text`` give, or NULL."""
    return F.try_to_date(F.substring(text, 1, 10), ISO_DATE)


def date_key(day: Column) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_from_key(key: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date(F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"), (key % 100).cast("int"))


def day_name(day: Column) -> Column:
    """English weekday name, for example ``Monday``."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    """1 for Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(day).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def season(day: Column) -> Column:
    """Meteorological season: Winter is December to February, then Spring,
    Summer and Fall in three-month steps."""
    m = F.month(day)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )
