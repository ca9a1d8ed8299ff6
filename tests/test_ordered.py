"""The previous row's value within a group, for groups kept whole and for groups split over tasks."""

from __future__ import annotations

import random

import pytest
from helpers import normalise, spark_rows

from turnstile.operators import ordered

SCHEMA = "guest long, day string, id long, spend long"


def _visits():
    """Guests of 1 to 40 visits, with missing guests, days and spends, in mixed order."""
    rng = random.Random(7)
    guests = [None] * 30 + [1] * 40 + [2] * 5 + [3, 4, 4]
    rows = [(g, rng.choice([None, "", "2025-07-01", "2025-07-01 09:00", "2025-07-02"]), i, rng.choice([None, 0, i, 5])) for i, g in enumerate(guests)]
    # A repeated row stands behind its copy.
    rows += [(5, "2025-07-01", 900, 8), (5, "2025-07-01", 900, 8), (5, "2025-07-02", 901, 9)]
    rng.shuffle(rows)
    return rows


def _expected(rows):
    out, last = [], {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2])):
        out.append((*row, last.get(row[0])))
        last[row[0]] = row[3]
    return out


@pytest.mark.parametrize("most_rows", [0, 4, 35, 4096])
def test_previous_value_whatever_counts_as_large(spark, monkeypatch, most_rows):
    monkeypatch.setattr(ordered, "LARGE_GROUP_ROWS", most_rows)
    rows = _visits()
    got = ordered.with_previous(spark.createDataFrame(rows, SCHEMA).repartition(5), ["guest"], "day", "id", "spend", "before")
    assert got.columns == ["guest", "day", "id", "spend", "before"]
    assert normalise(spark_rows(got)) == normalise(_expected(rows))


def test_no_rows(spark):
    assert ordered.with_previous(spark.createDataFrame([], SCHEMA), ["guest"], "day", "id", "spend", "before").collect() == []


def test_rows_are_not_shuffled_again_for_a_join(spark):
    got = ordered.with_previous(spark.createDataFrame(_visits(), SCHEMA), ["guest"], "day", "id", "spend", "before")
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
