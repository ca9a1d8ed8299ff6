"""Summary tables have the right value after every micro-batch, replayed ones included."""

from __future__ import annotations

import pytest

from turnstile.streaming import sinks

BATCHES = [[("a", 1)], [("a", 3), ("b", 2)], [], [("c", 5)], [("a", 7)], [(None, 4)], [("b", 1), ("c", 6)], [("a", 2)], [("d", 9)]]


@pytest.fixture
def short_spans(monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SPAN", 2)


def _run(spark, write, read):
    """Write every batch twice, as after a failure, and give the table's rows after each."""
    for number, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(rows, "name string, n long")
        for _ in range(2):
            write(batch, number)
        yield number, {tuple(r) for r in read().collect()}


def test_latest_row_per_key_after_each_batch(spark, tmp_path, short_spans):
    out, want = str(tmp_path / "latest"), {}
    for number, got in _run(spark, sinks.write_batch(out, ["name"]), lambda: sinks.read_latest(spark, out, ["name"])):
        want |= dict(BATCHES[number])
        assert got == set(want.items())


def test_sums_after_each_batch(spark, tmp_path, short_spans):
    out, want = str(tmp_path / "sums"), {}
    for number, got in _run(spark, sinks.write_batch_sums(out, ["name"], ["n"]), lambda: sinks.read_sums(spark, out, ["name"], ["n"])):
        for name, n in BATCHES[number]:
            want[name] = want.get(name, 0) + n
        assert got == set(want.items())


def test_sums_of_a_lone_batch_are_read_without_a_shuffle(spark, tmp_path):
    out = str(tmp_path / "lone")
    write = sinks.write_batch_sums(out, ["name"], ["n"])
    shuffles = lambda df: "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    rows = [("a", 1), ("a", 2), (None, 3), (None, None), ("b", None)]
    write(spark.createDataFrame(rows, "name string, n long").repartition(4), 0)
    lone = sinks.read_sums(spark, out, ["name"], ["n"])
    assert not shuffles(lone) and {tuple(r) for r in lone.collect()} == {("a", 3), (None, 3), ("b", None)}
    write(spark.createDataFrame([("b", 4), (None, 1)], "name string, n long"), 1)
    both = sinks.read_sums(spark, out, ["name"], ["n"])
    assert shuffles(both) and {tuple(r) for r in both.collect()} == {("a", 3), (None, 4), ("b", 4)}
    assert both.schema == lone.schema


def test_readers_open_the_last_span_alone(spark, tmp_path, short_spans):
    out = str(tmp_path / "spans")
    for _ in _run(spark, sinks.write_batch(out, ["name"]), lambda: sinks.read_latest(spark, out, ["name"])):
        pass
    files = sinks.read_latest(spark, out, ["name"]).inputFiles()
    assert files and all("/span=4/" in f for f in files)


def test_a_value_without_its_batch_is_not_read(spark, tmp_path, short_spans):
    """A writer that stops between the earlier value and the batch leaves the table as it was."""
    out = str(tmp_path / "stopped")
    write = sinks.write_batch_sums(out, ["name"], ["n"])
    for number in range(2):
        write(spark.createDataFrame([("a", 1)], "name string, n long"), number)
    spark.createDataFrame([("a", 1)], "name string, n long").write.parquet(f"{out}/span=1/batch_id=1")
    assert [tuple(r) for r in sinks.read_sums(spark, out, ["name"], ["n"]).collect()] == [("a", 2)]
    write(spark.createDataFrame([("a", 5)], "name string, n long"), 2)
    assert [tuple(r) for r in sinks.read_sums(spark, out, ["name"], ["n"]).collect()] == [("a", 7)]
