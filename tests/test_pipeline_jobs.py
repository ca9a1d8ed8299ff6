"""Load, warehouse build, views, validation report and row-level audit.

These jobs have no single SQL statement to compare with; each is checked by a
round trip, against the queries it is built from, or against the invariant it
promises.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, normalise, spark_rows
from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.plans import calendar, catalog
from turnstile.sources.star import RAW_TABLES, read_star, read_table
from turnstile.sources.warehouse import build_warehouse


def _raw_counts(source_dir):
    return {t: pq.read_metadata(f"{source_dir}/{t}.parquet").num_rows for t in RAW_TABLES}


def _digest(folder):
    h = hashlib.sha256()
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            with open(os.path.join(root, name), "rb") as f:
                h.update(name.encode() + f.read())
    return h.hexdigest()


def test_load_star_counts_every_raw_row(spark, odd_dir):
    got = {r["table_name"]: r["row_count"] for r in jobs.load_star(spark, odd_dir).collect()}
    assert got == _raw_counts(odd_dir)


def test_load_fails_early_on_missing_table_or_column(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="partial-")
    for t in RAW_TABLES[:-1]:
        shutil.copy(f"{sf_small}/{t}.parquet", f"{folder}/{t}.parquet")
    with pytest.raises(Exception):
        read_star(spark, folder)
    pq.write_table(pq.read_table(f"{sf_small}/fact_ride_events.parquet").drop(["wait_minutes"]),
                   f"{folder}/fact_ride_events.parquet")
    with pytest.raises(ValueError, match="wait_minutes"):
        read_star(spark, folder)


def test_build_warehouse_round_trip_and_rerun(spark, odd_dir):
    before = _digest(odd_dir)
    out = f"{tempfile.mkdtemp(prefix='warehouse-')}/wh"
    counts = {r["table_name"]: r["row_count"] for r in build_warehouse(spark, odd_dir, out).collect()}
    raw = _raw_counts(odd_dir)
    visits = read_table(spark, odd_dir, "fact_visits")
    days = calendar.dim_date(visits)
    assert counts == {**raw, "dim_date": days.count()}

    written = read_star(spark, out)
    for name, df in written.by_name().items():
        want = calendar.wire_visit_dates(visits) if name == "fact_visits" else read_table(spark, odd_dir, name)
        assert_same_rows(df, want.columns, spark_rows(want), name)
    assert_same_rows(spark.read.parquet(f"{out}/dim_date.parquet"), days.columns, spark_rows(days), "dim_date")
    months = {p for p in os.listdir(f"{out}/fact_visits.parquet") if p.startswith("visit_month=")}
    assert "visit_month=202407" in months

    first = {n: normalise(spark_rows(df)) for n, df in read_star(spark, out).by_name().items()}
    build_warehouse(spark, odd_dir, out)
    second = {n: normalise(spark_rows(df)) for n, df in read_star(spark, out).by_name().items()}
    assert first == second
    assert _digest(odd_dir) == before
    assert spark.sql("SELECT COUNT(*) FROM vw_fact_visits_clean").first()[0] == raw["fact_visits"]


def test_build_warehouse_refuses_to_overwrite_its_input(spark, sf_small):
    with pytest.raises(ValueError):
        build_warehouse(spark, sf_small, sf_small)


def test_register_views_answer_sql_and_replace(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("vw_dim_ticket_clean")
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, odd_dir).collect()}
    assert len(counts) == 17
    plain = {
        "vw_dim_ticket_clean": jobs.dim_ticket_clean,
        "vw_fact_ride_events_clean": jobs.fact_ride_events_clean,
        "vw_orphan_key_audit": jobs.orphan_key_audit,
        "vw_feature_guest_spend_segments": jobs.guest_spend_segments,
        "vw_feature_promo_code_performance": jobs.promo_code_performance,
    }
    for view, job in plain.items():
        want = job(spark, odd_dir)
        assert counts[view] == want.count(), view
        assert_same_rows(spark.sql(f"SELECT * FROM {view}"), want.columns, spark_rows(want), view)
    for view, n in counts.items():
        assert spark.sql(f"SELECT COUNT(*) FROM {view}").first()[0] == n


def _long_rows(df, section, item, metrics):
    out = []
    for r in df.collect():
        for m in metrics:
            v = r[m]
            out.append((section, None if r[item] is None else str(r[item]), m, None if v is None else float(v)))
    return out


def test_validation_report_stacks_the_four_results(spark, odd_dir):
    want = (
        _long_rows(jobs.orphan_key_audit(spark, odd_dir), "orphan_key_audit", "relationship", ["orphan_count"])
        + _long_rows(jobs.wait_bucket_summary(spark, odd_dir), "wait_bucket_summary", "wait_bucket",
                     ["wait_bucket_frequency", "average_wait_time"])
        + _long_rows(jobs.guest_spend_segment_summary(spark, odd_dir), "guest_spend_segment_summary",
                     "spender_segment", ["guest_count"])
        + _long_rows(jobs.promo_code_performance(spark, odd_dir), "promo_code_performance", "promotion_code_clean",
                     ["promo_visit_count", "in_park_purchase_count", "in_park_revenue"])
    )
    report = jobs.validation_report(spark, odd_dir)
    assert_same_rows(report, ["section", "item", "metric", "value"], want, "validation_report")


def test_audit_row_details_reproduce_the_audit_counts(spark, odd_dir):
    details = jobs.audit_row_details(spark, odd_dir)
    assert details.columns == ["source_table", "row_id", "label"]
    per_label = {r["label"]: r["n"] for r in details.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    orphans = {r["relationship"]: r["orphan_count"] for r in jobs.orphan_key_audit(spark, odd_dir).collect()}
    fills = {r["rule_name"]: r["affected_rows"] for r in jobs.null_fill_audit(spark, odd_dir).collect()}
    fact_fills = {k: v for k, v in fills.items() if not k.startswith("dim_guest")}
    want = {k: v for k, v in {**orphans, **fact_fills}.items() if v}
    assert per_label == want

    guest_label = "fact_visits.guest_id -> dim_guest.guest_id"
    got_ids = details.where(F.col("label") == guest_label).select("row_id")
    want_ids = jobs.orphan_visits(spark, odd_dir).select(F.col("visit_id").alias("row_id"))
    assert normalise(spark_rows(got_ids)) == normalise(spark_rows(want_ids))
