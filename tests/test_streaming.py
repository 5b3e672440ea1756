"""Streaming jobs on small landings built here: results equal the batch queries,
late lines are applied, and a stop and restart loses or doubles nothing."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shuffles import moved_rows
from tillroll.operators import dedupe, staging, star
from tillroll.operators import features as feat
from tillroll.operators import reports
from tillroll.sources.tables import invoice_lines
from tillroll.streaming import jobs, sources


def rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def land(lines, folder, days):
    part = lines.filter(lines.ingestion_dt.isin(days))
    part.repartition("ingestion_dt").write.mode("append").partitionBy("ingestion_dt").parquet(folder)
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/ingestion_dt=*/*")):
        day = dt.date.fromisoformat(status.getPath().getParent().getName().split("=")[1])
        fs.setTimes(status.getPath(), 1_600_000_000_000 + (day - dt.date(2000, 1, 1)).days * 1000, -1)


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return invoice_lines(spark, os.path.join(data_dir, "sf0.001")).cache()


@pytest.fixture(scope="module")
def days(lines):
    return sorted(r[0] for r in lines.select("ingestion_dt").distinct().collect())


def test_order_state_survives_a_restart(spark, lines, days):
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    half = days[: len(days) // 2]
    land(lines, f"{root}/landing", half)
    state = jobs.OrderStreamState(spark, f"{root}/state")
    stream = sources.raw_line_stream(spark, f"{root}/landing", files_per_batch=40)
    jobs.run_until_caught_up(state.start(stream, f"{root}/checkpoint"))
    # Restart from the saved progress after the remaining days have landed.
    land(lines, f"{root}/landing", days[len(days) // 2 :])
    state2 = jobs.OrderStreamState(spark, f"{root}/state")
    stream2 = sources.raw_line_stream(spark, f"{root}/landing", files_per_batch=40)
    jobs.run_until_caught_up(state2.start(stream2, f"{root}/checkpoint"))
    orders = star.fact_orders(staging.stage_lines(lines))
    assert rows(state2.fact_rows()) == rows(orders)
    assert rows(state2.daily_rows()) == rows(reports.sales_daily(orders))
    assert rows(state2.feature_rows()) == rows(feat.customer_features(orders))


def test_replayed_batch_changes_nothing(spark, lines, days):
    root = tempfile.mkdtemp(prefix="tillroll-replay-")
    state = jobs.OrderStreamState(spark, f"{root}/state", outputs=("fact",))
    batch = lines.filter(lines.ingestion_dt.isin(days[:30]))
    state.apply_batch(batch, 0)
    first = rows(state.fact_rows())
    state.apply_batch(batch, 0)
    assert rows(state.fact_rows()) == first


def test_stage_stream_and_dedupe_stream(spark, lines, days):
    root = tempfile.mkdtemp(prefix="tillroll-stage-")
    land(lines, f"{root}/landing", days)
    q = jobs.stage_lines_stream(sources.raw_line_stream(spark, f"{root}/landing", 25), f"{root}/sink", f"{root}/ck")
    jobs.run_until_caught_up(q)
    staged = spark.read.parquet(f"{root}/sink").drop("load_ts")
    assert rows(staged) == rows(staging.stage_lines(lines).drop("load_ts"))
    state = jobs.RedeliveryDedupeState(spark, f"{root}/dedupe")
    jobs.run_until_caught_up(state.start(sources.raw_line_stream(spark, f"{root}/landing", 25), f"{root}/ck2"))
    assert rows(state.rows()) == rows(dedupe.dedupe_redelivered_lines(lines))


def test_a_landing_day_may_span_batches(spark, lines):
    state = jobs.RedeliveryDedupeState(spark, tempfile.mkdtemp(prefix="tillroll-split-"))
    line = lines.limit(1)
    later = line.withColumn("ingestion_dt", F.date_add("ingestion_dt", 3))
    batches = [line, line, later, later.unionByName(later)]
    emitted = []
    for number, batch in enumerate(batches):
        state.apply_batch(batch, number)
        emitted.append(state.rows().count())
    state.apply_batch(batches[-1], len(batches) - 1)
    assert emitted == [1, 2, 2, 3]
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2]).unionByName(batches[3])
    assert rows(state.rows()) == rows(dedupe.dedupe_redelivered_lines(everything))


def test_parse_stream_fills_both_sinks_exactly(spark, data_dir):
    from tillroll.operators import landed
    from tillroll.sources.tables import landed_text

    text = landed_text(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="tillroll-parse-")
    days = sorted(r[0] for r in text.select("ingestion_dt").distinct().collect())
    land(text, f"{root}/landing", days)
    stream = sources.landed_text_stream(spark, f"{root}/landing", files_per_batch=30)
    for q in jobs.parse_landed_stream(stream, f"{root}/typed", f"{root}/quarantine", f"{root}/ck"):
        jobs.run_until_caught_up(q)
    assert rows(spark.read.parquet(f"{root}/typed")) == rows(landed.load_raw_csv(text))
    quarantine = spark.read.parquet(f"{root}/quarantine").select(*landed.QUARANTINE_COLUMNS)
    assert rows(quarantine) == rows(landed.quarantine_landed_records(text))


def test_a_stream_tells_lines_apart_that_share_a_hash(spark, lines, days, monkeypatch):
    monkeypatch.setattr(jobs, "content_hash", lambda: F.lit(1).cast("bigint"))
    state = jobs.RedeliveryDedupeState(spark, tempfile.mkdtemp(prefix="tillroll-hash-"))
    landed = lines.filter(lines.ingestion_dt.isin(days[:4]))
    again = landed.filter(lines.ingestion_dt == days[0]).withColumn("ingestion_dt", F.lit(days[5]))
    state.apply_batch(landed, 0)
    state.apply_batch(again, 1)
    assert rows(state.rows()) == rows(dedupe.dedupe_redelivered_lines(landed.unionByName(again)))


def test_lines_of_a_batch_move_once_to_find_their_orders(spark, monkeypatch):
    # Made-up lines: 100 invoices of 10 products each.
    batch = spark.range(1000).selectExpr(
        "string(id % 100) invoice", "string(id div 100) stock_code", "'mug' description", "1L quantity", "timestamp_ntz'2011-05-01 10:00:00' invoice_time",
        "2.5D price", "double(id % 100) customer_no", "'UK' country", "date'2011-05-02' ingestion_dt",
    )
    state = jobs.OrderStreamState(spark, tempfile.mkdtemp(prefix="tillroll-moves-"), outputs=("fact",))
    moved = []
    monkeypatch.setattr(state.fact, "write_keys", lambda orders, tag: moved.append((orders.count(), moved_rows(orders))))
    state.apply_batch(batch, 0)
    assert moved == [(100, 1000)]
