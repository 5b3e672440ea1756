"""Re-delivery dedupe against a brute-force count, and skew-safe row replication."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from shuffles import moved_rows
from tillroll.operators import dedupe
from tillroll.operators.dedupe import dedupe_redelivered_lines, repeat_rows
from tillroll.operators.selection import split_by_keys
from tillroll.sources.tables import RAW_LINE_SCHEMA

T = dt.datetime(2011, 5, 1, 10, 0)
D1, D2, D3 = dt.date(2011, 5, 1), dt.date(2011, 5, 2), dt.date(2011, 5, 3)


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def brute_force(rows):
    per_day = collections.Counter((_key(r[:8]), r[8]) for r in rows)
    best, first, sample = {}, {}, {}
    for (content, day), n in per_day.items():
        best[content] = max(best.get(content, 0), n)
        first[content] = min(first.get(content, day), day)
    for r in rows:
        sample.setdefault(_key(r[:8]), r[:8])
    out = []
    for content, m in best.items():
        out += [_key(sample[content] + (first[content],))] * m
    return sorted(out, key=repr)


def test_dedupe_matches_brute_force(spark):
    a = ("1", "A", "MUG", 2, T, 2.5, 1.0, "UK")
    b = ("1", "A", None, 2, T, float("nan"), None, "UK")
    c = ("2", "B", "mug ", 1, T, 1.0, 2.0, "UK")
    # Made-up landings: a repeated twice on day 1 and re-landed once on day 2;
    # b (with NULLs and NaN) landed on day 2 then three times on day 3; c once on day 3.
    rows = [a + (D1,), a + (D1,), a + (D2,), b + (D2,), b + (D3,), b + (D3,), b + (D3,), c + (D3,)]
    got = sorted((_key(tuple(r)) for r in dedupe_redelivered_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA)).collect()), key=repr)
    assert got == brute_force(rows)
    assert len(got) == 2 + 3 + 1


def test_dedupe_is_idempotent(spark, sf001):
    from tillroll.sources.tables import invoice_lines

    once = dedupe_redelivered_lines(invoice_lines(spark, sf001))
    twice = dedupe_redelivered_lines(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 3), ("d", 0)], "k string, n bigint")
    got = collections.Counter(r.k for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == {"a": 1, "b": 7, "c": 3}


def test_lines_of_a_single_landing_stay_where_they_are(spark):
    # Made-up landings: 4,000 lines that landed once, one of which landed again.
    lines = spark.range(4000).selectExpr(
        "string(id) invoice", "'A' stock_code", "'MUG' description", "id quantity", "timestamp_ntz'2011-05-01 10:00:00' invoice_time",
        "2.5D price", "1D customer_no", "'UK' country", "date'2011-05-01' ingestion_dt",
    )
    again = lines.filter("quantity = 7").withColumn("ingestion_dt", F.date_add("ingestion_dt", 2))
    kept = dedupe_redelivered_lines(lines.unionByName(again))
    assert kept.exceptAll(lines).count() == 0 and kept.count() == 4000
    assert moved_rows(kept) < 40


def test_rows_are_split_alike_by_few_and_by_many_keys(spark):
    rows = spark.range(100).selectExpr("id", "id % 10 as k")
    for few in (0, 100):
        inside, outside = split_by_keys(rows, rows.filter("k < 3").select("k").distinct(), "k", few)
        assert (inside.count(), outside.count()) == (30, 70)
        assert inside.filter("k >= 3").count() == 0


def test_different_lines_may_share_a_hash(spark, monkeypatch):
    # Made-up landings, with a hash that is the same for every content.
    monkeypatch.setattr(dedupe, "content_hash", lambda: F.lit(1).cast("bigint"))
    a, b = ("1", "A", "MUG", 2, T, 2.5, 1.0, "UK"), ("2", "B", "CUP", 1, T, 1.0, 2.0, "UK")
    rows = [a + (D1,), a + (D1,), a + (D3,), b + (D2,), b + (D2,)]
    got = dedupe_redelivered_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA)).collect()
    assert sorted((_key(tuple(r)) for r in got), key=repr) == brute_force(rows)
