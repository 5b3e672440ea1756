"""Landed CSV parsing against an independent line-by-line parser."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

from shuffles import moved_rows
from tillroll.operators import landed

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
NUMBER = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")


def split_line(line: str) -> list[str] | None:
    """Character-by-character CSV split; None when a quoted field is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if j < n and line[j] != ",":
                return None
            fields.append("".join(buf))
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def parse_reference(file_name, line_no, day, record):
    line = record[:-1] if record.endswith("\r") else record
    if line == "":
        return "empty", None
    if line.lstrip("\ufeff") == HEADER or (line.startswith("\ufeff") and line[1:] == HEADER):
        return "header", None
    fields = split_line(line)
    if fields is None:
        fields = line.split(",")
    if len(fields) != 8:
        return "field_count", None
    f = [v if v != "" else None for v in fields]
    qty = int(f[3]) if f[3] is not None and re.fullmatch(r"-?\d+", f[3]) and abs(int(f[3])) < 2**63 else None
    if f[3] is not None and qty is None:
        return "quantity", None
    ts = None
    if f[4] is not None:
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", f[4]):
            try:
                ts = dt.datetime.strptime(f[4], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ts = None
        if ts is None:
            return "invoice_date", None
    price = None
    if f[5] is not None:
        price = float("nan") if f[5] == "NaN" else (float(f[5]) if NUMBER.fullmatch(f[5]) else None)
        if price is None:
            return "price", None
    cust = None
    if f[6] is not None:
        cust = float(f[6]) if NUMBER.fullmatch(f[6]) else None
        if cust is None:
            return "customer_id", None
    return None, (f[0], f[1], f[2], qty, ts, price, cust, f[7], day)


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else ("" if v is None else str(v)) for v in row)


def test_parse_matches_reference_parser(spark, sf001):
    path = os.path.join(sf001, "landed_text.parquet")
    rows = duckdb.sql(f"SELECT file_name, line_no, ingestion_dt, record FROM '{path}'").fetchall()
    want_rows, want_bad = [], []
    for file_name, line_no, day, record in rows:
        if line_no == 1:
            continue
        reason, typed = parse_reference(file_name, line_no, day, record)
        if reason is None:
            want_rows.append(typed)
        else:
            want_bad.append((file_name, line_no, reason))
    text = spark.read.parquet(path)
    got_rows = [tuple(r) for r in landed.load_raw_csv(text).collect()]
    got_bad = [(r["file_name"], r["line_no"], r["reason"]) for r in landed.quarantine_landed_records(text).collect()]
    assert sorted(map(_key, got_rows)) == sorted(map(_key, want_rows))
    assert sorted(got_bad) == sorted(want_bad)
    inv = landed.landed_file_inventory(text).collect()
    assert all(r["lines"] == r["data_lines"] + r["bad_lines"] + 1 for r in inv)
    assert sum(r["lines"] for r in inv) == len(rows)


def test_parse_odd_lines(spark):
    # Made-up landed lines covering each quarantine reason.
    good = '1,A1,"MUG, ""BIG""",2,2011-01-02 03:04:05,1e-10,15500.0, UK '
    lines = [
        "\ufeff" + HEADER,
        good + "\r",
        "",
        "\r",
        HEADER,
        "1,A1,MUG,2,2011-01-02 03:04:05,2.5,15500.0",
        "1,A1,MUG,2x,2011-01-02 03:04:05,2.5,15500.0,UK",
        "1,A1,MUG,2,2011-02-30 03:04:05,2.5,15500.0,UK",
        "1,A1,MUG,2,1/2/2011 3:04,2.5,15500.0,UK",
        "1,A1,MUG,2,2011-01-02 03:04:05,abc,15500.0,UK",
        "1,A1,MUG,2,2011-01-02 03:04:05,NaN,NaN,UK",
        '1,A1,"",,,NaN,,""',
    ]
    day = dt.date(2011, 1, 3)
    text = spark.createDataFrame(
        [("ingestion_dt=2011-01-03/x.csv", i + 1, day, s) for i, s in enumerate(lines)],
        "file_name string, line_no bigint, ingestion_dt date, record string",
    )
    typed = landed.load_raw_csv(text).collect()
    assert len(typed) == 2
    first = [r for r in typed if r["invoice"] == "1" and r["quantity"] == 2][0]
    assert first["description"] == 'MUG, "BIG"'
    assert first["country"] == " UK "
    assert first["price"] == 1e-10
    assert first["invoice_time"] == dt.datetime(2011, 1, 2, 3, 4, 5)
    empty = [r for r in typed if r["quantity"] is None][0]
    assert empty["description"] is None and empty["country"] is None and math.isnan(empty["price"])
    reasons = {r["line_no"]: r["reason"] for r in landed.quarantine_landed_records(text).collect()}
    assert reasons == {
        3: "empty",
        4: "empty",
        5: "header",
        6: "field_count",
        7: "quantity",
        8: "invoice_date",
        9: "invoice_date",
        10: "price",
        11: "customer_id",
    }
    inv = landed.landed_file_inventory(text).collect()[0]
    assert (inv["lines"], inv["data_lines"], inv["bad_lines"], inv["header_ok"]) == (12, 2, 9, True)


def test_csv_reader_agrees_with_text_parser_on_well_formed_lines(spark, tmp_path):
    from tillroll.sources.extracts import read_csv_extracts

    # Made-up extract lines; all are well formed, including quotes and padding.
    lines = [
        HEADER,
        '1,A1,"MUG, ""BIG""",2,2011-01-02 03:04:05,2.5,15500.0," UK "',
        "2,007,PLAIN,1,2011-01-03 00:00:00,1e-10,12346.0,France",
        "3,B2,,5,2011-01-04 10:00:00,,,",
    ]
    folder = tmp_path / "ingestion_dt=2011-01-05"
    folder.mkdir()
    (folder / "extract.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    csv_rows = read_csv_extracts(spark, str(tmp_path)).drop("_corrupt_record")
    text = spark.createDataFrame(
        [("ingestion_dt=2011-01-05/extract.csv", i + 1, dt.date(2011, 1, 5), s) for i, s in enumerate(lines)],
        "file_name string, line_no bigint, ingestion_dt date, record string",
    )
    parsed = landed.load_raw_csv(text)
    assert sorted(map(_key, csv_rows.collect())) == sorted(map(_key, parsed.collect()))
    inferred = read_csv_extracts(spark, str(tmp_path), infer=True)
    assert inferred.count() == 3


def test_long_quoted_field_parses(spark):
    # made up for the test: a description of 200,000 characters with commas and quotes
    text = 'A "B", ' * 28_572
    quoted = text.replace('"', '""')
    rows = [("ingestion_dt=2011-01-01/f.csv", n, dt.date(2011, 1, 1), r) for n, r in enumerate([HEADER, f'1,2,"{quoted}",3,2011-01-01 10:00:00,1.5,7.0,X'], 1)]
    raw = landed.load_raw_csv(spark.createDataFrame(rows, "file_name string, line_no bigint, ingestion_dt date, record string")).collect()
    assert [(r["description"], r["quantity"], r["country"]) for r in raw] == [(text, 3, "X")]


def test_lines_with_very_many_fields_are_set_aside(spark):
    # Made-up lines: commas that separate fields, and commas inside quoted text.
    line = "1,A,{},2,2011-12-01 10:00:00,2.5,10.0,France"
    long, odd = '"' + "a," * 30_000 + '"', '"' + 'a"",' * 30_000 + '"'
    records = [HEADER, "," * 30_000, "x," * 25_000, line.format(long) + "," * 25_000, line.format(long), line.format(odd), line.format("mug")]
    text = spark.createDataFrame([("f.csv", i, dt.date(2011, 12, 2), r) for i, r in enumerate(records, 1)], "file_name string, line_no bigint, ingestion_dt date, record string")
    assert sorted((r.line_no, r.reason) for r in landed.quarantine_landed_records(text).collect()) == [(n, "field_count") for n in (2, 3, 4)]
    assert sorted(r.description for r in landed.load_raw_csv(text).collect()) == sorted(["a," * 30_000, 'a",' * 30_000, "mug"])
    assert landed.landed_file_inventory(text).first().bad_lines == 3


def test_lines_of_a_large_extract_stay_spread_when_its_latest_landing_is_found(spark):
    # Made-up text: one extract of 5,000 lines that landed on two days.
    text = spark.range(10_000).selectExpr(
        "concat(id % 2, '/a.csv') file_name", "id div 2 + 1 line_no", "date_add(date'2011-05-01', int(id % 2)) ingestion_dt", "string(id) record"
    ).localCheckpoint()
    few = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(few)
    spark.conf.set(few, "-1")  # as if the list of extracts had no known size
    try:
        latest = landed.latest_landings(text)
        assert {r.ingestion_dt for r in latest.collect()} == {dt.date(2011, 5, 2)}
        assert latest.count() == 5_000
        assert moved_rows(landed.latest_landings(text)) < 100
    finally:
        spark.conf.set(few, before)
