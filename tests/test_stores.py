"""The folder stores behind streaming state: committed data only, reads by key that
open only the folders of those keys, and replays that neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tillroll.sources.catalog import list_dirs
from tillroll.sources.daystore import VERSION_COL, KeyedVersionStore
from tillroll.sources.segments import SEGMENT_COL, SegmentStore

SCHEMA = "day date, n bigint"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def values(df):
    return sorted((r["day"], r["n"]) for r in df.collect())


D1, D2, D3 = dt.date(2011, 1, 1), dt.date(2011, 1, 2), dt.date(2011, 1, 3)


def test_segments_read_by_key_and_by_segment(spark):
    store = SegmentStore(spark, tempfile.mkdtemp(prefix="tillroll-seg-"), "day")
    first = store.append(frame(spark, [(D1, 1), (D2, 2), (D2, 3)]), 0)
    second = store.append(frame(spark, [(D2, 4), (D3, 5)]), 1)
    assert store.key_dirs(first) == ["day=2011-01-01", "day=2011-01-02"]
    assert values(store.read(schema=SCHEMA)) == [(D1, 1), (D2, 2), (D2, 3), (D2, 4), (D3, 5)]
    assert values(store.read(keys=[D2], schema=SCHEMA)) == [(D2, 2), (D2, 3), (D2, 4)]
    assert values(store.read(segments=[second], schema=SCHEMA)) == [(D2, 4), (D3, 5)]
    assert store.read(keys=[dt.date(2012, 1, 1)], schema=SCHEMA).count() == 0
    assert dict(store.read(schema=SCHEMA).dtypes)["day"] == "date"


def test_replayed_batch_reuses_its_segment(spark):
    store = SegmentStore(spark, tempfile.mkdtemp(prefix="tillroll-seg-"), "day")
    first = store.append(frame(spark, [(D1, 1)]), 7)
    again = store.append(frame(spark, [(D1, 1), (D1, 99)]), 7)
    assert again == first
    assert values(store.read(schema=SCHEMA)) == [(D1, 1)]


def test_segment_without_marker_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="tillroll-seg-")
    store = SegmentStore(spark, root, "day")
    store.append(frame(spark, [(D1, 1)]), 0)
    # A write that stopped before its marker: data folders exist, no commit marker.
    frame(spark, [(D1, 50)]).write.parquet(f"{root}/{SEGMENT_COL}=000000000001_vstopped", partitionBy="day")
    assert values(store.read(schema=SCHEMA)) == [(D1, 1)]
    assert not store.committed(1)


def test_empty_segment_reads_as_empty(spark):
    store = SegmentStore(spark, tempfile.mkdtemp(prefix="tillroll-seg-"), "day")
    segment = store.append(frame(spark, []), 0)
    assert store.key_dirs(segment) == []
    assert store.read(schema=SCHEMA).count() == 0
    with pytest.raises(LookupError):
        store.read()


def test_versions_replace_keys_and_read_as_before(spark):
    root = tempfile.mkdtemp(prefix="tillroll-ver-")
    store = KeyedVersionStore(spark, root, "day", "date")
    store.write_keys(frame(spark, [(D1, 1), (D2, 2)]), "b000000000000")
    store.write_keys(frame(spark, [(D2, 20), (D3, 30)]), "b000000000001")
    assert values(store.read()) == [(D1, 1), (D2, 20), (D3, 30)]
    assert values(store.read(keys=[D2, dt.date(2012, 1, 1)])) == [(D2, 20)]
    assert values(store.read(before="b000000000001")) == [(D1, 1), (D2, 2)]
    assert values(store.read(keys=[D2], before="b000000000001")) == [(D2, 2)]
    # Every version stays on disk: one folder per write of the key.
    assert len([d for d in list_dirs(spark, os.path.join(root, "day=2011-01-02")) if d.startswith(VERSION_COL)]) == 2


def test_uncommitted_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="tillroll-ver-")
    store = KeyedVersionStore(spark, root, "day", "date")
    store.write_keys(frame(spark, [(D1, 1)]))
    # A write that stopped before its marker: a newer version folder without a marker.
    frame(spark, [(D1, 9)]).write.parquet(f"{root}/day=2011-01-01/{VERSION_COL}=vzzz")
    assert values(store.read(keys=[D1])) == [(D1, 1)]
    assert values(store.read()) == [(D1, 1)]
