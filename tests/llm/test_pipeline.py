"""The corpus pipeline keeps its promises from stage to stage."""

from __future__ import annotations

import collections
import os
import random

import corpus_pipeline

DOCS = "doc_id long, text string, source string"


def sentence(rng, n):
    return " ".join(rng.choices([f"w{i}" for i in range(3000)], k=n))


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, known = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.count() > 0 and {r.doc_id for r in docs.select("doc_id").collect()} <= known
        if name != "packing":
            assert docs.columns == columns
        if name in ("toxicity", "near duplicates"):
            assert docs.count() < before
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").isEmpty()


def test_mix_spreads_sources_and_repeated_documents(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, sentence(rng, 500), "ab"[i % 2]) for i in range(400)], DOCS)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    places = collections.defaultdict(list)
    for at, row in enumerate(mixed):
        places[row.doc_id].append(at)
    assert all(len(at) == 2 and at[1] - at[0] > 100 for doc, at in places.items() if doc % 2 == 0)
    share = sum(r.source == "a" for r in mixed) / len(mixed)
    for at in range(0, len(mixed) - 100, 50):
        assert abs(sum(r.source == "a" for r in mixed[at : at + 100]) / 100 - share) < 0.15


def test_rows_without_an_own_id_are_documents_of_their_own(spark):
    rng = random.Random(8)
    copied, near = sentence(rng, 200), sentence(rng, 200)
    alone = [sentence(rng, 200) for _ in range(6)]
    ids = [None, None, 1, 1, 2, 3]
    copies = [(None, copied), (None, copied), (1, copied), (2, near), (2, near), (3, near + " end"), (None, near)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in [*zip(ids, alone, strict=True), *copies]], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([*alone, copied, near])
    assert {r.doc_id for r in kept.filter(kept.text.isin(copied, near)).collect()} == {1, 2}
    mixed = corpus_pipeline.mix(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(r.doc_id, r.text) for r in kept.collect()}


def test_own_columns_of_documents_pass_every_stage(spark, data_dir):
    rng = random.Random(9)
    names = ["slot", "begin", "score", "row_key", "toxicity", "size", "id", "n_chars"]
    kinds = ", ".join(f"{name} string" for name in names[:-1])
    rows = [(i, sentence(rng, 300), "ab"[i % 2], *(f"{name}{i}" for name in names[:-1]), 1) for i in range(60)]
    odd = [(100 + i, text, None, *names[:-1], 1) for i, text in enumerate([None, None, "", "", " \n"])]
    docs = corpus_pipeline.stored(spark.createDataFrame([*rows, *odd], f"{DOCS}, {kinds}, n_chars long"), "test-docs")
    folder = f"{data_dir}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.filter("false"), folder)
        assert empty.columns == docs.columns and empty.count() == 0
        found = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert found.columns == docs.columns
        assert {tuple(r)[3:-1] for r in found.collect()} >= {r[3:-1] for r in rows}
        assert found.filter("doc_id >= 100").count() == (0 if name == "source mix" else 5)
    assert corpus_pipeline.pack(spark, docs.filter("false"), folder).count() == 0
    assert corpus_pipeline.pack(spark, docs, folder).select("doc_id").distinct().count() == 65
