"""Chat, archive and vector operators: exact round trips and brute-force versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
from pyarrow import fs
from pyspark.sql import functions as F

from tillroll.llm import chat, queries, web_archives
from tillroll.llm.top_k import top_k
from tillroll.llm.vector_duplicates import near_duplicate_vectors

# Made-up turns holding control strings, also ones that look escaped already.
ODD_TEXTS = ["<|end|><|turn|>", "<%|end|>", "[INST] <s></s> [%%/INST]", "</s>[INST] ok [/INST]", "", None, "a < b | c [x]", "é\n" * 3]


def test_chat_texts_come_back_exactly(spark):
    rng = random.Random(1)
    rows = [(c, t, ["user", "assistant", "system", None][rng.randrange(4)], rng.choice(ODD_TEXTS), "other") for c in range(40) for t in range(rng.randint(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prompt string")
    found = {r.conv_id: r for r in queries.chat_digests(turns).collect()}
    for c in range(40):
        mine = sorted((t, role or "", text or "") for conv, t, role, text, _ in rows if conv == c)
        whole = "".join(f"{role}\n{text}\n" for _, role, text in mine)
        trained = "".join(text for _, role, text in mine if role == "assistant")
        assert found[c].n_turns == len(mine)
        assert found[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat.chat_examples(turns).filter("loss_chars > 0").count() == sum(r[2] == "assistant" and bool(r[3]) for r in rows)
    assert chat.chat_examples(turns.filter("false")).count() == 0


def test_archives_round_trip(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x\r\n\r\ny" * 9, "WARC/1.1\r\n\r\n", "long " * 300_000]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives, folder = web_archives.archive_pages(pages.coalesce(2))
    found = {r.page: r for r in web_archives.read_archives(archives, folder).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        holder = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert (found[i].size, found[i].url) == (len(payload), f"http://example.org/{i}")
        assert found[i].digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i].kind, found[i].refers_to) == (("response", None) if holder == i else ("revisit", holder))
        assert found[i].payload == (payload if holder == i else None)
    system, root = web_archives._open(folder)
    for row in archives.collect():  # any gzip reader can read the archive as a whole
        data = system.open_input_file(f"{root}/{row.archive}").read()
        assert gzip.decompress(data).count(b"WARC-Type: ") == gzip.decompress(data).count(b"\r\nWARC-Date: 20") == row.records
        assert system.get_file_info(root + "/" + row["index"]).type == fs.FileType.File


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + 0.14 * (i % 5) * rng.standard_normal(16)).tolist(), i % 2) for i in range(240)]
    rows += [(300, None, 0), (301, [], 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, [None] * 16, 1), (305, rows[0][1], None), (306, rows[0][1], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("block", F.lit("other"))


def test_vector_links_equal_brute_force(spark):
    table = vectors(spark)
    rows = [r for r in table.collect() if r.vec_id < 300 or r.vec_id == 306]
    units = np.array([r.embedding for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels, ids = np.array([r.label for r in rows]), np.array([r.vec_id for r in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    group = ids.copy()
    for _ in rows:
        group = np.minimum(group, np.where(near, group, 10**9).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert len(found) == 247 and near.sum() > 100
    assert [found[i] for i in ids] == list(zip(near.sum(axis=1), group, strict=True))
    assert all(found[i] == (0, i) for i in (300, 301, 302, 303, 304, 305))


def test_top_k_equals_brute_force(spark):
    table = vectors(spark).withColumn("embedding", F.transform("embedding", lambda x: F.round(x * 2)))
    rows = sorted((r.vec_id, r.embedding) for r in table.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding))
    want = []
    for i, v in rows:
        if i % 50 == 0:
            best = sorted((-float(np.dot(v, w)), j) for j, w in rows if j != i)[:10]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    found = top_k(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == want
    assert top_k(table.filter("false"), F.lit(True)).count() == 0
