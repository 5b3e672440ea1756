"""Phrases, languages and periodic runs against brute-force versions and held-out rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from shuffles import moved_rows

from tillroll.llm import collocations, language_id, periodic_runs, queries

DOCS = "doc_id long, text string, lang string, score string, a string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: common phrases, repeated rows, null languages, odd white space, empty texts."""
    rng = random.Random(9)
    vocabulary = ["of", "The", "x", "x", "é", "a", "b", "new", "york", "\x1c"]
    rows = [(0, None, "en", "", ""), (1, "", None, "", ""), (2, " .\n", "en", "", ""), (None, "New York, new york new york", None, "", "")]
    for i in range(3, 120):
        parts = []
        for _ in range(rng.randint(1, 80)):
            parts += rng.choice([["in", "the", "end"], ["of", "the", "big", "new", "york"], *([w] for w in vocabulary)])
            parts[-1] += rng.choice(["", "", "", "", ".", ",", "\r", "\t"])
        rows.append((i, " ".join(parts), rng.choice(["en", "en", "fr", None]), "", ""))
    return spark.createDataFrame([*rows, *rows[5:9], (500, "x " * 4000, "fr", "", "")], DOCS)


def brute_phrases(rows, least, longest, top):
    uses, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            uses[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counted in uses.items():
        found = {p: a for p, a in counted.items() if len(p) > 1 and a >= least}
        inside = {}
        for phrase, a in found.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    part = phrase[i : i + k]
                    inside[part] = max(a, inside.get(part, 0))
        best = []
        for phrase, a in found.items():
            if inside.get(phrase, 0) < a:
                cuts = [(counted[phrase[:k]], counted[phrase[k:]], k) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * sizes[lang] // (x * y), k, x, y) for x, y, k in cuts)
                best.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, sizes[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("chunk", "tile", "top"), [(1_000_000, 9, 2000), (300, 2, 5)])
def test_phrases_equal_brute_force(docs, monkeypatch, chunk, tile, top):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(collocations, "TILE", tile)
    found = collocations.collocations(docs.repartition(3), least=4, longest=5, top=top).collect()
    want = brute_phrases(docs.collect(), 4, 5, top)
    assert len(want) > 10 and sorted(map(tuple, found)) == want


def test_phrase_counts_move_in_blocks(docs, monkeypatch):
    moved, store = [], collocations.stored

    def noted(df, name):
        if name in ("phrase-words", "phrase-pairs"):
            moved.append(moved_rows(df))
        return store(df, name)

    monkeypatch.setattr(collocations, "stored", noted)
    collocations.collocations(docs.coalesce(1), least=4)  # three languages, a chunk each
    assert len(moved) == 5 and moved[0] > 0 and max(moved) <= 3 * 4


def test_phrases_of_empty_tables_and_large_counts(docs, spark):
    assert collocations.collocations(docs.filter("false")).count() == 0
    assert collocations.collocations(docs, least=10**9).count() == 0
    # one language without words, one whose words have no neighbours
    alone = spark.createDataFrame([("?!", "fr"), ("hm. " * 9, "en")], "text string, lang string")
    assert collocations.collocations(alone, least=4).count() == 0
    # counts whose products pass 64 bits
    a, n, left, right = 3 * 10**15, 9 * 10**15, 5 * 10**15, 4 * 10**15
    row = spark.createDataFrame([(a, n, [left, a], [right, a])], "a long, n long, begins array<long>, ends array<long>")
    assert row.select(collocations._lowest_cut(2)["score"]).first()[0] == 1000 * a * n // (left * right)


@pytest.mark.parametrize("tile", [1, 3, 9])
def test_pair_counts_equal_plain_counts(monkeypatch, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    rng = np.random.default_rng(tile)
    left, right = (np.minimum(rng.geometric(0.2, 5000), 900) * rng.integers(1, 3, 5000) for _ in range(2))
    found = zip(*(x.tolist() for x in collocations.count_pairs(left, right)), strict=True)
    assert sorted(found) == sorted((*pair, n) for pair, n in collections.Counter(zip(left.tolist(), right.tolist(), strict=True)).items())


def test_languages_of_held_out_documents(spark):
    """Made-up languages that differ in their letter sequences, not in their letters."""
    rng = random.Random(3)
    syllables = {"aa": ["ba", "ne", "ki"], "bb": ["ab", "en", "ik"], "cc": ["bna", "kei", "no"], "ж": ["жа", "но", "ки"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))).title() for _ in range(rng.randint(8, 60)))

    langs = [rng.choice([*syllables]) for _ in range(600)]
    rows = [(i, text(lang), lang, "kept", 1) for i, lang in enumerate(langs)]
    odd = [(1000, None, "aa", "", 1), (1001, "", "aa", "", 1), (1002, "12 ?! 3", None, "", 1), (1003, "bane " * 200_000, None, "", 1), (None, rows[0][1], None, "", 1), (None, rows[0][1], None, "", 1)]
    table = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, score string, draw int")
    model = language_id.fit_languages(table.filter("doc_id < 300 or doc_id >= 1000"))
    found = language_id.identify_languages(table, model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == table.count() and all(0 <= r.score <= 1 for r in found)
    assert sum(by_id[i].lang_pred == langs[i] for i in range(300, 600)) >= 297
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "aa", langs[0]]
    unknown = language_id.fit_languages(table.filter("false"))
    assert {r.lang_pred for r in language_id.identify_languages(table, unknown).collect()} == {"und"}
    assert language_id.identify_languages(table.filter("false"), model).count() == 0


def brute_runs(words, shortest):
    """Every stretch that keeps a period and cannot be made longer, smallest periods only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items() if length >= shortest)


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(3000):
        words = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 50))]
        shortest = rng.choice([2, 5, 12])
        assert list(map(tuple, periodic_runs.document_runs(words, shortest).tolist())) == brute_runs(words, shortest)


def test_run_digests_of_odd_rows(spark):
    rng = random.Random(5)
    long = [f"w{i}" for i in range(20_000)]
    texts = [None, "", " \n", "a b " * 6, "a b " * 5, "x " * 30 + "y " * 13 + "x", " ".join(long * 3), " ".join(long + ["é"] + long)]
    texts += [" ".join(rng.choices("abc", k=200)) for _ in range(30)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, texts[5], 0)]
    found = queries.run_digests(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 60_000, 20_000)] if i == 6 else [] if i == 7 else brute_runs(words, 12)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        want = (i, len(runs), *best, best[2] and 1000 * best[1] // best[2])
        want += (hashlib.sha256("".join("{},{},{}\n".format(*r) for r in runs).encode()).hexdigest(),)
        want += (hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in dropped).encode()).hexdigest(),)
        assert tuple(by_id[i]) == want
    assert queries.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
