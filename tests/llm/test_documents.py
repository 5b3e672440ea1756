"""Document operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from shuffles import moved_rows
from tokenizers import Tokenizer

from tillroll.llm import importance, mixing, near_duplicates, packing, personal_data, toxicity
from tillroll.llm.near_duplicates import COLLISIONS, _signature, near_duplicate_components

DOCS = "doc_id long, text string, source string, score string"


def words(rng, n):
    return " ".join(rng.choices([f"w{i}" for i in range(3000)], k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies in a chain, nulls, blanks, a long text, repeated rows."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "one", "one two", words(rng, 30_000)]
    for _ in range(8):
        base = words(rng, 120).split(" ")
        texts += [" ".join(base)] * 2
        for _ in range(12):
            base = list(base)
            base[rng.randrange(len(base))] = f"new{rng.random()}"
            texts.append(" ".join(base).upper())
    rows = [(i, t, [None, "a", "b", "é"][i % 4], "kept aside") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None)], DOCS)


def shingles(text, n=2):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(parts[i : i + n]) for i in range(max(1, len(parts) - n + 1))} if parts else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                both = len(rows[a] & rows[b])
                if rows[a] and rows[b] and 100 * both >= 80 * len(rows[a] | rows[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = near_duplicate_components(docs, words=2).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in rows.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_near_duplicates_leave_texts_in_place(spark, docs, monkeypatch):
    moved, store = {}, near_duplicates.stored

    def noted(df, name):
        moved[name] = moved_rows(df)
        return store(df, name)

    monkeypatch.setattr(near_duplicates, "stored", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        near_duplicate_components(docs, words=2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert moved["shingle-sets"] == 0
    assert moved["postings"] > 0


def test_packed_pieces_give_back_every_document(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, capacity=256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    texts = collections.Counter((r.doc_id, r.text or "") for r in docs.collect())
    for (doc, text), copies in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        parts = sorted(by_doc[doc], key=lambda p: p.start)
        assert sum(p.length for p in parts) == copies * len(ids) // 4
        assert all(ids[4 * p.start : 4 * (p.start + p.length)] == p.tokens and p.doc_tokens == len(ids) // 4 for p in parts)
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1].tolist()]
        total = sum(p.length for p in parts)
        assert total == 256 or total.bit_count() == 1


def test_closest_lengths_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(0, 9))]
        capacity = rng.randint(1, 90)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= capacity}
        chosen = packing.closest_lengths(collections.Counter(lengths), capacity)
        assert sum(chosen) == max(sums) and not collections.Counter(chosen) - collections.Counter(lengths)


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs, block_words=100).collect()
    assert len(rows) == docs.count()
    by_target = collections.defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_target[r.target, r.source_size] += r.taken
    assert all(abs(taken - target) <= 1 for (target, _), taken in by_target.items())
    assert sum(t for t, _ in by_target) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = mixing.mix_sources(docs.repartition(5), block_words=100).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


# Made up for the test: addresses, numbers and credentials that belong to nobody.
PERSONAL = """write to a.b@c.example.org, x@y or @z.w.v; 10.0.0.256 and 1.2.3.4.5.6.7.8 are hosts
card 4539 1488 0343 6467, not 4539 1488 0343 6468; call +1 (456) 555-2186 or +12 3.
user@@mail.example.com 0001.02.3.4 a_b@c.d_e@f.gh token = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2" version 2.0"""


def test_fixed_forms_equal_plain_expressions():
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def plain(text):
        spans = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
        for kind, form, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                    spans.append((*m.span(), kind))
        return sorted(spans, key=lambda s: (s[0], s[2]))

    assert len(plain(PERSONAL)) >= 7
    rng = random.Random(1)
    for text in [PERSONAL, *("".join(rng.choices("a1.@-+ (9_%", k=60)) for _ in range(3000))]:
        assert personal_data.fixed_spans(text) == plain(text)


def test_personal_data_of_odd_rows(spark, docs):
    rows = spark.createDataFrame([(1, PERSONAL), (2, None), (3, ""), (4, "é " * 50_000 + "a@b.cd")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    assert not found[2] and not found[3]
    assert [(s.kind, s.start, s.end) for s in found[4]] == [("email", 100_000, 100_006)]
    assert {s.kind for s in found[1]} >= {"email", "ip", "card", "phone"}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[2] is None and "a.b@c" not in masked[1] and "[email]" in masked[4]
    assert personal_data.find_personal_data(docs.filter("false")).count() == 0


# Made up for the test: none of these opens anything.
CREDENTIALS = ['password = "correct-horse-battery"', '{"password": "open sesame please", "port": 1}', "the secret key: swordfish", "DB_PASSWORD=opensesame"]
PROSE = ["the secret ingredient of key features", "a phone number and a passport office", "an account holder with a token gesture"]


def test_credentials_without_digits_are_masked(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(20 * [*CREDENTIALS, *PROSE])], "doc_id long, text string")
    masked = {r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked == {'password = "[secret]"', '{"password": "[secret]", "port": 1}', "the secret key: [secret]", "DB_PASSWORD=[secret]", *PROSE}


def test_votes_see_the_whole_candidate():
    """A made-up key whose digits come late is voted on like one whose digits come first."""
    letters, mixed = "abcdefgh" * 8, "a1b2c3d4" * 8
    late, early = ([p for _, _, p in personal_data.candidates(t, [])] for t in (letters + mixed, mixed + letters))
    assert late == early


def test_toxicity_learns_words_it_did_not_know(spark):
    """Made-up insults in a made-up language, held-out documents scored."""
    rng = random.Random(2)

    def text(toxic):
        parts = words(rng, 60).replace("1", "a").translate(str.maketrans("0123456789", "bcdefghijk")).split(" ")
        for _ in range(4 * toxic):
            parts[rng.randrange(60)] = "zzgrump" + rng.choice("abcdefgh")
        return " ".join(parts)

    rows = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows.filter("doc_id < 500"))
    held_out = toxicity.score_toxicity(rows.filter("doc_id >= 500"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in held_out) >= 0.97 * len(held_out)


def test_toxicity_learns_insults_of_a_rare_language(spark):
    """Made-up insults, one of them in a language that has under 1% of the toxic documents."""
    rng = random.Random(6)

    def text(insult):
        parts = ["".join(rng.choices("abcdefghijk", k=5)) for _ in range(12)]
        return " ".join([*parts, *[insult] * 3, *parts[:2]])

    rows = [(text("zzgrump"), 1) for _ in range(2980)] + [(text("qqvolt"), 1) for _ in range(20)] + [(text("plain"), 0) for _ in range(9000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.symbol("zzgrump") == model.symbol("qqvolt") == "insult"
    assert model.symbol("plain") == "word"


def test_toxicity_reads_clauses(spark):
    model = toxicity.seed_model()
    scan = model.scanner()
    plain, denied, aimed = (model.weight(t, scan) for t in ("what an idiot.", "he is not an idiot.", "you idiot."))
    assert denied < plain < aimed
    assert model.weight("She said he is an idiot", scan) < aimed and model.weight("kill the process", scan) < 0.5
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "You stupid worthless idiot.")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows.selectExpr("*", "1 as toxic").filter("false"))).collect()}
    assert scores[1] == scores[2] < 0.1 and scores[3] > 0.7


def test_importance_prefers_the_target(spark):
    rng = random.Random(4)
    good, bad = [f"g{i}" for i in range(200)], [f"b{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=80))) for i in range(400)] + [(1000, None), (1001, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample(docs, docs.filter("doc_id % 2 = 1 and doc_id < 200"), 0.25).collect()
    kept = [r.doc_id for r in found if r.kept]
    assert len(found) == 402 and len(kept) == round(0.25 * 402)
    assert sum(i % 2 for i in kept) >= 0.95 * len(kept)


def test_only_similar_sets_collide_often():
    """Sets at the similarity asked for are always confirmed, those that share a third are not."""
    rng = np.random.default_rng(8)
    for _ in range(300):
        common, own = rng.integers(0, 2**63, 800).astype(np.uint64), rng.integers(0, 2**63, (2, 800)).astype(np.uint64)
        for extra, enough in ((100, True), (800, False)):
            a, b = (np.frombuffer(_signature(np.concatenate([common, own[i, :extra]]))[1], np.uint8) for i in (0, 1))
            assert ((a == b).sum() >= COLLISIONS) == enough
