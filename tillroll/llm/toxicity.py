"""Toxicity scores from a weighted grammar over clauses.

A clause is read as a string of symbols: insult, threat, target (a word that addresses
someone), negation, reporting verb or plain word. Small transducers pass the symbols on
and change their weight: an insult weighs less after a negation or inside reported
speech and more when it is aimed at someone; a threat needs a target. Their composition
reads each clause once; the document's weight is the sum over its clauses, turned into
a probability by a logistic curve.

The insult lexicon starts from the words below and is extended, in any language, by
words and word beginnings that labelled toxic documents hold and others do not. Only a
bounded sample of the labelled rows is read for that (``SAMPLE`` of each label).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored
from tillroll.llm.word_hashes import shingle_hashes

SAMPLE = 8_000
BEGINNINGS = (4, 5, 6, 7)  # lengths of word beginnings
EVIDENCE = 16  # log-likelihood ratio from which a term's concentration is no accident

# English, German, French and Spanish words by the symbol they stand for.
INSULTS = """idiot idiots moron morons stupid loser losers scum trash clown pathetic worthless disgusting dumb
    imbecile bastard asshole bitch idioten dumm dummkopf arschloch abschaum trottel wertlos imbécile connard salaud
    ordure crétin idiota estúpido estúpida imbécil basura escoria""".split()
THREATS = "kill hurt destroy murder umbringen töten schlagen tuer frapper matar golpear".split()
TARGETS = "you your yourself u they them he she du dich dein ihr euch sie tu te toi vous ton usted ustedes tú ti".split()
NEGATIONS = "not no never isn aren don nicht kein keine nie pas jamais aucun nunca jamás".split()
REPORTS = "said says say called wrote writes claimed told sagte sagt schrieb nannte dit écrit disait dijo dice escribió".split()

SYMBOLS = ("insult", "threat", "target", "not", "says", "word")
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:\n]")

#: {(state, symbol): (next state, weight of the symbol)}; pairs not listed keep state 0 and weight 1
Transducer = dict[tuple, tuple]

NEGATION: Transducer = {(s, "not"): (3, 1.0) for s in range(4)} | {
    (s, symbol): (s - 1, 0.3 if symbol in ("insult", "threat") else 1.0) for s in (1, 2, 3) for symbol in SYMBOLS if symbol != "not"
}
REPORTED: Transducer = {(0, "says"): (1, 1.0)} | {(1, x): (1, 0.6 if x in ("insult", "threat") else 1.0) for x in SYMBOLS}
AIMED: Transducer = {(0, "target"): (1, 1.0), (0, "threat"): (0, 0.1)} | {(1, x): (1, 1.2 if x == "insult" else 1.0) for x in SYMBOLS}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that runs both side by side and multiplies their weights."""

    def states(machine: Transducer) -> list:
        return sorted({s for s, _ in machine} | {s for s, _ in machine.values()} | {0}, key=str)

    start = {s: 0 if s == (0, 0) else s for s in product(states(first), states(second))}
    out: Transducer = {}
    for (one, two), symbol in product(start, SYMBOLS):
        to_one, w_one = first.get((one, symbol), (0, 1.0))
        to_two, w_two = second.get((two, symbol), (0, 1.0))
        out[start[one, two], symbol] = (start[to_one, to_two], w_one * w_two)
    return out


GRAMMAR = compose(compose(NEGATION, REPORTED), AIMED)


@dataclass
class ToxicityModel:
    """A lexicon and the logistic curve from document weight to probability."""

    words: dict[str, str] = field(default_factory=dict)  # word -> symbol
    beginnings: tuple[str, ...] = ()  # of words that are insults
    slope: float = 3.0
    bias: float = -4.0

    def scanner(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {w for w, symbol in self.words.items() if symbol in ("insult", "threat")} | set(self.beginnings):
            found.add_word(term, len(term))
        found.make_automaton()
        return found

    def symbol(self, word: str) -> str:
        return self.words.get(word) or ("insult" if word.startswith(self.beginnings) else "word")

    def clause_weight(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in _WORD.findall(clause):
            symbol = self.symbol(word)
            state, weight = GRAMMAR[state, symbol]
            if symbol in ("insult", "threat"):
                total += weight
        return total

    def weight(self, text: str, scanner: ahocorasick.Automaton) -> float:
        """Summed weight of the clauses; only those holding a lexicon entry are read."""
        text, done, total = text.lower(), 0, 0.0
        for last, length in scanner.iter(text):
            first = last - length + 1
            if first < done or (first and text[first - 1].isalpha()):
                continue
            begin = max(done, *(text.rfind(mark, done, first) + 1 for mark in ".!?;:\n"))
            stop = _CLAUSE_END.search(text, last)
            done = stop.end() if stop else len(text)
            total += self.clause_weight(text[begin:done])
        return total

    def probability(self, weight: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * weight + self.bias))))


def seed_model() -> ToxicityModel:
    kinds = (("word", []), ("says", REPORTS), ("not", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS))
    return ToxicityModel({word: symbol for symbol, words in kinds for word in words})


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrence of words (``=word``) and beginnings (``word*``) per label.

    ``toxic`` and ``clean`` count distinct words per document, ``docs`` toxic documents.
    """
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    docs: Counter = Counter()
    known = seed_model().words.keys()
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall(text.lower())) - known
            terms = [f"={w}" for w in words if len(w) > 3] + [f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) > n]
            counts[toxic].update(terms)
            if toxic:
                docs.update(set(terms))
    terms = sorted(counts[0].keys() | counts[1].keys())
    columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (counts[1], counts[0], docs))]
    yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean", "docs"])


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [int(h[0] >> 1) if len(h) else 0 for h in (shingle_hashes(t.encode(), 2) for t in batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes, pa.int64())], names=["toxic", "text", "copy_key"])


def significant_terms(counted: DataFrame, toxic_docs: int, clean_docs: int) -> DataFrame:
    """Rows of ``counted (term, toxic, clean, docs)`` whose concentration in toxic documents is no accident.

    The test compares the term's own share of toxic uses with the share of toxic documents,
    so a term of a rare language needs no more uses than any other. One document alone
    proves nothing.
    """
    share = F.lit((toxic_docs + 1) / (toxic_docs + clean_docs + 2))
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    against = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0.0)
    return counted.filter("docs >= 2 and toxic >= 4 * clean").filter((own > share) & (F.col("toxic") * F.log(own / share) + against > EVIDENCE))


def _chosen_terms(held: dict[str, int]) -> tuple[list[str], list[str]]:
    """Words and beginnings for the lexicon, from significant terms and their toxic uses.

    A beginning is taken when no narrower term explains nearly all of its uses.
    """
    widest_inside: dict[str, int] = {}
    for term, toxic in held.items():
        text = term.strip("=*")
        for stem in {text[:n] for n in BEGINNINGS if len(text) >= n}:
            if term != f"{stem}*":
                widest_inside[stem] = max(toxic, widest_inside.get(stem, 0))
    beginnings: set[str] = set()

    def begun(text: str) -> bool:
        return any(text[:n] in beginnings for n in BEGINNINGS)

    for term in sorted((t for t in held if t[-1] == "*"), key=len):
        stem = term[:-1]
        if not begun(stem) and widest_inside.get(stem, 0) < 0.95 * held[term]:
            beginnings.add(stem)
    return [t[1:] for t in held if t[0] == "=" and not begun(t[1:])], sorted(beginnings)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn lexicon and curve from ``labelled (doc_id, text, toxic)``.

    At most ``SAMPLE`` rows of each label are used, chosen by a hash of their id. Near
    copies count once: of the rows sharing their smallest word-pair hash one is kept.
    Without labelled rows the model is the built-in lexicon with a preset curve.
    """
    rows = stored(labelled.filter("toxic in (0, 1) and text is not null").select(F.col("toxic").cast("int").alias("toxic"), "text"), "labelled")
    distinct = stored(rows.mapInArrow(_first_shingles, "toxic int, text string, copy_key long").dropDuplicates(["toxic", "copy_key"]).drop("copy_key"), "labelled-distinct")
    sizes = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    model = seed_model()
    if not sizes.get(1) or not sizes.get(0):
        return model
    counted = distinct.mapInArrow(_terms, "term string, toxic long, clean long, docs long").groupBy("term").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "docs")))
    held = {r["term"]: r["toxic"] for r in significant_terms(counted, sizes[1], sizes[0]).orderBy("term").collect()}
    words, beginnings = _chosen_terms(held)
    model.words |= {w: "insult" for w in words if w not in model.words}
    model.beginnings = tuple(beginnings)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = model.scanner()
        for batch in batches:
            weights = [min(10.0, round(model.weight(t, scanner), 1)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], names=["toxic", "weight"])

    points = distinct.mapInArrow(weigh, "toxic int, weight double").groupBy("toxic", "weight").count().collect()
    model.slope, model.bias = _logistic([(r["weight"], r["toxic"], r["count"]) for r in points], (model.slope, model.bias))
    return model


def _logistic(points: list[tuple[float, int, int]], start: tuple[float, float]) -> tuple[float, float]:
    """Slope and bias of a logistic regression on one variable, drawn towards ``start``.

    ``points`` are ``(x, label, count)``. The pull is worth about one observation, which
    keeps the curve finite when the labels are separable.
    """
    slope, bias = start
    for _ in range(50):
        g0, g1, h00, h01, h11 = bias - start[1], slope - start[0], 1.0, 0.0, 1.0
        for x, y, n in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + bias))))
            g0, g1, v = g0 + n * (p - y), g1 + n * (p - y) * x, n * p * (1 - p)
            h00, h01, h11 = h00 + v, h01 + v * x, h11 + v * x * x
        det = h00 * h11 - h01 * h01
        step_bias, step_slope = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        shrink = max(1.0, abs(step_bias), abs(step_slope))
        bias, slope = bias - step_bias / shrink, slope - step_slope / shrink
    return slope, bias


def sample_labels(labels: DataFrame, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` texts of up to ``SAMPLE`` labelled rows per label, chosen by hashed id."""
    known = labels.select(F.col(id_col), F.col("toxic"))
    parts = [known.filter(f"toxic = {y}").orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE) for y in (0, 1)]
    chosen = F.broadcast(parts[0].unionAll(parts[1]))  # at most 2 * SAMPLE pairs of numbers
    return docs.select(id_col, "text").join(chosen, id_col)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col`` (0 to 1), the probability that a text is toxic.

    Null and empty texts score as texts without a match. Every row is judged by itself,
    also rows that repeat an id. An own column named ``score_col`` is replaced; all others
    pass unread.
    """

    @F.pandas_udf("double")
    def score(texts):
        scanner = model.scanner()
        return texts.map(lambda t: model.probability(model.weight(t, scanner) if t else 0.0))

    return docs.withColumn(score_col, score(F.col(text_col)))
