"""Personal data and credentials in texts, found by weak supervision.

Four kinds have a fixed form and are always reported: e-mail addresses, IPv4 addresses,
payment card numbers and international phone numbers. Every other stretch with a digit,
and whatever follows the name of a credential field or a word for personal data, is
a candidate on which four labelers vote yes, no or abstain: known forms, a gazetteer
of field names and units, the words before it, and its mixture of letters and digits.
Expectation-maximisation over the vote counts of all documents estimates how reliable
each labeler is and how likely each vote pattern means personal data; a logistic
classifier trained on these likelihoods, which also sees length and share of digits,
decides on the candidates. Counts per pattern are all that leaves the tasks: there are
at most ``3 ** 4 * 16`` patterns, however many documents there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TOKEN_END = re.compile(r"\s|\Z")

YES, NO, ABSTAIN = 1, 2, 0
Span = tuple[int, int, int]  # start, end, number of the kind

# Forms that credentials and official numbers are issued in.
_ISSUED = re.compile(
    r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_\w{30,}|sk-[\w-]{20,}|xox[abp]-[\w-]{10,}|eyJ[\w-]+\.[\w-]+\.[\w-]+"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9a-fA-F]{32,}"
)
_PLAIN_NUMBER = re.compile(r"[#$€£]?[0-9]{1,6}(?:[.,:/-][0-9]{1,4})*%?")
# Names of fields that hold credentials, and words that come before harmless numbers.
_FIELDS = re.compile(r"(?i)(?:passw(?:or)?d|passwd|pwd|secret(?:[ _-]?key)?|token|api[_-]?key|access[_-]?key|private[_-]?key|iban|ssn)\W{0,3}(?:[=:]|$)")
_HARMLESS = re.compile(r"(?i)(?:version|license|licence|page|chapter|section|figure|table|vol|no|copyright|©|cc|by-nc)\W*$")
_PERSONAL = re.compile(r"(?i)(?:password|passwort|contraseña|key|secret|token|iban|ssn|passport|account|konto|cuenta|compte|phone|tel|id)\W*$")

# Such a name or word with what divides it from its value: a quoted one, or all up to the next space.
# Searched in lower case, with a letter first in every branch: that is several times faster.
_WHOLE_WORDS = "iban ssn passport account konto cuenta compte phone tel id".split()
_INTRODUCES = re.compile(
    r"(?:passw(?:or)?d|passwd|pwd|passwort|contraseña|secret|token|key|"
    + "|".join(rf"{word}(?<![^\W_]{word})" for word in _WHOLE_WORDS)
    + r")(?![^\W_])[\"']?(?:\s*(?:=>|:=|[=:])\s*|[^\S\n]+)"
)
_VALUE = re.compile(r"\"[^\"\n]+\"|'[^'\n]+'|\S+")
_ASSIGNED = re.compile(r"[=:]\W*$")


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the four fixed forms, sorted; each kind's matches do not overlap."""
    spans: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, done, 0))
        else:
            done = at + 1
        at = text.find("@", done)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((*m.span(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _lower(text: str) -> str:
    """``text`` in lower case, every character in its old place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, int]]:
    """``(start, end, pattern)`` of further stretches that may be personal data.

    These are tokens with digits outside ``taken``, and introduced values that are not
    part of such a token or of ``taken``.
    """
    numbered = list(_numbered(text, taken))
    yield from numbered
    covered = sorted((s[0], s[1]) for s in [*taken, *numbered])
    at = reach = 0
    for name in _INTRODUCES.finditer(_lower(text)):
        found = _VALUE.match(text, name.end()) if reach <= name.end() else None
        value = found[0].strip("\"'.,;:()[]{}<>") if found else ""
        if value:
            start = name.end() + found[0].index(value)
            end = start + len(value)
            while at < len(covered) and covered[at][0] <= start:
                reach = max(reach, covered[at][1])
                at += 1
            if reach < end:
                before = text[max(0, start - 24) : start]
                yield start, end, _pattern(value, before, introduced=True)
                if _ASSIGNED.search(before):  # in prose the value can be a field name itself
                    reach = end


def _numbered(text: str, taken: list[Span]) -> Iterator[tuple[int, int, int]]:
    """``(start, end, pattern)`` of tokens with digits outside ``taken``."""
    done, busy = 0, iter([*sorted((s[0], s[1]) for s in taken), (len(text) + 1, 0)])
    block = next(busy)
    found = _DIGIT.search(text)
    while found:
        at = found.start()
        while block[0] <= at:
            if at < block[1]:
                at = done = block[1]
                break
            block = next(busy)
        else:
            start = at
            while start > done and not text[start - 1].isspace():
                start -= 1
            end = min(_TOKEN_END.search(text, at).start(), block[0])
            value = text[start:end].strip("\"'.,;:()[]{}<>")
            if len(value) >= 6:
                start += text[start:end].index(value)
                yield start, start + len(value), _pattern(value, text[max(0, start - 24) : start])
            at = done = max(end, at + 1)
        found = _DIGIT.search(text, at)


def _pattern(value: str, before: str, introduced: bool = False) -> int:
    """Votes of the four labelers and two coarse features, as one number.

    A value that was only proposed for the name before it is in a credential field when
    it is assigned to it, since in prose any word can follow such a name.
    """
    name, _, content = ("", "", value) if introduced else value.rpartition("=")
    content = content.strip("\"'")
    prose = introduced and not _ASSIGNED.search(before)
    form = YES if _ISSUED.fullmatch(content) else NO if _PLAIN_NUMBER.fullmatch(content) or (prose and content.isalpha()) else ABSTAIN
    field = YES if not prose and _FIELDS.search(name + "=" if name else before.rstrip()) else ABSTAIN
    context = YES if _PERSONAL.search(before) else NO if _HARMLESS.search(before) else ABSTAIN
    digits = sum(c.isdigit() for c in content)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(content, content[1:], strict=False))
    mixture = YES if changes >= 4 and len(content) >= 12 else NO if changes <= 1 else ABSTAIN
    size = min(3, len(content) // 8)
    share = min(3, 4 * digits // max(1, len(content)))
    return (((((form * 3 + field) * 3 + context) * 3 + mixture) * 4) + size) * 4 + share


def _votes(patterns: np.ndarray) -> np.ndarray:
    votes = patterns // 16
    return np.stack([votes // 27, votes // 9 % 3, votes // 3 % 3, votes % 3], axis=1)


def vote_likelihoods(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for labelers that are independent given the truth.

    Returns the likelihood of personal data for every row of ``votes`` and, per labeler,
    the shares of abstain, yes and no given harmless and given personal data.
    """
    yes, no = (votes == YES).sum(axis=1), (votes == NO).sum(axis=1)
    likely = (yes + 0.5) / (yes + no + 1.0)
    for _ in range(rounds):
        weights = np.stack([(1 - likely) * counts, likely * counts])
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        seen = np.stack([[(weights * (votes[:, j] == v)).sum(axis=1) for v in range(3)] for j in range(votes.shape[1])])
        # a few made-up observations say that labelers are right more often than wrong
        seen = seen + np.array([[2.0, 2.0], [0.5, 4.0], [4.0, 0.5]])
        reliability = seen / seen.sum(axis=1, keepdims=True)
        logs = np.log(prior) + sum(np.log(reliability[j, votes[:, j]]) for j in range(votes.shape[1]))
        likely = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return likely, reliability


def _features(patterns: np.ndarray) -> np.ndarray:
    groups = [*_votes(patterns).T, patterns // 4 % 4, patterns % 4]
    hot = [groups[j][:, None] == np.arange(3 if j < 4 else 4) for j in range(6)]
    return np.concatenate([np.ones((len(patterns), 1)), *hot], axis=1).astype(float)


def _fit_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    mass = counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (mass * (p - likely)) + 1e-3 * weights
        curve = (features * (mass * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_candidate_patterns(docs: DataFrame, text_col: str = "text") -> frozenset[int]:
    """Train on all ``docs``; returns the candidate patterns that mean personal data."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                if text:
                    for _, _, pattern in candidates(text, fixed_spans(text)):
                        seen[pattern] = seen.get(pattern, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["pattern", "n"])

    rows = docs.select(text_col).mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return frozenset()
    patterns, counts = np.array([r["pattern"] for r in rows]), np.array([float(r["n"]) for r in rows])
    likely, _ = vote_likelihoods(_votes(patterns), counts)
    features = _features(patterns)
    score = features @ _fit_classifier(features, likely, counts)
    return frozenset(patterns[score > 0].tolist())


def personal_spans(text: str, accepted: frozenset[int]) -> list[tuple[int, int, int, bool]]:
    """All spans of a text: ``(start, end, kind number, fixed form)``, sorted."""
    fixed = fixed_spans(text)
    more = [(start, end, 4, False) for start, end, pattern in candidates(text, fixed) if pattern in accepted]
    return sorted([(*span, True) for span in fixed] + more, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", accepted: frozenset[int] | None = None) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, ordered by start and kind.

    A span has ``kind`` (see ``KINDS``), ``start``, ``end`` (code points, exclusive) and
    ``fixed`` (found by its form alone). Null and empty texts have none. Rows that repeat
    an id, or have none, get a row each; other columns are ignored.
    """
    accepted = fit_candidate_patterns(docs, text_col) if accepted is None else accepted
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e, "fixed": fixed} for s, e, k, fixed in personal_spans(text.as_py() or "", accepted)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, shape)], names=["id", "spans"])

    found = source.mapInArrow(find, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,fixed:boolean>>")
    return found.withColumnRenamed("id", id_col)


def mask(text: str, accepted: frozenset[int]) -> str:
    """The text with each span replaced by its kind in brackets; overlaps count once."""
    out, done = [], 0
    for start, end, kind, _ in personal_spans(text, accepted):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; null texts stay null."""
    accepted = fit_candidate_patterns(docs, text_col)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: mask(t, accepted) if t else t)

    return docs.withColumn(text_col, masked(F.col(text_col)))
