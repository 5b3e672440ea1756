"""Language of a text by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector: the product of the first one's vector shifted twice, the second one's shifted
once, and the third one's. The bundle (sum) of these over a text is its profile, and the
bundle over the texts of a language is the language's prototype. Profiles of unrelated
letter sequences are nearly at right angles, so the cosine between a text and a prototype
measures how alike their letter sequences are.

What all languages have in common, the mean of the prototypes, is taken out of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 1024
SAMPLE = 5_000  # documents of each language that a prototype is made from
UNKNOWN = "und"
_SCALE = 1 << 20  # profiles are summed as integers, so the order of rows does not matter
_LETTERS = 21  # bits of a code point


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.bool_, 0x110000)


@cache
def letter_vector(code_point: int) -> np.ndarray:
    """The letter's own random signs; those of 0, which stands between words, as well."""
    return np.random.default_rng([code_point, WIDTH]).integers(0, 2, WIDTH, dtype=np.int8) * np.int8(2) - np.int8(1)


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three lower-case letters or word borders, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.concatenate([[0], np.where(_is_letter()[points], points, 0), [0]])
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique((points[:-2] << 2 * _LETTERS) | (points[1:-1] << _LETTERS) | points[2:], return_counts=True)


class TripleVectors:
    """Bound vectors of letter triples; up to ``limit`` of them are kept."""

    def __init__(self, limit: int = 20_000) -> None:
        self.limit = limit
        self.place: dict[int, int] = {}
        self.rows = np.zeros((1024, WIDTH), np.int8)

    def _bind(self, triple: int) -> np.ndarray:
        mask = (1 << _LETTERS) - 1
        first, second, third = (letter_vector(triple >> shift & mask) for shift in (2 * _LETTERS, _LETTERS, 0))
        return np.roll(first, 2) * np.roll(second, 1) * third

    def profile(self, text: str) -> np.ndarray:
        """Unit vector of a text; zeros if it has no letter."""
        triples, counts = letter_triples(text)
        total = np.zeros(WIDTH, np.float32)
        for at in range(0, len(triples), self.limit):
            part = triples[at : at + self.limit].tolist()
            new = [t for t in part if t not in self.place]
            if len(self.place) + len(new) > self.limit:
                self.place.clear()
                new = part
            while len(self.place) + len(new) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            for triple in new:
                self.place[triple] = row = len(self.place)
                self.rows[row] = self._bind(triple)
            rows = self.rows[[self.place[t] for t in part]]
            total += counts[at : at + self.limit].astype(np.float32) @ rows.astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass
class LanguageModel:
    """Names of the languages and their prototypes, one unit vector a row."""

    names: list[str]
    prototypes: np.ndarray

    def name(self, profile: np.ndarray) -> tuple[str, float]:
        """The closest language and its cosine, 0 at least."""
        if not self.names or not profile.any():
            return UNKNOWN, 0.0
        cosines = self.prototypes @ profile
        best = int(cosines.argmax())
        return self.names[best], float(min(1.0, max(0.0, cosines[best])))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Prototypes of all languages named in ``docs``.

    About ``SAMPLE`` documents of each language are used, chosen by a hash of their id, and
    all of a language that has fewer. Rows without a text or language are left out. Every
    document weighs the same, however long. Without usable rows the model knows no language.
    """
    known = docs.select(F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().select("lang", (F.col("count") / SAMPLE).alias("every"))
    chosen = known.join(F.broadcast(sizes), "lang").filter("pmod(draw, 1000000) * every < 1000000")  # one row per language

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TripleVectors(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                profile = np.rint(vectors.profile(text.as_py()).astype(np.float64) * _SCALE).astype(np.int64)
                sums[lang] = sums.get(lang, 0) + profile
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * WIDTH), pa.array(range(WIDTH)), pa.array(total)], names=["lang", "place", "value"])

    sums = chosen.select("lang", "text").hint("rebalance").mapInArrow(bundle, "lang string, place long, value long")
    rows = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).select("lang", "v.value")
    found = {row["lang"]: np.array(row["value"], np.float64) for row in rows.collect()}
    found = {lang: total / np.linalg.norm(total) for lang, total in sorted(found.items()) if total.any()}
    names, prototypes = list(found), np.array(list(found.values())).reshape(-1, WIDTH)
    if len(names) > 1:
        prototypes = prototypes - prototypes.mean(axis=0)
        prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageModel(names, prototypes.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read. A text that is null or has no letter gets ``UNKNOWN`` and 0.
    Rows that repeat an id, or have none, are judged one by one; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TripleVectors()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                name, score = model.name(vectors.profile(text.as_py() or ""))
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    return source.mapInArrow(judge, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
