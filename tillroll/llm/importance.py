"""Selection of documents that read like a target corpus, by importance resampling.

Words and word pairs are hashed into ``BINS`` bins. Two generative models, bags of such
n-grams, are counted: one over documents known to be good, one over all documents. A
document's log-ratio under the two models, per n-gram so that length does not decide,
is its importance. Adding Gumbel noise and taking the largest sums draws a sample
without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored
from tillroll.llm.word_hashes import mix, word_hashes

BINS = 10_000
EVIDENCE = 100.0  # n-grams that a document's mean log-ratio counts for


def ngram_bins(text: bytes) -> np.ndarray:
    """The bin of every word and every pair of neighbouring words."""
    words = word_hashes(text)
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return (np.concatenate([words, pairs]) % np.uint64(BINS)).astype(np.int64)


def ngram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Occurrences per bin over all ``docs``; one array of ``BINS`` numbers is gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                total += np.bincount(ngram_bins(text.as_py() or b""), minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bin", "n"])

    rows = docs.select(text_col).mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BINS)
    for row in rows:
        out[row["bin"]] = row["n"]
    return out


def _threshold(keys: DataFrame, wanted: int) -> float:
    """The ``wanted``-th largest ``key``, found by narrowing histograms."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while low < high:
        inside = keys.filter(F.col("key").between(low, high))
        if inside.count() <= 10_000:
            return sorted((r["key"] for r in inside.select("key").collect()), reverse=True)[wanted - above - 1]
        step = (high - low) / 1000
        if low + step <= low:
            break
        bins = inside.groupBy(F.floor((F.col("key") - low) / step).alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if above + row["n"] >= wanted:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``log_ratio``, ``key`` and ``kept``.

    ``target`` holds good documents; the ``share`` of ``docs`` with the largest keys is
    kept. The noise depends on the id alone, so reruns agree; rows tied at the border are
    all kept. Null, empty and blank texts have a null ``log_ratio`` and are never kept.
    Other columns are ignored.
    """
    good, every = ngram_counts(target, text_col), ngram_counts(docs, text_col)
    smooth = 1.0
    ratio = np.log((good + smooth) / (good.sum() + smooth * BINS)) - np.log((every + smooth) / (every.sum() + smooth * BINS))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [float(ratio[b].mean()) if len(b) else None for b in (ngram_bins(t.as_py() or b"") for t in batch.column(1).cast(pa.large_binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(means, pa.float64())], names=["id", "log_ratio"])

    # a uniform number strictly between 0 and 1 from the id's hash
    uniform = (F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    noisy = F.col("log_ratio") * EVIDENCE - F.log(-F.log(uniform))
    scored = stored(source.mapInArrow(weigh, f"id {kind}, log_ratio double").withColumn("key", noisy), "importance")
    worded = scored.filter("key is not null").select("key")
    wanted = min(worded.count(), round(share * scored.count()))
    least = _threshold(worded, wanted) if wanted else float("inf")
    return scored.select(F.col("id").alias(id_col), "log_ratio", "key", F.coalesce(F.col("key") >= least, F.lit(False)).alias("kept"))
