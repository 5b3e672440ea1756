"""Stretches of a text that repeat the same words over and over, and the text without them.

A run is a longest possible stretch of words that reads the same after its period. All
runs of a document are found in time linear in its length: every run contains a Lyndon
word of the period's length that begins at some position and is the longest one there,
for one of two opposite orders of the words. The longest Lyndon word at a position ends
where the next smaller suffix begins, and two longest common extensions tell how far its
period holds to the right and to the left. Suffix order and extensions come from suffix
trees (Ukkonen) of the words and of their reversal; an extension is the depth of a lowest
common ancestor, which is a range minimum over the tour of the tree.

Trees are built only for stretches in which word sequences recur at all, so ordinary
documents cost one hash pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = -1  # closes a sequence; smaller than every word number
_BASE = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Suffix tree of a list of non-negative integers, built from left to right."""

    def __init__(self, sequence: list[int]) -> None:
        text = [*sequence, _END]
        self.size = size = len(text)
        self.start, self.end, self.children = [0], [0], [{}]  # of the edge to each node; leaves have None
        self.suffix = [-1]  # first position of a leaf's suffix
        link, node, edge, length, pending = [0], 0, 0, 0, 0
        start, end, children = self.start, self.end, self.children

        def add(begin: int, stop: int, below: dict | None) -> int:
            start.append(begin)
            end.append(stop)
            children.append(below)
            link.append(0)
            self.suffix.append(-1)
            return len(start) - 1

        suffixes = 0
        for at, symbol in enumerate(text):
            inner = 0  # an inner node that still lacks its suffix link
            pending += 1
            while pending:
                if not length:
                    edge = at
                down = children[node].get(text[edge])
                if down is None:
                    leaf = children[node][text[edge]] = add(at, size, None)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    span = min(end[down], at + 1) - start[down]
                    if length >= span:
                        node, edge, length = down, edge + span, length - span
                        continue
                    middle = start[down] + length
                    if text[middle] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = children[node][text[edge]] = add(start[down], middle, {text[middle]: down})
                    start[down] = middle
                    leaf = children[split][symbol] = add(at, size, None)
                    if inner:
                        link[inner] = split
                    inner = split
                self.suffix[leaf] = suffixes
                suffixes += 1
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in lexicographic order, and what each has in common with the one before.

        Between two leaves the tour turns at their lowest common ancestor, whose depth is
        the second value. ``descending`` reverses the order of the words, not of the end.
        """
        order, common = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, shared = stack.pop()
            below = self.children[node]
            if below is None:
                order.append(self.suffix[node])
                common.append(shared)
                continue
            depth += self.end[node] - self.start[node]
            symbols = sorted(below, reverse=not descending)
            if descending and symbols[0] == _END:
                symbols = [*symbols[1:], _END]
            stack += [(below[s], depth, depth) for s in symbols]
            stack[-1] = (*stack[-1][:2], shared)
        return np.array(order), np.array(common)


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def common_extensions(ranks: np.ndarray, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and at ``b`` (never equal) have in common.

    Range minima over powers of two; only one level of the table is held at a time.
    """
    low = np.minimum(ranks[a], ranks[b]) + 1
    high = np.maximum(ranks[a], ranks[b]) + 1
    level = np.frexp(high - low)[1] - 1
    out, table = np.zeros(len(a), np.int64), common
    for k in range(int(level.max(initial=-1)) + 1):
        now = level == k
        out[now] = np.minimum(table[low[now]], table[high[now] - (1 << k)])
        table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


def runs_of(words: list[int]) -> np.ndarray:
    """All runs of a sequence as distinct sorted rows ``(start, length, period)``."""
    size = len(words)
    tree = SuffixTree(words)
    order, common = tree.tour()
    ranks = _ranks(order)
    mirror_order, mirror_common = SuffixTree(words[::-1]).tour()
    mirror_ranks = _ranks(mirror_order)
    first, found = np.arange(size), []
    for sorting in (ranks, _ranks(tree.tour(descending=True)[0])):
        rank, smaller = sorting.tolist(), list(range(1, size + 2))
        for at in range(size - 1, -1, -1):
            then = at + 1
            while rank[then] > rank[at]:
                then = smaller[then]
            smaller[at] = then
        after = np.array(smaller[:size])
        period = after - first
        right = common_extensions(ranks, common, first, after)
        left = common_extensions(mirror_ranks, mirror_common, size - first, size - after)
        length = period + right + left
        run = length >= 2 * period
        found.append(np.stack([first - left, length, period], axis=1)[run])
    return np.unique(np.concatenate(found), axis=0)


def recurring_stretches(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Bounds of stretches that hold every run of at least ``shortest`` words.

    A run has at least half its length in words that recur one period later, so each of
    its words lies in some sequence of ``shortest // 2`` words that occurs twice. What is
    outside such sequences is cut away; doing so again within each stretch drops passages
    that are merely quoted elsewhere in the document.
    """
    width = max(1, shortest // 2)
    stretches = [(0, len(words))]
    for _ in range(4):
        inner = []
        for begin, stop in stretches:
            if stop - begin < shortest:
                continue
            part = words[begin:stop].astype(np.uint64) + np.uint64(1)
            count = len(part) - width + 1
            keys = np.zeros(count, np.uint64)
            for i in range(width):
                keys = (keys ^ (keys >> np.uint64(29))) * _BASE + part[i : i + count]
            order = np.argsort(keys, kind="stable")
            equal = keys[order[1:]] == keys[order[:-1]]
            edges = np.zeros(len(part) + 1, np.int64)
            twice = np.zeros(count, np.bool_)
            twice[order[1:][equal]] = twice[order[:-1][equal]] = True
            edges[:count] += twice
            edges[width:] -= twice
            held = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
            turns = np.flatnonzero(np.diff(held)) + begin
            inner += [(a, b) for a, b in turns.reshape(-1, 2).tolist() if b - a >= shortest]
        if inner == stretches:
            break
        stretches = inner
    return stretches


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def document_runs(words: list[bytes], shortest: int) -> np.ndarray:
    """Runs of at least ``shortest`` words as rows ``(start, length, period)``, sorted."""
    numbers = np.fromiter(map(_Numbers().__getitem__, words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for begin, stop in recurring_stretches(numbers, shortest):
        runs = runs_of(numbers[begin:stop].tolist())
        runs = runs[runs[:, 1] >= shortest]
        found.append(runs + np.array([begin, 0, 0]))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def once_each(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that any run repeats after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """One row per document: ``id_col``, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space, counted from 0. ``runs`` lists every
    run of at least ``shortest`` words as ``(start, length, period)`` by start, then
    period; ``collapsed`` is the text with each run cut down to its first period, its
    words joined by single spaces. Null, empty and blank texts have no runs and collapse
    to the empty text. Every row is judged by itself, also rows that repeat an id or have
    none. Other columns are ignored. Nothing is shuffled; a task needs memory for the
    longest recurring stretch of one document, about a kilobyte a word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, parts, texts = [0], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = document_runs(words, shortest)
                parts.append(runs)
                offsets.append(offsets[-1] + len(runs))
                texts.append(b" ".join(once_each(words, runs)))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *parts])
            values = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(_RUNS.value_type))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(find, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
