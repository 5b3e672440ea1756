"""Phrases of each language whose words stand together far more often than by chance.

Documents are cut into chunks of text in one language. In every chunk the frequent words are
ranked by their number of uses, and pairs of neighbours fall into square tiles of these
ranks. A tile with many occurrences, as the most frequent words have, is counted in place by
a dense table that is addressed by the pair itself; all others are sorted and counted as
coordinate lists. To be added up, the counts of a chunk are dealt over parts by their words
or pairs and move in packed blocks, one for each part and chunk.

The frequent pairs are then ranked in the same way, and neighbours of these are the phrases
of three words, and so on: a phrase can only be frequent if the phrases without its first
and without its last word are. Each phrase keeps the counts of its beginnings and of its
ends, so that no phrase is ever looked up by its text.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored, stored_by
from tillroll.llm.word_hashes import word_hashes

CHUNK_WORDS = 1_500_000
TILE = 9  # bits of a rank that address it within a tile
UNKNOWN = "und"

_BREAK = b"."  # stands for every mark that ends a piece; no word can hold it
_MARKS = bytes.maketrans(b",;:!?\n\v\f\r", 9 * _BREAK)


class _Numbers(dict):
    """Numbers words in the order of their first use; 0 is a break."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _packed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Numbers, compressed with the bytes of equal weight together."""
    planes = np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T)
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _unpacked(data: bytes, kind: str = "<i4") -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _block(*columns: np.ndarray) -> bytes:
    """Columns of equal length, the first one in rising order."""
    return _packed(np.concatenate([np.diff(columns[0], prepend=0), *columns[1:]]), "<i8")


def _columns(blocks: pa.ChunkedArray, number: int) -> tuple[list[int], list[np.ndarray]]:
    """The length of each of the ``blocks`` and their ``number`` columns, one block after the other."""
    read = [_unpacked(data, "<i8").reshape(number, -1) for data in blocks.to_pylist()]
    return [r.shape[1] for r in read], [np.concatenate([r[0].cumsum() for r in read]), *(np.concatenate([r[i] for r in read]) for i in range(1, number))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language numbered within their chunk, and how many it has in all."""
    numbers, texts, sizes = defaultdict(lambda: _Numbers({_BREAK: 0})), defaultdict(list), Counter()

    def flush(lang: str) -> pa.RecordBatch:
        places, words = np.concatenate(texts.pop(lang)), [*numbers.pop(lang)][1:]
        del sizes[lang]
        text = zstandard.ZstdCompressor(level=3).compress(b" ".join(words))
        columns = [[lang], [np.count_nonzero(places)], [text], [_packed(places)]]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["lang", "n", "words", "places"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
            words = (text.as_py() or b"").lower().translate(_MARKS).replace(_BREAK, b" . ").split()
            if not words:
                continue
            words.append(_BREAK)
            texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
            sizes[lang] += len(words)
            if sizes[lang] >= CHUNK_WORDS:
                yield flush(lang)
            elif sizes.total() >= 3 * CHUNK_WORDS:
                yield flush(sizes.most_common(1)[0][0])
    for lang in [*texts]:
        yield flush(lang)


_RANKED = "chunk long, known binary, ranks binary"


def _ranked(chunk: pa.Table, ids: np.ndarray) -> pa.Table:
    """The chunk with ``ids`` as ranks by frequency, rows of breaks (-1) cut to one."""
    ids = ids[np.append(True, (ids[1:] >= 0) | (ids[:-1] >= 0))]
    known, place, uses = np.unique(ids, return_inverse=True, return_counts=True)
    uses[known < 0] = 0  # breaks come last
    order = np.argsort(-uses, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rank[known < 0] = -1
    return pa.table({"chunk": chunk["chunk"], "known": [_packed(known[order], "<i8")], "ranks": [_packed(rank[place])]})


def _number_words(chunk: pa.Table, words: pa.Table) -> pa.Table:
    """Frequent words of a chunk as ranks; all other words are breaks."""
    places = _unpacked(chunk["places"][0].as_py())
    ids = np.full(int(places.max()) + 1, -1, np.int64)
    _, (place, found) = _columns(words["named"], 2)
    ids[place + 1] = found
    return _ranked(chunk, ids[places])


def _number_pairs(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
    """Frequent pairs of a chunk as ranks, each where the pair begins."""
    known, ranks = _unpacked(chunk["known"][0].as_py(), "<i8"), _unpacked(chunk["ranks"][0].as_py()).astype(np.int64)
    _, (left, right, ids) = _columns(pairs["named"], 3)
    order = np.argsort(known)
    left, right = (order[np.searchsorted(known[order], side)] for side in (left, right))
    codes = left * len(known) + right
    order = np.argsort(codes)
    codes, ids = codes[order], ids[order]
    here = np.where((ranks[:-1] >= 0) & (ranks[1:] >= 0), ranks[:-1] * len(known) + ranks[1:], -1)
    at = np.minimum(np.searchsorted(codes, here), len(codes) - 1)
    return _ranked(chunk, np.where(codes[at] == here, ids[at], -1))


def _nonempty(number: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """``number`` for chunks with something frequent; others have nothing more to count."""

    def apply(chunk: pa.Table, found: pa.Table) -> pa.Table:
        if chunk.num_rows and found.num_rows:
            return number(chunk, found)
        return pa.table({"chunk": pa.array([], pa.int64()), "known": pa.array([], pa.binary()), "ranks": pa.array([], pa.binary())})

    return apply


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ``(left, right)`` of ranks and how often each occurs."""
    cells, inside = 1 << 2 * TILE, (1 << TILE) - 1
    across = (int(max(left.max(initial=0), right.max(initial=0))) >> TILE) + 1
    tile = (left >> TILE) * across + (right >> TILE)
    address = (left & inside) << TILE | (right & inside)
    tiles, filled = np.unique(tile, return_counts=True)
    codes, counts, sparse = [], [], np.ones(len(tile), np.bool_)
    for dense in tiles[filled >= cells // 8].tolist():
        here = tile == dense
        table = np.bincount(address[here], minlength=cells)
        used = np.flatnonzero(table)
        codes.append(dense * cells + used)
        counts.append(table[used])
        sparse &= ~here
    listed = np.unique(tile[sparse] * cells + address[sparse], return_counts=True)
    code, count = np.concatenate([*codes, listed[0]]), np.concatenate([*counts, listed[1]])
    tile, address = code // cells, code % cells
    return tile // across << TILE | address >> TILE, tile % across << TILE | address & inside, count


def _word_blocks(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words of each chunk with their places and uses, packed by part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, lang, text, places in zip(*batch.columns, strict=True):
                text = zstandard.ZstdDecompressor().decompress(text.as_py())
                part = (word_hashes(text) % np.uint64(parts)).astype(np.int64)
                uses = np.bincount(_unpacked(places.as_py()), minlength=len(part) + 1)[1:]
                order = np.argsort(part, kind="stable")
                words, rows = pa.array(text.split(), pa.binary()).take(pa.array(order)).to_pylist(), []
                for number, low, high in _stretches(part[order]):
                    here = order[low:high]
                    text = zstandard.ZstdCompressor(level=3).compress(b" ".join(words[low:high]))
                    rows.append((number, chunk.as_py(), lang.as_py(), text, _block(here, uses[here])))
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names=["part", "chunk", "lang", "words", "counts"])

    return deal


def _pair_blocks(side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of neighbours in each chunk with their uses, packed by part.

    Parts are the tiles of a square: each holds few left and few right sides, which pack well.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, data in zip(*batch.columns, strict=True):
                known, ranks = _unpacked(ids.as_py(), "<i8"), _unpacked(data.as_py()).astype(np.int64)
                both = (ranks[:-1] >= 0) & (ranks[1:] >= 0)
                left, right, uses = count_pairs(ranks[:-1][both], ranks[1:][both])
                left, right = known[left], known[right]
                part = (left >> 32) % side * side + (right >> 32) % side  # an id begins with its own part
                order = np.lexsort((left, part))
                left, right, uses, rows = left[order], right[order], uses[order], []
                for number, low, high in _stretches(part[order]):
                    rows.append((number, chunk.as_py(), _block(left[low:high], right[low:high], uses[low:high])))
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names=["part", "chunk", "pairs"])

    return deal


def _stretches(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each number of the sorted ``part`` with its first place and the place after its last."""
    numbers, low = np.unique(part, return_index=True)
    return zip(numbers.tolist(), low.tolist(), np.append(low, len(part))[1:].tolist(), strict=True)


def _alike(values: np.ndarray | list[bytes]) -> np.ndarray:
    """Numbers from 0 that equal values share."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _frequent(blocks: pa.Table, sizes: list[int], key: np.ndarray, uses: np.ndarray, least: int, names: list[np.ndarray]) -> tuple[pa.Table, np.ndarray]:
    """What reaches ``least`` uses over all chunks: a row for each, with that sum ``a`` and an ``id``.

    ``key`` tells the counts of a part that belong together. Further rows, with a ``chunk``,
    hold the ``names`` and ids of what is frequent in it. Also returned are the places of
    the counts that stand for the first rows. A chunk has one count of each key, so no key
    is hot however frequent it is.
    """
    total = np.zeros(int(key.max(initial=-1)) + 1, np.int64)
    np.add.at(total, key, uses)
    rows = np.flatnonzero(total[key] >= least)
    shown, first, number = np.unique(key[rows], return_index=True, return_inverse=True)
    part = blocks["part"][0].as_py() << 32
    ends = np.searchsorted(rows, np.cumsum(sizes)).tolist()
    named = [(chunk, _block(*(name[rows[low:high]] for name in names), part | number[low:high])) for chunk, low, high in zip(blocks["chunk"].to_pylist(), [0, *ends], ends, strict=False) if high > low]
    chunks, data = zip(*named, strict=True) if named else ((), ())
    more = pa.nulls(len(shown), pa.int64()), pa.nulls(len(shown), pa.binary())
    table = {
        "chunk": pa.chunked_array([more[0], pa.array(chunks, pa.int64())]),
        "named": pa.chunked_array([more[1], pa.array(data, pa.binary())]),
        "id": pa.chunked_array([pa.array(part | np.arange(len(shown))), pa.nulls(len(chunks), pa.int64())]),
        "a": pa.chunked_array([pa.array(total[shown]), pa.nulls(len(chunks), pa.int64())]),
    }
    return pa.table(table), rows[first]


def _with(table: pa.Table, **columns: pa.Array) -> pa.Table:
    """``table`` with columns that only its first rows have."""
    for name, values in columns.items():
        table = table.append_column(name, pa.chunked_array([values, pa.nulls(len(table) - len(values), values.type)]))
    return table


def _frequent_words(least: int) -> Callable[[pa.Table], pa.Table]:
    def add(blocks: pa.Table) -> pa.Table:
        sizes, (place, uses) = _columns(blocks["counts"], 2)
        words = b" ".join(zstandard.ZstdDecompressor().decompress(text) for text in blocks["words"].to_pylist()).split(b" ")
        block = np.repeat(np.arange(len(sizes)), sizes)
        key = _alike(_alike(blocks["lang"].to_pylist())[block] << 32 | _alike(words))
        found, first = _frequent(blocks, sizes, key, uses, least, [place])
        langs = pa.array(blocks["lang"].to_pylist(), pa.string()).take(pa.array(block[first]))
        return _with(found, lang=langs, word=pa.array([words[i] for i in first.tolist()], pa.binary()).cast(pa.string()))

    return add


def _frequent_pairs(least: int) -> Callable[[pa.Table], pa.Table]:
    def add(blocks: pa.Table) -> pa.Table:
        sizes, (left, right, uses) = _columns(blocks["pairs"], 3)
        key = _alike(_alike(left) << 32 | _alike(right))
        found, first = _frequent(blocks, sizes, key, uses, least, [left, right])
        return _with(found, left=pa.array(left[first]), right=pa.array(right[first]))

    return add


def _lowest_cut(length: int) -> Column:
    """The cut ``(score, cut, l, r)`` with the lowest score; sums of products pass 64 bits."""

    def whole(name: str) -> str:
        return f"cast({name} as decimal(19, 0))"

    cuts = [(cut, f"begins[{cut - 1}]", f"ends[{length - cut - 1}]") for cut in range(1, length)]
    rows = [
        f"named_struct('score', (1000 * {whole('a')} * {whole('n')}) div ({whole(left)} * {whole(right)}), 'cut', {cut}, 'l', {left}, 'r', {right})"
        for cut, left, right in cuts
    ]
    return F.expr(f"array_min(array({', '.join(rows)}))")


def _top_of_each(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language with their ``rank``.

    A large language is first split into parts of about as many rows as all parts return.
    """
    first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = rows.groupBy("lang").agg(F.ceil(F.sqrt(F.count("*") / top)).alias("parts"))
    rows = rows.join(parts, "lang").withColumn("part", F.pmod(F.xxhash64("phrase"), F.col("parts")))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*first))).filter(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*first))).filter(F.col("rank") <= top)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, pieces into
    words at spaces and tabs. A phrase has 2 to ``longest`` words of one piece and occurs
    ``a`` times, ``least`` at least; ``n`` is the number of words of its language. It is cut
    in two where its parts, which occur ``l`` and ``r`` times, explain it best; the score is
    1000 a n / (l r), rounded down. A phrase that never occurs outside a longer one of these
    is left out. Ties go to the more frequent, then to the first by bytes. Rows without a
    language count as ``UNKNOWN``, null and empty texts add nothing, repeated rows count
    each time, and other columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    cut = source.mapInArrow(_chunks, "lang string, n long, words binary, places binary")
    chunks = stored_by(cut.withColumn("chunk", F.monotonically_increasing_id()), "phrase-chunks", "chunk")
    sizes = chunks.groupBy("lang").agg(F.sum("n").alias("n"))

    side = math.isqrt(chunks.count() // 2) + 1  # a part has about as many counts as two chunks

    dealt = chunks.select("chunk", "lang", "words", "places").mapInArrow(_word_blocks(side * side), "part long, chunk long, lang string, words binary, counts binary")
    words = dealt.groupBy("part").applyInArrow(_frequent_words(least), "chunk long, named binary, id long, a long, lang string, word string")
    words = stored(words, "phrase-words")
    levels = [words.filter("chunk is null").select("id", "lang", "a", F.array("word").alias("words"), F.array("a").alias("begins"), F.array("a").alias("ends"))]
    named = words.filter("chunk is not null").select("chunk", "named").groupBy("chunk")
    ranked = chunks.select("chunk", "places").groupBy("chunk").cogroup(named).applyInArrow(_nonempty(_number_words), _RANKED)

    for length in range(2, longest + 1):
        ranked = stored_by(ranked, "phrase-ranks", "chunk")
        dealt = ranked.mapInArrow(_pair_blocks(side), "part long, chunk long, pairs binary")
        pairs = dealt.groupBy("part").applyInArrow(_frequent_pairs(least), "chunk long, named binary, id long, a long, left long, right long")
        pairs = stored(pairs, "phrase-pairs")
        left = levels[-1].select(F.col("id").alias("left"), "lang", F.col("words").alias("front"), "begins")
        right = levels[-1].select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "ends")
        grown = {"words": F.array_append("front", F.col("last")), "begins": F.array_append("begins", F.col("a")), "ends": F.array_append("ends", F.col("a"))}
        longer = pairs.filter("chunk is null").select("id", "left", "right", "a").join(left, "left").join(right, "right")
        levels.append(stored(longer.withColumns(grown).drop("front", "last"), "phrases"))
        if length < longest:
            named = pairs.filter("chunk is not null").select("chunk", "named").groupBy("chunk")
            ranked = ranked.groupBy("chunk").cogroup(named).applyInArrow(_nonempty(_number_pairs), _RANKED)

    scored = []
    for length, phrases in enumerate(levels[1:], 2):
        if length < longest:
            around = levels[length].select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("around"))
            phrases = phrases.join(around.groupBy("id").agg(F.max("around").alias("around")), "id", "left").filter("around is null or around < a")
        scored.append(phrases.join(sizes, "lang").withColumn("best", _lowest_cut(length)).select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"))
    every = scored[0]
    for more in scored[1:]:
        every = every.unionAll(more)
    found = _top_of_each(stored(every, "phrases-scored"), top)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

