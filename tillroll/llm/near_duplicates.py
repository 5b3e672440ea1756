"""Near-duplicate documents by MinHash signatures and an inverted join.

Each document's set of word shingles is summarised by ``MINIMA`` minimum hashes. Two sets
of Jaccard similarity s agree in each with probability s. Documents are posted under every
coordinate-value pair, a coordinate being ``ROWS`` of the minima. A pair worth checking
meets in at least ``MATCHES`` postings, so each document may leave out its ``MATCHES - 1``
longest ones (prefix merging). For pairs that meet, collisions are counted over all minima:
not by merging the long postings but by skipping to the two documents' own values, of which
a byte each is kept. Only pairs with ``COLLISIONS`` or more are confirmed, on their full
sets. At similarity 0.8 the odds of missing a pair are about one in a million.

Two merges find the links:

1. every document of a posting is compared with one leader of that posting, which
   joins groups of thousands of near copies without forming their pairs;
2. leaders whose documents already form one component are skipped; for the others,
   collisions are counted between documents outside the largest component and all
   documents of that leader, in tiles of bounded size. Full sets are fetched only for
   documents with enough collisions across components; what comes back is a spanning
   forest of the links found.

Documents that share a posting share its leader, so no pair of different components goes
unchecked and components equal those of the complete link graph. Pairs inside a
component are never formed, and pairs without a link never leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, smallest_linked
from tillroll.llm.scratch import stored
from tillroll.llm.word_hashes import mix, shingle_hashes
from tillroll.operators.selection import split_by_keys

COORDINATES = 32
ROWS = 4
MINIMA = COORDINATES * ROWS
MATCHES = 2
COLLISIONS = 78  # of 128; two sets of similarity 0.8 have 102 on average, and fewer than 78 about never
TILE_ROWS = 1_024


def _hash_family(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20240229)
    draw = rng.integers(0, 2**32, (2, size), dtype=np.uint64).astype(np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """One 64-bit key per coordinate, which also tells the coordinate's number, and a byte of each minimum."""
    scale, shift = _hash_family(MINIMA)
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        low = np.minimum(low, (folded[at : at + 2048, None] * scale + shift).min(axis=0))
    keys = np.arange(COORDINATES, dtype=np.uint64)
    for row in low.astype(np.uint64).reshape(COORDINATES, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64), (mix(low.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes()


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal shingle sets share."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column(1).cast(pa.large_binary()):
        yield text.as_py() or b""


def shingle_signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(id, n_shingles, set_id, postings, sketch)`` per row; all but the first two null without words."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_ids, signatures = [], [], []
            for text in _texts(batch):
                shingles = shingle_hashes(text, words)
                sizes.append(len(shingles))
                set_ids.append(_set_id(shingles) if len(shingles) else None)
                signatures.append(_signature(shingles) if len(shingles) else (None, None))
            postings, sketches = zip(*signatures, strict=True) if signatures else ((), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()), pa.array(postings, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_id", "postings", "sketch"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(summarise, f"id {kind}, n_shingles long, set_id long, postings array<long>, sketch binary")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(set_id, shingles)`` of ``docs (id, text)``, shingles as 64-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for s in (shingle_hashes(text, words) for text in _texts(batch)) if len(s)]
            for at in range(0, len(found), 500):
                part = found[at : at + 500]
                columns = [pa.array([_set_id(s) for s in part], pa.int64()), pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles"])

    return docs.mapInArrow(collect, "set_id long, shingles array<long>")


def _minima(sketches: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, MINIMA)


def _colliding(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that agree in at least ``COLLISIONS`` minima."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (_minima(batch.column(2)) == _minima(batch.column(3))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(same >= COLLISIONS))

    left, right = (sketches.select(F.col("set_id").alias(side), F.col("sketch").alias(f"{side}_sketch")) for side in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_sketch", "b_sketch").mapInArrow(count, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have the similarity asked for."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    total = F.size("a_set") + F.size("b_set")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), total.alias("total"))
        .filter(f"100 * shared >= {percent} * (total - shared)")
        .select("a", "b")
    )


def _similar_sets(a: pa.ChunkedArray, b: pa.ChunkedArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of similar sets, by products of 0/1 matrices over shared shingles."""
    sizes = [np.array([len(x) for x in side.to_numpy()]) for side in (a, b)]
    split = sizes[0].sum()
    values = np.concatenate([np.asarray(side.combine_chunks().flatten()) for side in (a, b)])
    rows = np.concatenate([np.repeat(np.arange(len(n)), n) for n in sizes])
    _, column, held = np.unique(values, return_inverse=True, return_counts=True)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
    sides = []
    for part in (slice(0, split), slice(split, None)):
        order = np.argsort(column[part], kind="stable")
        sides.append((column[part][order], rows[part][order]))
    shared = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        blocks = []
        for (columns, owners), n in zip(sides, sizes, strict=True):
            low, high = np.searchsorted(columns, [at, at + 4096])
            block = np.zeros((len(n), 4096), np.float32)
            block[owners[low:high], columns[low:high] - at] = 1
            blocks.append(block)
        shared += blocks[0] @ blocks[1].T
    return np.nonzero(100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared))


def _links_outside(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between components, of ``members (leader, set_id, root)``."""
    hubs = (
        members.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(F.max(F.struct("count", "root")).alias("top"), F.sum("count").alias("all"), F.count("*").alias("roots"))
        .filter("roots > 1")
        .select("leader", F.col("top.root").alias("hub"), F.ceil(F.col("all") / TILE_ROWS).alias("n_all"), F.ceil((F.col("all") - F.col("top.count")) / TILE_ROWS).alias("n_out"))
    )
    rows = members.join(hubs, "leader").withColumn("spot", F.xxhash64("set_id"))
    outside = rows.filter("root <> hub").select("leader", "set_id", "root", F.lit(True).alias("out"), F.expr("pmod(spot, n_out)").alias("i"), F.explode(F.expr("sequence(0L, n_all - 1)")).alias("j"))
    every = rows.select("leader", "set_id", "root", F.lit(False).alias("out"), F.explode(F.expr("sequence(0L, n_out - 1)")).alias("i"), F.expr("pmod(spot, n_all)").alias("j"))

    def collide(tile: pa.Table) -> pa.Table:
        """The rows of a tile that have enough collisions with a row of another component."""
        out, minima, root = tile["out"].to_numpy(), _minima(tile["sketch"]), tile["root"].to_numpy()
        first, second = np.flatnonzero(out), np.flatnonzero(~out)
        same = np.zeros((len(first), len(second)), np.uint8)
        for a, b in zip(minima[first].T, minima[second].T, strict=True):
            same += a[:, None] == b
        near = (same >= COLLISIONS) & (root[first][:, None] != root[second])
        rows = np.concatenate([first[near.any(axis=1)], second[near.any(axis=0)]])
        return tile.select(["leader", "i", "j", "set_id", "out"]).take(rows)

    def compare(tile: pa.Table) -> pa.Table:
        out = tile["out"].to_numpy()
        first, second = tile.filter(pa.array(out)), tile.filter(pa.array(~out))
        a = b = np.zeros(0, int)
        if len(first) and len(second):
            a, b = _similar_sets(first["shingles"], second["shingles"], percent)
        ids, point = np.unique(np.concatenate([first["set_id"].to_numpy(), second["set_id"].to_numpy()]), return_inverse=True)
        root = smallest_linked(len(ids), point[a], point[len(first) + b])
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    tile = ["leader", "i", "j"]
    posted = outside.unionAll(every).join(sketches, "set_id").select(*tile, "set_id", "root", "out", "sketch")
    near = stored(posted.groupBy(*tile).applyInArrow(collide, "leader long, i long, j long, set_id long, out boolean"), "colliding")
    return near.join(sets, "set_id").select(*tile, "set_id", "out", "shingles").groupBy(*tile).applyInArrow(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that document. Null, empty and blank texts are linked with nothing.
    Rows that repeat an id each get a row; rows with a null id get a null component
    and are kept. Other columns of ``docs`` are ignored.
    """
    signatures = stored(shingle_signatures(docs, id_col, text_col, words), "signatures")
    sets = signatures.filter("set_id is not null")
    distinct = sets.groupBy("set_id").agg(F.first("postings").alias("postings"))
    # moved once, for the lists as well as for their join
    posted = distinct.select("set_id", F.explode("postings").alias("posting")).repartition("posting")

    # the smallest set_id ^ posting picks another leader per posting and can be undone
    scrambled = F.col("set_id").bitwiseXOR(F.col("posting"))
    lists = posted.groupBy("posting").agg(F.count("*").alias("length"), F.min(scrambled).alias("lead")).filter("length > 1")
    longest_first = Window.partitionBy("set_id").orderBy(F.desc("length"), "posting")
    shared = stored(
        posted.join(lists, "posting")
        .withColumn("place", F.row_number().over(longest_first))
        .filter(F.col("place") >= MATCHES)
        .select("set_id", F.col("lead").bitwiseXOR(F.col("posting")).alias("leader")),
        "postings",
    )
    met = sets.groupBy("set_id").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")).join(shared, "set_id", "left_semi")
    met = stored(met, "sketches")
    sketches = met.select("set_id", "sketch")
    led = shared.filter("set_id <> leader").select(F.least("leader", "set_id").alias("a"), F.greatest("leader", "set_id").alias("b")).distinct()
    first = stored(_colliding(led, sketches), "leader-pairs")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted, _ = split_by_keys(source, met, "id")
    shingles = stored(_shingle_sets(wanted, words), "shingle-sets")
    links = stored(_confirmed(first, shingles, percent), "links")
    reached = connected_components(links)

    members = shared.select("leader", "set_id").distinct().join(reached.withColumnRenamed("vertex", "set_id"), "set_id", "left")
    members = stored(members.select("leader", "set_id", F.coalesce("root", "set_id").alias("root")), "leader-members")
    more = stored(_links_outside(members, sketches, shingles, percent), "more-links")
    roots = connected_components(links.unionAll(more)).withColumnRenamed("vertex", "set_id")

    found = signatures.select("id", "n_shingles", "set_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = found.filter("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return (
        found.join(smallest, "root", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
