"""Near-duplicate vectors within a label, screened by binary codes.

Unit vectors are turned by a random rotation and reduced to the signs of their
coordinates. A stored correction factor, the inner product of a vector with its own
code, makes the inner product with that code an unbiased estimate of the cosine, with an
error bound that holds except for odds of about one in a million. Only pairs whose upper
bound reaches the threshold are computed exactly.

Labels are cut into blocks, and each pair of blocks is one task: its size is bounded
however large a label is. A task returns link counts and a spanning forest of its links
instead of the links, so groups of near copies do not multiply.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, smallest_linked
from tillroll.llm.scratch import stored
from tillroll.llm.top_k import is_finite, matrix

BLOCK_ROWS = 4_096
STEP = 1_024
DEVIATIONS = 5.0


@cache
def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    turned, _ = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return turned


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and their correction factors."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def cosine_bounds(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Upper bounds of the cosines between rotated vectors and coded ones."""
    width = turned.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(width))
    estimate = (turned.astype(np.float32) @ signs.T) / factors.astype(np.float32)
    error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factors**2)) / factors / np.sqrt(max(1, width - 1))
    return estimate + error.astype(np.float32) + np.float32(1e-5)


def _links(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, block: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of one tile with a cosine of at least ``least``.

    With two blocks, only pairs between them; with one, each pair once.
    """
    turned = units @ rotation(units.shape[1])
    first = np.flatnonzero(block == block.min())
    second = np.flatnonzero(block == block.max())
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0, int))]
    for at in range(0, len(first), STEP):
        rows = first[at : at + STEP]
        i, j = np.nonzero(cosine_bounds(turned[rows], codes[second], factors[second]) >= least)
        i, j = rows[i], second[j]
        if block.min() == block.max():
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 100_000):
            x, y = i[part : part + 100_000], j[part : part + 100_000]
            near = np.einsum("ij,ij->i", units[x], units[y]) >= least
            found.append((x[near], y[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label and length are linked when their cosine is at least
    ``cosine``. ``component_id`` is the smallest id reachable over links and ``kept``
    marks that vector. Vectors that are null, empty or zero, hold null or non-finite
    components or have a null label or id are linked with nothing. Ids must be integers;
    rows repeating an id share their links; other columns are ignored.
    """
    every = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).alias("label"))
    usable = every.filter(is_finite("v") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    usable = usable.withColumn("width", F.size("v"))
    kinds = usable.select("id", "v", "label", "width").schema
    label_kind = kinds["label"].dataType.simpleString()

    def encode(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for width in np.unique(batch.column(3)):
                part = table.filter(pc.equal(table["width"], width))
                units = matrix(part, "v")
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                codes, factors = binary_codes(units)
                lists = pa.ListArray.from_arrays(np.arange(len(units) + 1, dtype=np.int32) * int(width), units.ravel())
                packed = pa.array([c.tobytes() for c in codes], pa.binary())
                columns = {"id": part["id"], "v": lists, "label": part["label"], "width": part["width"], "code": packed, "factor": factors}
                yield from pa.table(columns).combine_chunks().to_batches()

    coded = usable.select(F.col("id").cast("long"), "v", "label", "width").mapInArrow(encode, f"id long, v array<double>, label {label_kind}, width int, code binary, factor double")
    sizes = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = coded.join(sizes, ["label", "width"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def link(tile: pa.Table) -> pa.Table:
        ids, block = np.asarray(tile.column("id")), np.asarray(tile.column("block"))
        low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
        codes = np.frombuffer(b"".join(tile.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        if low != high and len(np.unique(block)) < 2:
            a = b = np.zeros(0, int)
        else:
            a, b = _links(matrix(tile, "v"), codes, np.asarray(tile.column("factor")), block, cosine)
        counts, root = np.bincount(np.concatenate([a, b]), minlength=len(ids)), smallest_linked(len(ids), a, b)
        linked = counts > 0
        return pa.table({"id": ids[linked], "links": counts[linked].astype(np.int64), "next": ids[root[linked]]})

    found = stored(tiles.select("label", "width", "low", "high", "block", "id", "v", "code", "factor").groupBy("label", "width", "low", "high").applyInArrow(link, "id long, links long, next long"), "vector-links")
    vertex = F.xxhash64("id")
    roots = connected_components(found.select(vertex.alias("a"), F.xxhash64("next").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links")).withColumn("vertex", vertex).join(roots, "vertex")
    smallest = counts.groupBy("root").agg(F.min("id").alias("component_id"))
    linked = counts.join(smallest, "root").select("id", "n_links", "component_id")
    result = every.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").cast("long").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
