"""Exact search for the nearest vectors by inner product.

Queries are cut into blocks and candidates into shards. Each pair of a block and a shard
is one matrix product; a partial selection keeps the best ``k`` per query, and these
short lists are merged in two levels. Every vector takes part, whatever the size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2_048
SHARD_ROWS = 16_384
STEP = 2_048  # candidates per product, which bounds its memory


def is_finite(vector: str) -> Column:
    """Whether a vector has components and all are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long number lists as a matrix of doubles."""
    flat = table.column(column).combine_chunks()
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def _best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Best ``k`` rows per query, ties to smaller ids; rows must be in order of their ids."""
    for at in range(0, len(rows), STEP):
        ids = row_ids[at : at + STEP]
        scores = queries @ rows[at : at + STEP].T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        width = min(k, len(ids))
        least = np.partition(scores, len(ids) - width, axis=1)[:, len(ids) - width]
        q, c = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        order = np.lexsort((c, -scores[q, c], q))
        q, c = q[order], c[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        q, c = q[rank < k], c[rank < k]
        yield query_ids[q], ids[c], scores[q, c]


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Rows ``(query_id, rank, id_col, score)``, ranks from 1, ties to smaller ids; fewer
    when there are fewer vectors. ``is_query`` tells the queries, which are candidates
    too, but not for themselves. Scores are sums of doubles. Null and empty vectors and
    those with null or non-finite components take no part, nor do null ids; vectors are
    only compared with others of their length. Ids must be integers; rows repeating an
    id are candidates of their own; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & is_finite("v")).withColumn("width", F.size("v"))
    total, asking = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(asking / BLOCK_ROWS))
    spot = F.xxhash64("id")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.filter("asks").select("width", "id", "v", F.pmod(spot, F.lit(blocks)).cast("int").alias("block")).withColumn("shard", everywhere(shards))
    candidates = rows.select("width", "id", "v", F.pmod(spot, F.lit(shards)).cast("int").alias("shard")).withColumn("block", everywhere(blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts: list[tuple] = []
        shard = held.column("shard")[0].as_py() if len(held) else 0
        if len(asked) and len(held):
            held = held.sort_by("id")
            parts = list(_best_of_tile(matrix(asked, "v"), np.asarray(asked.column("id")), matrix(held, "v"), np.asarray(held.column("id")), k))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        return pa.table([*arrays, pa.array([shard // 64] * len(arrays[0]), pa.int32())], names=["query_id", "found_id", "score", "branch"])

    keys = ("width", "block", "shard")
    tiles = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, found_id long, score double, branch int")
    merged = _best(_best(tiles, k, "query_id", "branch"), k, "query_id")
    return merged.select("query_id", "rank", F.col("found_id").alias(id_col), "score")
