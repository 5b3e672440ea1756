"""Mixing of document sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a hashed order and seen as one long stream of
words, repeated when the source is taken more than once and cut into blocks of equal
size. The mix is a sequence of slots of one block each. Slot numbers in van der Corput
order (bit-reversed counting) are mapped through the cumulated slot shares of the
sources, so that any stretch of the mix holds the sources close to their targets; a
source's n-th slot takes the n-th block of its stream.

Running totals are formed in hashed buckets first, so a source holding most documents
is never ordered by one task. Only the table with one row per source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
ROW = ("source_no", "bucket", "place", "id", "size", "source_size", "target")  # tells documents apart


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """``sizes (source, source_size)`` with ``source_no`` and ``target``, in words.

    Sources in code-point order, a null source last, get ``weights`` in turn and share
    ``share`` times all words by weight. No target exceeds ``repeats`` times its
    source; what is cut off goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    later, before = fill.rowsBetween(0, Window.unboundedFollowing), fill.rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
        .withColumn("cap", F.col("source_size").cast("double") * repeats)
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(later))
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    )
    # levels only fall after the first source that keeps below its cap, which has the final one
    final = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return rows.select("source", "source_no", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(final * F.col("weight")).alias("target"))


def _with_running_total(df: DataFrame, group: str, bucket: Column, order: list[str], value: str) -> DataFrame:
    """``df`` with ``before``, the total of ``value`` over earlier rows of the group.

    Rows are ordered by ``bucket``, then ``order``; ``place`` numbers them per bucket.
    """
    rows = df.withColumn("bucket", bucket)
    totals = rows.groupBy(group, "bucket").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("skipped"))
    inside = Window.partitionBy(group, "bucket").orderBy(*order)
    return (
        rows.join(totals, [group, "bucket"])
        .withColumn("place", F.row_number().over(inside))
        .withColumn("before", F.col("skipped") + F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("skipped")
    )


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: ``source_no``, ``block``, its ``words`` and ``slot``, the mix order."""
    by_no = Window.orderBy("source_no")
    last = F.sum("slots").over(by_no)
    spans = (
        targets.select("source_no", F.round("target").cast("long").alias("goal"))
        .withColumn("slots", F.ceil(F.col("goal") / block_words))
        .withColumns({"first": last - F.col("slots"), "bits": F.length(F.bin(F.sum("slots").over(Window.partitionBy())))})
        .filter("slots > 0")
    )
    parts = spans.withColumn("at", F.explode(F.expr("sequence(0L, slots - 1, 10000L)"))).repartition("source_no", "at")
    points = parts.withColumn("point", F.explode(F.expr("sequence(first + at, first + least(at + 10000, slots) - 1)")))
    turned = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    slots = points.select("source_no", "goal", "bits", turned.alias("slot"), F.lit(1).alias("one"))
    bucket = F.floor(F.col("slot") * float(BUCKETS) / F.pow(F.lit(2.0), F.col("bits")))
    ranked = _with_running_total(slots, "source_no", bucket, ["slot"], "one")
    words = F.least(F.lit(block_words), F.col("goal") - F.col("before") * block_words)
    return ranked.select("source_no", F.col("before").alias("block"), words.alias("words"), "slot")


def _pieces(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, hashed: tuple[str, ...], weights: tuple[int, ...], share: float, repeats: int, block_words: int
) -> DataFrame:
    """One row per document, pass and block it lies in: ``ROW``, ``pass``, ``begin``, ``taken`` and ``slot``."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    turn = F.xxhash64(*hashed, F.lit(7)).alias("turn")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), turn), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats), "targets")
    slots = slot_schedule(targets, block_words)

    same_source = sized["source"].eqNullSafe(targets["source"])
    placed = sized.join(targets, same_source).select("id", "size", "source_no", "source_size", "target", "turn")
    stream = _with_running_total(placed, "source_no", F.pmod("turn", F.lit(BUCKETS)), ["turn", "id", "size"], "size")

    each_pass = stream.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("pass")).withColumn("begin", F.col("before") + F.col("pass") * F.col("source_size"))
    blocks = F.when(F.col("size") > 0, F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})"))
    pieces = each_pass.withColumn("block", F.explode_outer(blocks))
    start = F.greatest("begin", F.col("block") * block_words)
    end = F.least(F.col("begin") + F.col("size"), F.col("block") * block_words + F.col("words"))
    taken = F.when(F.col("words").isNull(), 0).otherwise(F.greatest(end - start, F.lit(0)))
    return pieces.join(slots, ["source_no", "block"], "left").select(*ROW, "pass", "begin", taken.alias("taken"), F.when(taken > 0, F.col("slot")).alias("slot"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 4096,
) -> DataFrame:
    """How much of every document the mix takes, and where in the mix it starts.

    One row per row of ``docs``: ``id_col``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (of its source, in words), ``taken`` (words taken,
    repeats counted; at most ``repeats`` times its size) and ``first_slot`` (null when
    nothing is taken). Repeated and null ids are documents of their own; a null source
    is a source; other columns are ignored. The order depends on ids only, so reruns agree.
    """
    return (
        _pieces(docs, id_col, text_col, source_col, (id_col,), weights, share, repeats, block_words)
        .groupBy(*ROW)
        .agg(F.sum("taken").alias("taken"), F.min("slot").alias("first_slot"))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "first_slot")
    )


def mix_passes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    hashed: tuple[str, ...] | None = None,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 4096,
) -> DataFrame:
    """Where in the mix each document stands, one row per time that it is taken.

    ``id_col``, ``size``, ``taken`` (words taken in this pass over the source), ``slot``
    and ``begin``; rows sorted by ``slot`` and ``begin`` are the mix. Documents are dealt
    by a hash of the columns ``hashed``, ``id_col`` if not given.
    """
    return (
        _pieces(docs, id_col, text_col, source_col, hashed or (id_col,), weights, share, repeats, block_words)
        .filter("taken > 0")
        .groupBy(*ROW, "pass", "begin")
        .agg(F.sum("taken").alias("taken"), F.min("slot").alias("slot"))
        .select(F.col("id").alias(id_col), "size", "taken", "slot", "begin")
    )
