"""Streaming jobs over landings: staging, parsing, order facts, reports and re-delivery dedupe.

Stateless steps (staging a line, parsing a text line) write to Parquet file sinks,
which Structured Streaming commits exactly once per batch. Stateful results are
kept by ``foreachBatch`` in folder stores (see ``sources.daystore`` and
``sources.segments``) whose every write is tied to the batch id, so a batch that
is replayed after a stop recomputes the same result instead of applying twice.

Late lines are never dropped: a line changes the order, day and customer it
belongs to whenever it arrives, because those results are recomputed from the
staged lines of exactly the dates or customers the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import features as feat
from tillroll.operators import landed, reports, staging, star
from tillroll.operators.dedupe import content_hash, landing_day, repeat_rows
from tillroll.operators.selection import split_by_keys
from tillroll.sources.daystore import KeyedVersionStore
from tillroll.sources.segments import SegmentStore
from tillroll.sources.tables import RAW_CONTENT_COLUMNS, RAW_LINE_COLUMNS, RAW_LINE_SCHEMA

STAGED_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, unit_price decimal(38,9), "
    "line_amount decimal(38,9), invoice_ts timestamp_ntz, invoice_date date, customer_id string, "
    "country string, load_ts timestamp"
)
FACT_SCHEMA = (
    "invoice_no string, invoice_date date, customer_id string, country string, distinct_products bigint, "
    "total_items bigint, order_amount decimal(38,9)"
)
FACT_COLUMNS = [f.split(" ")[0] for f in FACT_SCHEMA.split(", ")]
FEATURE_STORE_SCHEMA = (
    "customer_id string, recency_days bigint, total_orders bigint, frequency_12m bigint, "
    "monetary_12m decimal(38,9), lifetime_revenue decimal(38,9), avg_order_value_12m decimal(38,9), "
    "customer_lifetime_days bigint, active_months bigint, is_active_90d bigint, bucket int"
)
DAILY_SCHEMA = "date date, orders bigint, customers bigint, revenue decimal(38,9), aov decimal(38,9)"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process every landed file, then surface errors."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {failure}")


def _batch_tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def stage_lines_stream(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stage streamed raw lines into a Parquet sink; ``load_ts`` is each batch's time."""
    writer = (
        staging.stage_lines(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def parse_landed_stream(
    text: DataFrame, typed_sink: str, quarantine_sink: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Parse streamed landed text into a typed sink and a quarantine sink.

    The two sinks are two queries over the same files, each with its own
    checkpoint, so each is committed exactly once per batch on its own.
    """
    queries = []
    for sink, build, name in [
        (typed_sink, landed.load_raw_csv, "typed"),
        (quarantine_sink, landed.quarantine_landed_records, "quarantine"),
    ]:
        writer = build(text).writeStream.format("parquet").option(
            "checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(sink))
    return queries


class OrderStreamState:
    """Staged lines, the order fact, daily sales and customer features kept current per batch.

    * staged lines: one committed segment per batch, partitioned by invoice date;
    * order fact and daily sales: one version per invoice date, recomputed for the
      dates a batch touches (an order's four keys include its date, so a date's
      orders depend only on that date's lines);
    * customer features: one version per customer bucket, recomputed for the
      customers a batch touches from the order fact.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot_date: dt.date = feat.REFERENCE_SNAPSHOT,
        customer_buckets: int = 64,
        outputs: tuple[str, ...] = ("fact", "daily", "features"),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_date = snapshot_date
        self.buckets = customer_buckets
        self.outputs = outputs
        self.lines = SegmentStore(spark, f"{self.root}/staged_lines", "invoice_date")
        self.fact = KeyedVersionStore(spark, f"{self.root}/fact_orders", "invoice_date", "date")
        self.daily = KeyedVersionStore(spark, f"{self.root}/sales_daily", "date", "date")
        self.features = KeyedVersionStore(spark, f"{self.root}/customer_features", "bucket", "int")

    def _bucket(self, col):
        return F.pmod(F.xxhash64(col), F.lit(self.buckets)).cast("int")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Most lines land soon after their invoice date, so lines of a date lie in few landed files.
        segment = self.lines.append(staging.stage_lines(batch), batch_id, gather=False)
        new_lines = self.lines.read(segments=[segment], schema=STAGED_SCHEMA)
        keys = new_lines.agg(
            F.collect_set("invoice_date").alias("dates"),
            F.collect_set(self._bucket(F.col("customer_id"))).alias("buckets"),
        ).first()
        dates, buckets = list(keys["dates"]), list(keys["buckets"])
        if not dates:
            return
        tag = _batch_tag(batch_id)
        self.fact.write_keys(self._orders_of(dates), tag)
        if "daily" in self.outputs:
            daily = reports.sales_daily(self.fact.read(keys=dates, schema=FACT_SCHEMA))
            self.daily.write_keys(daily, tag)
        if "features" in self.outputs:
            self._update_features(new_lines, buckets, tag)

    def _orders_of(self, dates: list[dt.date]) -> DataFrame:
        """The orders of ``dates``, from all their staged lines.

        Lines move once, to the task of their invoice; grouping alone would move them by
        product and then by order.
        """
        staged = self.lines.read(keys=dates, schema=STAGED_SCHEMA)
        return star.fact_orders(staged.repartition("invoice_date", "invoice_no"))

    def _update_features(self, new_lines: DataFrame, buckets: list[int], tag: str) -> None:
        touched = new_lines.select("customer_id").distinct()
        orders = self.fact.read(schema=FACT_SCHEMA).join(touched, "customer_id", "left_semi")
        fresh = feat.customer_features(orders, self.snapshot_date).withColumn("bucket", self._bucket(F.col("customer_id")))
        old = self.features.read(keys=buckets, schema=FEATURE_STORE_SCHEMA)
        kept = old.join(touched, "customer_id", "left_anti")
        self.features.write_keys(kept.unionByName(fresh), tag)

    def fact_rows(self) -> DataFrame:
        return self.fact.read(schema=FACT_SCHEMA).select(*FACT_COLUMNS)

    def daily_rows(self) -> DataFrame:
        return self.daily.read(schema=DAILY_SCHEMA).select("date", "orders", "customers", "revenue", "aov")

    def feature_rows(self) -> DataFrame:
        return self.features.read(schema=FEATURE_STORE_SCHEMA).select(*feat.FEATURE_COLUMNS)

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


class RedeliveryDedupeState:
    """Streaming removal of re-landed copies, keeping genuine repeats within a landing.

    The state is the lines of every batch with a hash of their content (eight source
    columns), appended and never rewritten. Lines whose content is new and came on a single
    day are emitted as they are. For the others, a batch counts how often each content came
    on each landing day so far and emits the copies by which its largest daily count has
    grown, dated to its first day. Only hashes are shuffled to tell the two apart. A landing
    day may span any number of batches. Emitted rows are never retracted.
    """

    LINES_SCHEMA = f"{RAW_LINE_SCHEMA}, content bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = SegmentStore(spark, f"{self.root}/lines", "ingestion_dt")
        self.output = SegmentStore(spark, f"{self.root}/output", "ingestion_dt")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.committed(batch_id):
            return
        # Landed files hold one day each, so lines of a day lie together already.
        landed_lines = batch.select(*RAW_LINE_COLUMNS, content_hash().alias("content"))
        segment = self.lines.append(landed_lines, batch_id, gather=False)
        new = self.lines.read(segments=[segment], schema=self.LINES_SCHEMA)
        # Only batches before this one count as earlier, so a replayed batch gives the same result.
        earlier = self.lines.read(segments=[s for s in self.lines.segments() if s < segment], schema=self.LINES_SCHEMA)
        known = new.withColumn("earlier", F.lit(False)).unionByName(earlier.withColumn("earlier", F.lit(True)))
        # Everything before this batch counts as one early day, so a content is new if it has no other day.
        day = F.when(F.col("earlier"), F.lit("0000-01-01").cast("date")).otherwise(landing_day())
        days = known.groupBy("content").agg(F.min(day).alias("first"), F.max(day).alias("last"))
        again, once = split_by_keys(known, days.filter("first < last"), "content")
        per_day = again.groupBy(*RAW_CONTENT_COLUMNS, "ingestion_dt").agg(F.count(F.lit(1)).alias("n"), F.count_if("earlier").alias("old"))
        grown = per_day.groupBy(*RAW_CONTENT_COLUMNS).agg(
            (F.max("n") - F.max("old")).alias("copies"), F.min("ingestion_dt").alias("ingestion_dt")
        )
        copies = repeat_rows(grown, "copies").select(*RAW_LINE_COLUMNS).hint("rebalance", "ingestion_dt")
        fresh = once.filter(~F.col("earlier")).select(*RAW_LINE_COLUMNS)
        self.output.append(fresh.unionByName(copies), batch_id, gather=False)

    def rows(self) -> DataFrame:
        return self.output.read(schema=RAW_LINE_SCHEMA).select(*RAW_LINE_COLUMNS)

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
