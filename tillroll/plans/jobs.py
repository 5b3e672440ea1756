"""Multi-step jobs that write warehouse tables: star schema, daily and incremental refresh.

Every step writes its result as a table and the next step reads that table, so
each stage of the lineage is computed once and a restart never depends on a
half-finished step: tables are replaced by new versions (see ``sources.catalog``),
so a job that stops part way leaves the previous versions current and a rerun
rebuilds the same content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, money_sum
from tillroll.operators import features as feat
from tillroll.operators import quality, reports, staging, star
from tillroll.operators.landed import latest_landings
from tillroll.plans.features import REFERENCE_SNAPSHOT
from tillroll.plans.landing import load_landed_text
from tillroll.plans.reporting import SALES_DAILY_VIEW_SQL, TOP_PRODUCTS_VIEW_SQL
from tillroll.plans.modelling import train_evaluate_score_on
from tillroll.sources.catalog import Warehouse, new_version
from tillroll.sources.daystore import KeyedVersionStore
from tillroll.sources.landing import land_files, read_landing
from tillroll.sources.segments import SegmentStore
from tillroll.sources.tables import all_landings, invoice_lines
from tillroll.streaming.jobs import FACT_COLUMNS, FACT_SCHEMA, STAGED_SCHEMA


def publish_star_schema(wh: Warehouse, raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Stage once, write three dimensions and two facts, publish the two report views."""
    stg = wh.replace_table(staging.stage_lines(raw, load_ts), "stg_online_retail")
    wh.replace_table(quality.staging_profile(stg), "stg_profile")
    wh.replace_table(quality.staging_violations(stg), "stg_violations")
    wh.replace_table(star.dim_customer(stg), "dim_customer")
    wh.replace_table(star.dim_product(stg), "dim_product")
    wh.replace_table(star.dim_date(stg), "dim_date")
    wh.replace_table(star.fact_order_items(stg), "fact_order_items")
    wh.replace_table(star.fact_orders(stg), "fact_orders")
    db = f"`{wh.database}`"
    wh.publish_view("vw_top_products", TOP_PRODUCTS_VIEW_SQL.format(db=db))
    return wh.publish_view("vw_sales_daily", SALES_DAILY_VIEW_SQL.format(db=db))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The hand-run modelling job; returns the rows of the published daily-sales view."""
    return publish_star_schema(Warehouse(spark), invoice_lines(spark, root))


def refresh_until(wh: Warehouse, lines: DataFrame, run_date: dt.date | None,
                  snapshot_date: dt.date = REFERENCE_SNAPSHOT,
                  load_ts: dt.datetime | None = None) -> DataFrame:
    """Daily full rebuild: raw extract up to D, staged lines, order fact, six-column features."""
    raw = wh.replace_table(staging.lines_landed_until(lines, run_date), "raw_online_retail")
    return _refresh_features(wh, raw, snapshot_date, load_ts)


def _refresh_features(wh: Warehouse, raw: DataFrame, snapshot_date: dt.date, load_ts: dt.datetime | None) -> DataFrame:
    stg = wh.replace_table(staging.stage_lines(raw, load_ts), "stg_online_retail")
    orders = wh.replace_table(star.fact_orders(stg), "fact_orders")
    return wh.replace_table(feat.customer_features_core(orders, snapshot_date), "features_customer_core")


def refresh_from_files(wh: Warehouse, text: DataFrame, landing: str, run_date: dt.date | None = None,
                       snapshot_date: dt.date = REFERENCE_SNAPSHOT,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """The daily flow from extract files to customer features, for landings up to ``run_date``.

    The files are added to the ``landing`` area on their days, the latest landing of each extract is loaded into
    the raw table with unusable lines set aside, and the tables after it are rebuilt.
    """
    land_files(text, landing)
    raw = load_landed_text(wh, latest_landings(read_landing(wh.spark, landing), run_date))
    return _refresh_features(wh, raw, snapshot_date, load_ts)


def landed_files_to_features(spark: SparkSession, root: str) -> DataFrame:
    """Customer features from every landed extract, corrected extracts replacing earlier ones."""
    wh = Warehouse(spark)
    return refresh_from_files(wh, all_landings(spark, root), f"{wh.root}/landings/{new_version()}")


def daily_refresh(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Daily full rebuild over the lines landed up to ``run_date`` (all lines by default)."""
    return refresh_until(Warehouse(spark), invoice_lines(spark, root), run_date)


def full_refresh_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Daily refresh carried through to retraining and rescoring every customer."""
    wh = Warehouse(spark)
    refresh_until(wh, invoice_lines(spark, root), None)
    features = wh.replace_table(feat.customer_features(wh.table("fact_orders"), REFERENCE_SNAPSHOT),
                                "features_customer_snapshot")
    return train_evaluate_score_on(spark, wh, features)


class IncrementalOrders:
    """Staged lines and the order fact, brought forward by reading new landings only.

    Both are stored by invoice date. A run for D after a run for D0 stages the lines with
    D0 < ingestion_dt <= D, appends them, and recomputes the orders of the invoice dates
    they fall on from all staged lines of those dates; an order's keys include its date,
    so other dates stay as they are. Work therefore grows with the new lines and the
    dates they touch, not with the history. The new version of the touched dates commits
    the run: what a run that stopped before left behind is never read.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.staged = SegmentStore(spark, f"{self.root}/staged_lines", "invoice_date")
        self.orders = KeyedVersionStore(spark, f"{self.root}/fact_orders", "invoice_date", "date")

    def _runs(self) -> list[tuple[dt.date, int]]:
        """Run date and number of every completed run."""
        parts = [version.split("_") for version in self.orders.versions()]
        return [(dt.date.fromisoformat(day), int(number)) for day, number, *_ in parts]

    def last_run(self) -> dt.date | None:
        """Run date of the newest completed run, None before the first."""
        return max((day for day, _ in self._runs()), default=None)

    def fact(self) -> DataFrame:
        return self.orders.read(schema=FACT_SCHEMA).select(*FACT_COLUMNS)

    def run(self, lines: DataFrame, run_date: dt.date, load_ts: dt.datetime | None = None) -> DataFrame:
        """Bring the order fact up to ``run_date``; a run for a date already reached is a no-op."""
        last = self.last_run()
        if last is not None and run_date <= last:
            return self.fact()
        new = lines.filter(F.col("ingestion_dt") <= F.lit(run_date))
        if last is not None:
            new = new.filter(F.col("ingestion_dt") > F.lit(last))
        number = len(self.staged.segments())
        segment = self.staged.append(staging.stage_lines(new, load_ts), number)
        dates = [dt.date.fromisoformat(folder.split("=", 1)[1]) for folder in self.staged.key_dirs(segment)]
        known = [self.staged.segment_of(earlier) for _, earlier in self._runs()]
        touched = self.staged.read(dates, [*known, segment], STAGED_SCHEMA)
        self.orders.write_keys(star.fact_orders(touched), f"{run_date.isoformat()}_{number}")
        return self.fact()


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the order fact in two runs: a first full build up to the middle landing day,
    then an incremental run up to the last one that reads only the newer landings."""
    lines = invoice_lines(spark, root)
    bounds = lines.agg(F.min("ingestion_dt").alias("lo"), F.max("ingestion_dt").alias("hi")).first()
    state = IncrementalOrders(spark, f"{Warehouse(spark).root}/incremental/{new_version()}")
    if bounds["lo"] is None:
        return star.fact_orders(staging.stage_lines(lines))
    middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    state.run(lines, middle)
    return state.run(lines, bounds["hi"])


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue of every relation built from the lines, and whether it matches staging.

    Staged lines and the order fact are written once; every relation is built from them.
    """
    wh = Warehouse(spark)
    stg = wh.replace_table(staging.stage_lines(invoice_lines(spark, root)), "stg_online_retail")
    orders = wh.replace_table(star.fact_orders(stg), "fact_orders")
    parts = [
        ("stage_lines", stg.select(F.col("line_amount").alias("v"))),
        ("fact_order_items", star.fact_order_items(stg).select(F.col("line_amount").alias("v"))),
        ("fact_orders", orders.select(F.col("order_amount").alias("v"))),
        ("dim_customer", star.dim_customer(stg).select(F.col("lifetime_revenue").alias("v"))),
        ("sales_daily", reports.sales_daily(orders).select(F.col("revenue").alias("v"))),
        ("top_products", reports.product_sales(stg).select(F.col("revenue").alias("v"))),
        ("customer_features", feat.customer_features(orders).select(F.col("lifetime_revenue").alias("v"))),
    ]
    sums = None
    for name, df in parts:
        one = df.agg(money_sum(F.col("v")).alias("revenue")).select(F.lit(name).alias("relation"), "revenue")
        sums = one if sums is None else sums.unionByName(one)
    # Seven rows: the staged total is spread over them with an unpartitioned window.
    base = F.max(F.when(F.col("relation") == "stage_lines", F.col("revenue"))).over(Window.partitionBy())
    return sums.select(
        "relation", F.col("revenue").cast(MONEY).alias("revenue"), F.col("revenue").eqNullSafe(base).alias("matches")
    )
