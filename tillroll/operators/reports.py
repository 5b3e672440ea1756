"""Reporting views over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, money_per_count, money_sum, money_times_count, to_money
from tillroll.operators.staging import keep_filter, keep_rule, return_filter


def sales_daily(orders: DataFrame) -> DataFrame:
    """Per day with sales: distinct orders, distinct customers, revenue and average order.

    ``aov`` is revenue over orders rounded half up to 9 decimals, NULL when a day has
    no numbered invoice. Days without orders are absent.
    """
    per_day = orders.groupBy(F.col("invoice_date").alias("date")).agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum(F.col("order_amount")).alias("revenue"),
    )
    return per_day.withColumn("aov", money_per_count(F.col("revenue"), F.col("orders")))


def top_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue for every product, with its description; unsorted.

    Lines are summed per stock code before the join (the product dimension has one
    row per code), so the join sees one row per product on each side and both
    sides arrive hash-partitioned on the code: no extra shuffle for the join. A
    NULL or unknown code keeps its row with a NULL description.
    """
    sums = items.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum(F.col("line_amount")).alias("revenue"),
    )
    return sums.join(products, on="stock_code", how="left").select(
        "stock_code", "description", "units_sold", "revenue"
    )


def product_sales(stg: DataFrame) -> DataFrame:
    """``top_products`` computed straight from staged lines in a single aggregation.

    The product dimension picks the smallest description per code and the line
    fact is the staged lines, so description and sums come from one pass; a NULL
    code matches no dimension row and so gets a NULL description. Lines are summed per
    code and description first, which leaves few rows to sort for the smallest text.
    """
    sold = stg.groupBy("stock_code", "description").agg(F.sum("quantity").alias("units"), money_sum(F.col("line_amount")).alias("amount"))
    return sold.groupBy("stock_code").agg(
        F.when(F.col("stock_code").isNotNull(), F.min("description")).alias("description"),
        F.sum("units").cast("bigint").alias("units_sold"),
        money_sum(F.col("amount")).alias("revenue"),
    )


def top_n_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked 1..n.

    Ties go to the smaller stock code, a NULL code last. ``orderBy().limit()`` plans
    as a per-partition top-k followed by a merge of ``n`` rows per partition, so
    nothing but the winners reaches a single task.
    """
    order = [F.col("revenue").desc(), F.col("stock_code").asc_nulls_last()]
    best = products.filter(F.col("revenue").isNotNull()).orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stock_code",
        "description",
        "units_sold",
        "revenue",
    )


def sales_calendar(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily sales on every calendar day; days without sales show zeros and NULL aov.

    A day with sales whose revenue is unknown, as no amount fits the money type, keeps NULL.
    """
    joined = calendar.select("date", "day_name", "is_weekend").join(daily, on="date", how="left")
    return joined.select(
        "date",
        "day_name",
        "is_weekend",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.when(F.col("orders").isNull(), F.lit(0).cast(MONEY)).otherwise(F.col("revenue")).alias("revenue"),
        F.col("aov").cast(MONEY).alias("aov"),
    )


def split_invoices(orders: DataFrame) -> DataFrame:
    """Invoice numbers that the four-key order fact splits into several rows."""
    return (
        orders.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("invoice_date").alias("dates"),
            (
                F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))
            ).cast("bigint").alias("countries"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .filter(F.col("fact_rows") > 1)
    )


def customer_main_country(stg: DataFrame) -> DataFrame:
    """Each customer's most frequent country; ties go to the first by code points.

    Lines are first counted per (customer, country), which partial aggregation
    combines map-side even for a customer holding a large share of all lines; the
    pick is then a min over one small struct per country.
    """
    per_country = stg.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("country").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("country").alias("c"))))
    picked = per_country.groupBy("customer_id").agg(
        best.alias("best"), F.count("country").alias("countries")
    )
    return picked.select(
        "customer_id",
        F.col("best.c").alias("country"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("countries").cast("bigint").alias("countries"),
    )


def product_returns(raw: DataFrame) -> DataFrame:
    """Sales and cancellations netted per product and invoice month.

    Sales are the lines staging keeps; returns are cancellation lines (see
    ``return_filter``), which staging drops. Both come from one scan of the raw
    lines, with the combined rule pushed into it, and one aggregation on (stock
    code, month) that partial aggregation combines map-side, so a best-selling
    product costs one row per map task in the shuffle. Units and money are shown
    as positive amounts on both sides; ``net_*`` subtracts returns from sales, and
    ``return_rate`` is units returned over units sold (NULL without sales). A
    product-month with returns only keeps its row with zero sales.
    """
    returned = F.col("quantity") < 0
    units = F.abs(F.col("quantity")).cast("bigint")
    lines = raw.filter(keep_filter() | return_filter()).select(
        F.col("stock_code").cast("string").alias("stock_code"),
        F.trunc(F.to_date(F.col("invoice_time")), "month").alias("month"),
        returned.alias("is_return"),
        units.alias("units"),
        money_times_count(units, to_money(F.col("price"))).alias("amount"),
    )
    r = F.col("is_return")
    per = lines.groupBy("stock_code", "month").agg(
        F.coalesce(F.sum(F.when(~r, F.col("units"))), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(r, F.col("units"))), F.lit(0)).cast("bigint").alias("units_returned"),
        F.coalesce(money_sum(F.when(~r, F.col("amount"))), F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce(money_sum(F.when(r, F.col("amount"))), F.lit(0).cast(MONEY)).alias("refunds"),
        F.count_if(r).cast("bigint").alias("return_lines"),
    )
    return per.select(
        "stock_code",
        "month",
        "units_sold",
        "units_returned",
        (F.col("units_sold") - F.col("units_returned")).cast("bigint").alias("net_units"),
        "revenue",
        "refunds",
        (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue"),
        "return_lines",
        F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold"))
        .cast("double")
        .alias("return_rate"),
    )


def customer_retention_cohorts(stg: DataFrame) -> DataFrame:
    """Monthly cohorts of customers by first purchase month, and how many of each
    cohort buy again ``month_offset`` months later.

    Lines are first reduced to distinct (customer, month) pairs, which partial
    aggregation does map-side, so even a customer holding a large share of all
    lines leaves at most one row per month; the first month is then a window over
    those few rows per customer. ``retention`` is the cohort's active customers in
    that month over its size (offset 0 is always 1.0); months in which nobody of a
    cohort buys are absent.
    """
    active = stg.select("customer_id", F.trunc(F.col("invoice_date"), "month").alias("month")).distinct()
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = first.groupBy(
        "cohort_month",
        F.months_between(F.col("month"), F.col("cohort_month")).cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month",
        "month_offset",
        F.col("customers").cast("bigint").alias("customers"),
        size.cast("bigint").alias("cohort_customers"),
        (F.col("customers") / size).cast("double").alias("retention"),
    )


CUBE = {"month": "all_months", "country": "all_countries", "stock_code": "all_products"}


def _distinct_per_subtotal(rows: DataFrame, who: str) -> DataFrame:
    """How many different values of ``who`` every subtotal holds, in a column ``who``.

    For subtotals by product, lines move once, to the task of their product and value, which
    then lists them for every month and country. All others are counted from a list
    without products.
    """
    known = rows.filter(F.col(who).isNotNull())
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_product = known.select("month", "country", "stock_code", who).repartition(tasks, "stock_code", who)
    by_place = known.groupBy("month", "country", who).agg(F.count(F.lit(1)).alias("lines")).filter("lines > 0")

    places = []
    for all_months in (False, True):
        for all_countries in (False, True):
            month, country = F.when(F.lit(not all_months), F.col("month")), F.when(F.lit(not all_countries), F.col("country"))
            places.append(F.struct(month.alias("month"), country.alias("country"), F.lit(all_months).alias("all_months"), F.lit(all_countries).alias("all_countries")))
    listed = [
        by_product.select("stock_code", who, F.lit(False).alias("all_products"), F.inline(F.array(*places))),
        by_place.select(F.lit(None).cast("string").alias("stock_code"), who, F.lit(True).alias("all_products"), F.inline(F.array(*places))),
    ]
    counts = [each.distinct().groupBy(*CUBE, *CUBE.values()).agg(F.count(F.lit(1)).alias(who)) for each in listed]
    return counts[0].unionByName(counts[1])


def sales_cube(staged: DataFrame) -> DataFrame:
    """Every subtotal over month, country and product; a flag tells a total from a NULL value.

    Units and revenue are summed by all three first, so that only these few rows are
    multiplied. Orders and customers do not add up and are counted for each subtotal.
    """
    rows = staged.select(F.trunc("invoice_date", "month").alias("month"), "country", "stock_code", "invoice_no", "customer_id", "quantity", "line_amount")
    cells = rows.groupBy(*CUBE).agg(F.sum("quantity").alias("units"), money_sum(F.col("line_amount")).alias("revenue"))
    flags = [F.grouping(c).cast("boolean").alias(name) for c, name in CUBE.items()]
    sums = cells.cube(*CUBE).agg(*flags, F.sum("units").cast("bigint").alias("units"), money_sum(F.col("revenue")).alias("revenue"))
    parts = sums.unionByName(_distinct_per_subtotal(rows, "invoice_no"), True).unionByName(_distinct_per_subtotal(rows, "customer_id"), True)
    none = F.lit(0).cast("bigint")
    cube = parts.groupBy(*CUBE, *CUBE.values()).agg(
        F.coalesce(F.sum("invoice_no"), none).alias("orders"),
        F.coalesce(F.sum("customer_id"), none).alias("customers"),
        F.sum("units").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    return cube.filter("units is not null")


def landing_alerts(raw: DataFrame) -> DataFrame:
    """Per calendar day: lines landed, lines kept, the usual volume and an alert, if any.

    The usual volume is the mean of the same weekday in the four weeks before. Only
    one row per day is left when days are compared.
    """
    daily = raw.groupBy("ingestion_dt").agg(F.count("*").alias("n"), F.count_if(keep_rule()).alias("kept"))
    span = daily.agg(F.min("ingestion_dt").alias("first"), F.max("ingestion_dt").alias("last")).filter("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("landing_day")).join(daily, F.col("landing_day") == F.col("ingestion_dt"), "left")
    by_day = Window.orderBy("landing_day")
    filled = days.select("landing_day", F.coalesce("n", F.lit(0)).alias("lines"), F.coalesce("kept", F.lit(0)).alias("kept_lines"))
    earlier = F.array_compact(F.array(*[F.lag("lines", back).over(by_day) for back in (7, 14, 21, 28)]))
    total = F.aggregate(earlier, F.lit(0).cast("bigint"), lambda a, x: a + x)
    usual = filled.withColumn("usual_lines", F.when(F.size(earlier) > 0, total / F.size(earlier)))
    alert = (
        F.when(F.col("lines") == 0, "missing")
        .when(2 * F.col("kept_lines") < F.col("lines"), "rejects")
        .when(2 * F.col("lines") < F.col("usual_lines"), "few")
        .when(F.col("lines") > 2 * F.col("usual_lines"), "many")
    )
    return usual.withColumn("alert", alert)


def extract_corrections(text: DataFrame) -> DataFrame:
    """Records whose number of copies differs between successive landings of an extract."""
    name = F.regexp_extract("file_name", r"([^/]*)$", 1).alias("extract_name")
    copies = text.groupBy(name, "ingestion_dt", "record").agg(F.count("*").alias("copies"))
    history = Window.partitionBy("extract_name").orderBy("ingestion_dt")
    landings = (
        text.select(name, "ingestion_dt")
        .distinct()
        .withColumns({"earlier": F.lag("ingestion_dt").over(history), "later": F.lead("ingestion_dt").over(history)})
    )
    known = copies.join(landings, ["extract_name", "ingestion_dt"])
    none = F.lit(0).cast("bigint")
    after = known.filter("earlier is not null").select("extract_name", "ingestion_dt", "record", none.alias("before"), F.col("copies").alias("after"))
    before = known.filter("later is not null").select("extract_name", F.col("later").alias("ingestion_dt"), "record", F.col("copies").alias("before"), none.alias("after"))
    both = after.unionByName(before).groupBy("extract_name", "ingestion_dt", "record")
    return both.agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after")).filter("copies_before <> copies_after")


def basket_items(items: DataFrame) -> DataFrame:
    """Distinct products of every numbered invoice, over all its dates and countries."""
    return items.filter("invoice_no is not null and stock_code is not null").select("invoice_no", "stock_code").distinct()


def products_bought_together(baskets: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all ``baskets`` hold, with their rules.

    Both products of such a pair are as frequent themselves, so rarer ones are dropped before
    pairs are formed. At most (mean basket size / ``min_support``) products remain, which bounds
    a basket however long its invoice is; pairs are counted within each task before the shuffle.
    """
    total = F.lit(baskets.select("invoice_no").distinct().count())
    products = baskets.groupBy("stock_code").agg(F.count("*").alias("orders")).filter(F.col("orders") / total >= min_support)
    frequent = baskets.join(products.select("stock_code"), "stock_code")
    codes = frequent.groupBy("invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    first = codes.select("codes", F.posexplode("codes").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    sized = (
        both.filter(F.col("orders_both") / total >= min_support)
        .join(products.select(F.col("stock_code").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(products.select(F.col("stock_code").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
    )
    confidence = F.col("orders_both") / F.col("orders_a")
    return sized.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        (F.col("orders_both") / total).alias("support"),
        confidence.alias("confidence_ab"),
        (F.col("orders_both") / F.col("orders_b")).alias("confidence_ba"),
        (confidence / (F.col("orders_b") / total)).alias("lift"),
    )


def recommend_products(items: DataFrame, pairs: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` products for every customer that go best with what they have bought.

    ``pairs`` come from ``products_bought_together``. A candidate is paired with a bought
    product and not bought yet; it counts with its highest confidence, and ``because_of``
    is the product that gives it. Ties go to the first code.

    A recommended product is among the first ``n`` not bought yet that go with the product
    that gives it, so of each bought product's partners only that many are looked at.
    Customers are brought together once. There are few partners, as ``pairs`` keeps
    frequent products only, and every task gets them. The reasons for a product are
    numbered, best first, so that a customer's best one is the least number.
    """
    ways = [("product_a", "product_b", "confidence_ab"), ("product_b", "product_a", "confidence_ba")]
    both = F.array(*[F.struct(F.col(a).alias("because_of"), F.col(b).alias("stock_code"), F.col(c).alias("confidence")) for a, b, c in ways])
    strongest = Window.partitionBy("stock_code").orderBy(F.desc("confidence"), "because_of")
    reasons = pairs.select(F.inline(both)).withColumn("reason", F.row_number().over(strongest))
    products = reasons.select("stock_code").distinct().withColumn("product", F.row_number().over(Window.orderBy("stock_code")))
    numbered = reasons.join(F.broadcast(products), "stock_code")
    by_strength = F.sort_array(F.collect_list(F.struct(-F.col("confidence"), "product", "reason")))
    partners = numbered.groupBy(F.col("because_of").alias("stock_code")).agg(by_strength.alias("partners"))
    partners = partners.join(F.broadcast(products), "stock_code").select(F.col("product").alias("bought"), "partners")

    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = items.join(F.broadcast(products), "stock_code").select("customer_id", "product").distinct()
    # Few rows go in and many come out, so the number of tasks is set here.
    bought = lines.repartition(tasks, "customer_id").groupBy("customer_id").agg(F.sort_array(F.collect_list("product")).alias("owned"))
    # has[p - 1] is true for a bought product p, false or absent for others
    gap = F.transform("owned", lambda p, i: F.concat(F.array_repeat(F.lit(False), p - F.when(i > 0, F.get("owned", i - 1)).otherwise(0) - 1), F.array(F.lit(True))))
    known = bought.select("customer_id", "owned", F.flatten(gap).alias("has"))
    owned = known.select("customer_id", "has", F.size("owned").alias("n_owned"), F.explode("owned").alias("bought"))
    near = F.slice("partners", F.lit(1), F.col("n_owned") + n)
    new = F.filter(near, lambda p: ~F.coalesce(F.get("has", p["product"] - 1), F.lit(False)))
    offers = owned.join(F.broadcast(partners), "bought").select("customer_id", F.explode(F.slice(new, 1, n)).alias("offer"))
    best = offers.groupBy("customer_id", F.col("offer.product").alias("product")).agg(F.min("offer.reason").alias("reason"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "stock_code")
    placed = best.join(F.broadcast(numbered), ["product", "reason"]).withColumn("position", F.row_number().over(order))
    return placed.filter(F.col("position") <= n).select("customer_id", "position", "stock_code", "confidence", "because_of")
