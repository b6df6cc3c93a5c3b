"""The executive and sales pages of many shops at once.

Every sales line carries the ``tenant_id`` of its shop. The figures of all shops come from two
small tables: sums by shop and SKU, with the revenue of each channel beside them, and sums by
shop and day. The lines are shuffled once for each table: by shop and SKU, and by shop and
customer, so a very large shop is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import safe_div
from vitrine.operators.margin import MARGIN, exact_margin, unit_costs
from vitrine.operators.sales import MONEY_SUM, QTY_SUM, growth_columns, is_pending, recent, since
from vitrine.settings import DEFAULT_AS_OF

EXECUTIVE = ["revenue_current", "revenue_prev", "delta_pct", "avg_ticket", "gross_profit", "pending_count", "pending_value"]
SALES = ["total_revenue", "total_orders", "best_channel", "best_channel_pct", "recurrence_rate", "operating_profit"]


def entitled_shops(shops: DataFrame) -> DataFrame:
    """Active shops that may open the executive page, the sales page or both."""
    return shops.where("is_active and (access_commander or access_performance)").select(
        "tenant_id", F.col("access_commander").alias("executive"), F.col("access_performance").alias("sales"))


def _sum(value: Column | str, kind: str, when: Column | None = None) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast(kind)


SKU_SUMS = {"revenue": MONEY_SUM, "qty": QTY_SUM, "revenue_current": MONEY_SUM, "qty_current": QTY_SUM,
            "revenue_prev": MONEY_SUM, "pending_value": MONEY_SUM}
SKU_COUNTS = ["lines", "lines_current", "pending_count"]


def shop_sku_sums(lines: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Sums of each shop's valid ``lines`` by SKU, the null SKU included, and in ``channels`` the
    revenue of each channel, the null channel included: the table that all totals, profits and
    shares follow from."""
    current = since(as_of, days)
    prior = since(as_of, 2 * days) & ~current
    parts = lines.repartition("tenant_id", "sku").groupBy("tenant_id", "sku", "channel").agg(
        _sum("total", MONEY_SUM).alias("revenue"), _sum("qty", QTY_SUM).alias("qty"), F.count(F.lit(1)).alias("lines"),
        _sum("total", MONEY_SUM, current).alias("revenue_current"), _sum("qty", QTY_SUM, current).alias("qty_current"),
        F.count(F.when(current, 1)).alias("lines_current"), _sum("total", MONEY_SUM, prior).alias("revenue_prev"),
        F.count(F.when(is_pending(), 1)).alias("pending_count"), _sum("total", MONEY_SUM, is_pending()).alias("pending_value"))
    return parts.groupBy("tenant_id", "sku").agg(
        *[_sum(c, kind).alias(c) for c, kind in SKU_SUMS.items()], *[F.sum(c).alias(c) for c in SKU_COUNTS],
        F.collect_list(F.struct("channel", "revenue")).alias("channels"))


def shop_skus(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Exact margins and the main channel of each shop's SKUs, from :func:`shop_sku_sums`."""
    named = F.filter("channels", lambda c: c["channel"].isNotNull())
    main = F.array_min(F.transform(named, lambda c: F.struct((-c["revenue"]).alias("r"), c["channel"].alias("channel"))))["channel"]
    by_sku = sums.select("tenant_id", "sku", "revenue", "qty", "revenue_current", "qty_current",
                         F.when(F.col("sku").isNotNull(), main).alias("main_channel"))
    cost = F.coalesce("unit_cost", F.lit(0).cast("decimal(18,4)"))
    return by_sku.join(unit_costs(products), "sku", "left").select(
        "tenant_id", "sku", "revenue", "qty", "main_channel", cost.alias("unit_cost"),
        exact_margin("revenue", "qty", cost).alias("margin"),
        exact_margin("revenue_current", "qty_current", cost).alias("margin_current"))


def shop_channel_share(sums: DataFrame) -> DataFrame:
    """``tenant_id, channel, revenue, pct``: each channel's share of its shop's channel revenue."""
    by_channel = sums.select("tenant_id", F.inline("channels")).where("channel is not null").groupBy("tenant_id", "channel").agg(
        _sum("revenue", MONEY_SUM).alias("revenue"))
    totals = by_channel.groupBy("tenant_id").agg(_sum("revenue", MONEY_SUM).alias("_total"))
    share = F.col("revenue").cast("double") * 100.0 / F.greatest("_total", F.lit(1).cast(MONEY_SUM)).cast("double")
    return by_channel.join(totals, "tenant_id").select("tenant_id", "channel", "revenue", share.alias("pct"))


def shop_cohort_days(lines: DataFrame) -> DataFrame:
    """Revenue and lines of each shop by day: of all customers and of first purchases in that shop."""
    instants = lines.repartition("tenant_id", "customer_id").groupBy("tenant_id", "customer_id", "created_at").agg(
        _sum("total", MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    every = instants.groupBy("tenant_id", F.to_date("created_at").alias("sale_date")).agg(
        _sum("revenue", MONEY_SUM).alias("all_rev"), F.sum("lines").alias("all_lines"))
    # Lines without a customer are left out after the sums, not before: so both tables read the
    # same instants and Spark makes them once.
    known = F.when(F.col("customer_id").isNotNull(), F.col("created_at"))
    first = instants.groupBy("tenant_id", "customer_id").agg(
        F.min_by(F.struct("created_at", "revenue", "lines"), known).alias("f")).where("f is not null")
    new = first.groupBy("tenant_id", F.to_date("f.created_at").alias("sale_date")).agg(
        _sum("f.revenue", MONEY_SUM).alias("new_rev"), F.sum("f.lines").alias("new_lines"))
    return every.join(new, ["tenant_id", "sale_date"], "left").na.fill(0, ["new_lines"]).withColumn(
        "new_rev", F.coalesce("new_rev", F.lit(0).cast(MONEY_SUM)))


def shop_daily_cohort(days: DataFrame) -> DataFrame:
    """``tenant_id, sale_date, customer_type, revenue`` from :func:`shop_cohort_days`."""
    def kind(name: str, revenue: Column, lines: Column) -> Column:
        return F.struct(F.lit(name).alias("customer_type"), revenue.cast(MONEY_SUM).alias("revenue"), lines.alias("n"))

    kinds = F.array(kind("new", F.col("new_rev"), F.col("new_lines")),
                    kind("returning", F.col("all_rev") - F.col("new_rev"), F.col("all_lines") - F.col("new_lines")))
    return days.select("tenant_id", "sale_date", F.inline(kinds)).where("n > 0").drop("n")


def shop_top_margin(skus: DataFrame, products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the largest margin of each shop, ranked from 1; ties by SKU, null last."""
    order = Window.partitionBy("tenant_id").orderBy(F.col("margin").desc(), F.col("sku").asc_nulls_last())
    top = skus.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.join(products.select("sku", "product_name"), "sku", "left").select(
        "tenant_id", "rank", "sku", F.coalesce("product_name", F.lit("Unknown")).alias("product_name"),
        F.col("qty").alias("qty_sold"), "revenue", "margin", safe_div(F.col("margin").cast("double") * 100.0, "revenue").alias("margin_pct"),
        F.coalesce("main_channel", F.lit("N/A")).alias("main_channel"), "unit_cost")


def shop_pages(shops: DataFrame, sums: DataFrame, skus: DataFrame, share: DataFrame, days: DataFrame) -> DataFrame:
    """One row per entitled shop with the figures of both pages; those of a page that it may not open
    are null. A shop without lines gets zeros and the channel ``N/A``."""
    totals = growth_columns(sums.groupBy("tenant_id").agg(
        *[_sum(c, MONEY_SUM).alias(c) for c in ("revenue_current", "revenue_prev", "pending_value")],
        *[F.sum(c).alias(c) for c in ("lines_current", "pending_count")],
        _sum("revenue", MONEY_SUM).alias("total_revenue"), F.sum("lines").alias("total_orders"))).withColumn(
        "avg_ticket", F.col("revenue_current").cast("double") / F.greatest("lines_current", F.lit(1)))
    profits = skus.groupBy("tenant_id").agg(_sum("margin_current", MARGIN).alias("gross_profit"), _sum("margin", MARGIN).alias("operating_profit"))
    best = share.groupBy("tenant_id").agg(F.min_by(F.struct("channel", "pct"), F.struct(-F.col("revenue"), F.col("channel"))).alias("b")).select(
        "tenant_id", F.col("b.channel").alias("best_channel"), F.col("b.pct").alias("best_channel_pct"))
    rates = days.groupBy("tenant_id").agg(
        ((F.sum("all_lines") - F.sum("new_lines")).cast("double") * 100.0 / F.sum("all_lines")).alias("recurrence_rate"))
    wide = shops
    for figures in (totals, profits, best, rates):
        wide = wide.join(figures, "tenant_id", "left")
    kinds = dict(wide.dtypes)

    def shown(column: str, page: str) -> Column:
        none = F.lit("N/A") if kinds[column] == "string" else F.lit(0).cast(kinds[column])
        return F.when(F.col(page), F.coalesce(F.col(column), none)).alias(column)

    return wide.select("tenant_id", *[shown(c, "executive") for c in EXECUTIVE], *[shown(c, "sales") for c in SALES])


def shop_pending_orders(lines: DataFrame) -> DataFrame:
    """The open and late lines of each shop."""
    return lines.where(is_pending()).select("tenant_id", "order_id", "total", "status", "created_at")


def shop_daily_revenue(lines: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Revenue of each shop by day of the current period."""
    return recent(lines, as_of, days).groupBy("tenant_id", F.to_date("created_at").alias("sale_date")).agg(
        _sum("total", MONEY_SUM).alias("revenue"))
