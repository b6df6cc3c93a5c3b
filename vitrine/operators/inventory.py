"""Stock operators: valuation, cover, replenishment, stock-out risk, health and dead stock.

Cover is ``on_hand / daily_qty`` with ``daily_qty = qty_90 / 90``; without demand
it is 999, a marker rather than a cap. Every threshold on cover is decided on the
exact ratio ``on_hand x days < h x qty_90`` (see :func:`cover_below`), so a value
sitting on a boundary is never flipped by floating-point noise. All joins here
are on ``sku`` between SKU-sized tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import clamp
from vitrine.settings import DEFAULTS

VALUE = "decimal(33,7)"
TOTAL_VALUE = "decimal(38,7)"


def _dec(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def stock_valuation(stock: DataFrame) -> DataFrame:
    """Every stock row with null ``on_hand`` and ``cost`` as 0 and ``stock_value = on_hand x cost``.
    Negative balances pass through."""
    on_hand = F.coalesce("on_hand", F.lit(0).cast("decimal(14,3)"))
    cost = F.coalesce("cost", F.lit(0).cast("decimal(18,4)"))
    return stock.select(
        "sku", "product_name", on_hand.alias("on_hand"), cost.alias("cost"),
        (on_hand * cost).cast(VALUE).alias("stock_value"),
    )


def stock_coverage(valued: DataFrame, velocity: DataFrame, velocity_days: int = DEFAULTS.long_days,
                   no_demand: float = DEFAULTS.no_demand_cover) -> DataFrame:
    """Every valued stock row with ``qty_90``, ``daily_qty`` (0 without sales) and
    ``coverage_days`` (``no_demand`` when ``daily_qty`` is 0)."""
    qty = F.coalesce("qty_90", F.lit(0).cast("decimal(38,3)"))
    return (
        valued.join(velocity.select("sku", "qty_90"), "sku", "left")
        .withColumn("qty_90", qty)
        .withColumn("daily_qty", F.col("qty_90").cast("double") / float(velocity_days))
        .withColumn(
            "coverage_days",
            F.when(F.col("qty_90") > 0,
                   # Whole thousandths on both sides, so that equal cover is equal to the last bit.
                   F.round(F.col("on_hand").cast("double") * 1000) * float(velocity_days)
                   / F.round(F.col("qty_90").cast("double") * 1000))
            .otherwise(F.lit(float(no_demand))),
        )
        .withColumn("_velocity_days", F.lit(velocity_days))
    )


def cover_below(h: float, no_demand: float = DEFAULTS.no_demand_cover) -> Column:
    """Exact ``coverage_days < h`` on rows of :func:`stock_coverage`."""
    exact = F.col("on_hand") * F.col("_velocity_days") < _dec(h) * F.col("qty_90")
    return F.when(F.col("qty_90") > 0, exact).otherwise(F.lit(no_demand < h))


COVERAGE_COLUMNS = ["sku", "product_name", "on_hand", "cost", "stock_value", "qty_90", "daily_qty", "coverage_days"]
PLAN_COLUMNS = ["sku", "product_name", "on_hand", "cost", "stock_value", "daily_qty", "coverage_days",
                "reorder_status"]


def replenishment_plan(coverage: DataFrame, reorder_days: int = DEFAULTS.reorder_days) -> DataFrame:
    """Every coverage row with ``reorder_status`` ``buy`` (cover below ``reorder_days``) or ``ok``."""
    return coverage.withColumn(
        "reorder_status", F.when(cover_below(reorder_days), F.lit("buy")).otherwise(F.lit("ok"))
    )


def stockout_risk(coverage: DataFrame, horizon: int = DEFAULTS.urgent_horizon) -> DataFrame:
    """Rows that sell, still have stock and run out within ``horizon`` days."""
    return coverage.where(cover_below(horizon) & (F.col("on_hand") > 0) & (F.col("daily_qty") > 0))


RISK_COLUMNS = ["sku", "product_name", "on_hand", "cost", "daily_qty", "coverage_days"]


def stockout_lost_revenue(risk: DataFrame, horizon: int = DEFAULTS.urgent_horizon,
                          markup: float = DEFAULTS.markup) -> DataFrame:
    """Per at-risk row: ``daily_revenue = daily_qty x stock cost x markup`` and
    ``lost_revenue = daily_revenue x max(horizon - coverage_days, 0)``."""
    daily = F.col("daily_qty") * F.col("cost").cast("double") * float(markup)
    gap = F.greatest(F.lit(float(horizon)) - F.col("coverage_days"), F.lit(0.0))
    return risk.select("sku", "coverage_days", daily.alias("daily_revenue"), (daily * gap).alias("lost_revenue"))


def catalogue_name(products: DataFrame) -> DataFrame:
    return products.select("sku", F.col("product_name").alias("_catalog_name"))


def with_product_name(df: DataFrame, products: DataFrame, prefer: str = "catalog") -> DataFrame:
    """Set ``product_name`` for display, falling back to the SKU.

    ``prefer='catalog'`` takes the catalogue's name; ``prefer='own'`` keeps the frame's own
    ``product_name`` (for instance the stock row's) and uses the catalogue only where it is null.
    """
    joined = df.join(catalogue_name(products), "sku", "left")
    if prefer == "own" and "product_name" in df.columns:
        name = F.coalesce("product_name", "_catalog_name", "sku")
    else:
        name = F.coalesce("_catalog_name", "sku")
    return joined.withColumn("product_name", name).drop("_catalog_name")


def urgent_stockouts(risk: DataFrame, products: DataFrame, n: int = DEFAULTS.urgent_n) -> DataFrame:
    """The ``n`` at-risk rows with the least cover, ties by SKU; named from the catalogue."""
    top = risk.orderBy(F.col("coverage_days").asc(), F.col("sku").asc()).limit(n)
    return with_product_name(top.drop("product_name"), products, "catalog").select(
        "sku", "product_name", "on_hand", "coverage_days"
    ).orderBy(F.col("coverage_days").asc(), F.col("sku").asc())


def stockout_watchlist(risk: DataFrame, products: DataFrame, n: int = DEFAULTS.watch_n) -> DataFrame:
    """The ``n`` at-risk rows (30-day horizon) with the least cover, named from the stock row,
    else the catalogue, else the SKU; ``coverage_norm`` maps cover onto [0, 1]."""
    top = risk.orderBy(F.col("coverage_days").asc(), F.col("sku").asc()).limit(n)
    return with_product_name(top, products, "own").select(
        "sku", "product_name", "on_hand", "daily_qty", "coverage_days",
        (clamp("coverage_days", 0.0, 30.0) / 30.0).alias("coverage_norm"),
    ).orderBy(F.col("coverage_days").asc(), F.col("sku").asc())


HEALTH_COLUMNS = ["sku", "product_name", "on_hand", "cost", "stock_value", "daily_qty", "coverage_days",
                  "reorder_status", "days_without_sale", "abc"]


def inventory_health(plan: DataFrame, recency: DataFrame, abc: DataFrame, products: DataFrame) -> DataFrame:
    """One row per stock row: plan columns, the catalogue name (else the SKU), idle days
    (0 outside the catalogue) and the all-time ABC class (``C`` without one)."""
    return (
        plan.select(*PLAN_COLUMNS, "qty_90", "_velocity_days")
        .drop("product_name")
        .join(recency.select("sku", F.col("product_name").alias("_catalog_name"), "days_without_sale"), "sku", "left")
        .join(abc.select("sku", "abc"), "sku", "left")
        .select(
            "sku", F.coalesce("_catalog_name", "sku").alias("product_name"),
            "on_hand", "cost", "stock_value", "daily_qty", "coverage_days", "reorder_status",
            F.coalesce("days_without_sale", F.lit(0)).cast("int").alias("days_without_sale"),
            F.coalesce("abc", F.lit("C")).alias("abc"),
        )
    )


def strategic_status(health: DataFrame, hero_days: int = DEFAULTS.hero_days, idle_days: int = DEFAULTS.idle_days,
                     critical_value: float = DEFAULTS.critical_value) -> DataFrame:
    """Health rows with ``strategic_status``, the first rule that holds: empty shelf
    ``stockout``; class A idle under ``hero_days`` ``hero``; idle over ``idle_days`` and worth
    over ``critical_value`` ``dead_critical``; idle over ``idle_days`` ``slow``; else ``normal``."""
    idle = F.col("days_without_sale")
    status = (
        F.when(F.col("on_hand") == 0, F.lit("stockout"))
        .when((F.col("abc") == "A") & (idle < hero_days), F.lit("hero"))
        .when((idle > idle_days) & (F.col("stock_value") > _dec(critical_value)), F.lit("dead_critical"))
        .when(idle > idle_days, F.lit("slow"))
        .otherwise(F.lit("normal"))
    )
    return health.select("sku", "product_name", "on_hand", "cost", "stock_value", "days_without_sale", "abc",
                         status.alias("strategic_status"))


def dead_stock(health: DataFrame, idle_days: int = DEFAULTS.idle_days) -> DataFrame:
    """Health rows idle for more than ``idle_days`` whole days, any balance."""
    return health.where(F.col("days_without_sale") > idle_days).select(
        "sku", "product_name", "on_hand", "cost", "stock_value", "days_without_sale", "abc")


def top_dead_stock(dead: DataFrame, n: int = DEFAULTS.dead_n) -> DataFrame:
    """The ``n`` dead-stock rows tying up the most value, ties by SKU."""
    return dead.orderBy(F.col("stock_value").desc(), F.col("sku").asc()).limit(n).select(
        "sku", "product_name", "days_without_sale", "cost", "stock_value")


def catalog_dead_stock(recency: DataFrame, valued: DataFrame, idle_days: int = DEFAULTS.idle_days) -> DataFrame:
    """Catalogue products idle over ``idle_days`` with the value of their stock row at stock
    cost (0 without one). Never-sold products have 0 idle days and are not included."""
    return (
        recency.where(F.col("days_without_sale") > idle_days)
        .join(valued.select("sku", "stock_value"), "sku", "left")
        .select(
            "sku", F.coalesce("product_name", "sku").alias("product_name"), "days_without_sale",
            F.coalesce("stock_value", F.lit(0).cast(VALUE)).cast(VALUE).alias("stock_value"),
        )
    )


def top_catalog_dead_stock(dead: DataFrame, n: int = DEFAULTS.catalog_dead_n) -> DataFrame:
    return dead.orderBy(F.col("stock_value").desc(), F.col("sku").asc()).limit(n)


def total_stock_value(valued: DataFrame) -> DataFrame:
    return valued.agg(F.coalesce(F.sum("stock_value"), F.lit(0)).cast(TOTAL_VALUE).alias("total_stock_value"))


def weighted_coverage(coverage: DataFrame, no_demand: float = DEFAULTS.no_demand_cover) -> DataFrame:
    """``sum(coverage_days x stock_value) / sum(stock_value)`` over rows with cover below
    ``no_demand``, when that weight is positive; else 0."""
    inside = cover_below(no_demand, no_demand)
    agg = coverage.where(inside).agg(
        F.sum(F.col("coverage_days") * F.col("stock_value").cast("double")).alias("_num"),
        F.sum("stock_value").alias("_den"),
    )
    return agg.select(
        F.when(F.col("_den") > 0, F.col("_num") / F.col("_den").cast("double")).otherwise(F.lit(0.0))
        .alias("weighted_coverage"))


def stockout_rate(valued: DataFrame) -> DataFrame:
    """``items_out_of_stock`` (balance exactly 0) and its percentage of all stock rows."""
    agg = valued.agg(F.count(F.when(F.col("on_hand") == 0, F.lit(1))).alias("items_out_of_stock"),
                     F.count(F.lit(1)).alias("_rows"))
    return agg.select(
        "items_out_of_stock",
        F.when(F.col("_rows") > 0, F.col("items_out_of_stock") * 100.0 / F.col("_rows"))
        .otherwise(F.lit(0.0)).alias("out_of_stock_pct"),
    )


def dead_stock_value(dead: DataFrame) -> DataFrame:
    return dead.agg(F.coalesce(F.sum("stock_value"), F.lit(0)).cast(TOTAL_VALUE).alias("dead_stock_value"))


def key_sku_stockout(shares: DataFrame, coverage: DataFrame, min_share: float = DEFAULTS.key_min_share,
                     max_days: int = DEFAULTS.key_max_days) -> DataFrame:
    """SKUs above ``min_share`` of current-period revenue whose cover is below ``max_days``.
    ``shares`` must carry ``share_base``; zero stock qualifies, a SKU without stock row does not."""
    key = shares.where(F.col("revenue") > _dec(min_share) * F.col("share_base"))
    return key.join(coverage, "sku", "inner").where(cover_below(max_days)).select(
        "sku", "share", "on_hand", "coverage_days")


def distinct_product_names(products: DataFrame) -> DataFrame:
    """Distinct ``(sku, product_name)`` pairs of the catalogue; a null name is a value."""
    return products.select("sku", "product_name").distinct()


def stock_display_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Replace ``product_name`` by the stock row's name, else the catalogue's, else the SKU."""
    return with_product_name(df, products, "own")
