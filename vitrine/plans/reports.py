"""The three dashboard reports, composed from the operators as lazy frames.

Each builder returns a dict of named DataFrames: the entry named after the
report is its KPI row, exactly one row (zeros when there is no data), and the
other entries are the detail frames of the page. The per-SKU figures come from one aggregation (:func:`sku_facts`)
and the sales KPIs from one conditional aggregation, so a report scans the
sales lines a handful of times whatever the number of outputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import display_amount
from vitrine.operators import abc as abc_ops
from vitrine.operators import channels, customers, inventory, margin, sales as sales_ops
from vitrine.operators.rollup import days_without_sale, sku_facts, with_total
from vitrine.operators.sales import MONEY_SUM, is_pending, since
from vitrine.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from vitrine.sources.storage import write_once


def _money0() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


@dataclass
class RetailFrames:
    """Inputs of the retail reports: valid sales lines, catalogue, stock and the per-SKU facts."""

    sales: DataFrame
    products: DataFrame
    stock: DataFrame
    facts: DataFrame
    as_of: datetime = DEFAULT_AS_OF
    settings: Settings = DEFAULTS
    stage_dir: str | None = None
    _staged: dict = field(default_factory=dict)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """With a ``stage_dir``, write an intermediate shared by several outputs once and
        read it back (cutting its lineage); without one, return it unchanged."""
        if self.stage_dir is None:
            return df
        if name not in self._staged:
            path = write_once(df, f"{self.stage_dir}/{name}")
            self._staged[name] = df.sparkSession.read.parquet(path)
        return self._staged[name]

    @classmethod
    def build(cls, sales: DataFrame, products: DataFrame, stock: DataFrame,
              as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULTS,
              facts: DataFrame | None = None) -> RetailFrames:
        if facts is None:
            facts = sku_facts(sales, as_of, settings.short_days, settings.long_days)
        return cls(sales, products, stock, facts, as_of, settings)

    # Per-SKU views derived from the facts -------------------------------------------------
    @property
    def known_facts(self) -> DataFrame:
        return self.facts.where(F.col("sku").isNotNull())

    def velocity(self) -> DataFrame:
        return self.known_facts.select(
            "sku", "qty_90", (F.col("qty_90").cast("double") / float(self.settings.long_days)).alias("daily_qty"))

    def revenue_all(self) -> DataFrame:
        return self.known_facts.select("sku", F.col("revenue_all").alias("revenue"))

    def revenue_current(self) -> DataFrame:
        return self.known_facts.where(F.col("lines_30") > 0).select("sku", F.col("revenue_30").alias("revenue"))

    def recency(self) -> DataFrame:
        return self.stage("recency", days_without_sale(self.known_facts, self.products, self.as_of))

    def valued(self) -> DataFrame:
        return inventory.stock_valuation(self.stock)

    def coverage(self) -> DataFrame:
        return self.stage("coverage", inventory.stock_coverage(self.valued(), self.velocity(),
                                                               self.settings.long_days, self.settings.no_demand_cover))

    def abc(self) -> DataFrame:
        return abc_ops.abc_classification(self.revenue_all(), self.settings.abc_a, self.settings.abc_b)

    def sku_margin(self) -> DataFrame:
        totals = self.facts.select("sku", F.col("qty_all").alias("qty_sold"), F.col("revenue_all").alias("revenue"))
        return margin.sku_margin(totals, self.products)

    def shares(self) -> DataFrame:
        rev = with_total(self.revenue_current(), "revenue", "_total")
        base = F.greatest(F.col("_total"), F.lit(1).cast("decimal(38,4)"))
        return rev.select("sku", "revenue", (F.col("revenue").cast("double") / base.cast("double")).alias("share"),
                          base.alias("share_base"))

    def channel_days(self) -> DataFrame:
        return self.stage("channel_days", channels.daily_channels(self.sales))

    def customer_days(self) -> DataFrame:
        return self.stage("customer_days", customers.customer_days(self.sales, self.channel_days()))

    def plan(self) -> DataFrame:
        return inventory.replenishment_plan(self.coverage(), self.settings.reorder_days)

    def health(self) -> DataFrame:
        return self.stage("health", inventory.inventory_health(self.plan(), self.recency(), self.abc(),
                                                               self.products))


def sales_kpis(frames: RetailFrames) -> DataFrame:
    """One pass over the valid lines: current and prior revenue, current lines, pending lines."""
    s = frames.settings
    cur, recent = since(frames.as_of, s.short_days), since(frames.as_of, 2 * s.short_days)
    prior = recent & ~cur
    agg = frames.sales.agg(
        F.coalesce(F.sum(F.when(cur, F.col("total"))), _money0()).cast(MONEY_SUM).alias("revenue_current"),
        F.coalesce(F.sum(F.when(prior, F.col("total"))), _money0()).cast(MONEY_SUM).alias("revenue_prev"),
        F.count(F.when(cur, F.lit(1))).alias("_lines_current"),
        F.count(F.when(is_pending(), F.lit(1))).alias("pending_count"),
        F.coalesce(F.sum(F.when(is_pending(), F.col("total"))), _money0()).cast(MONEY_SUM).alias("pending_value"),
    )
    return sales_ops.growth_columns(agg).select(
        "revenue_current", "revenue_prev", "delta_pct",
        (F.col("revenue_current").cast("double") / F.greatest("_lines_current", F.lit(1))).alias("avg_ticket"),
        "pending_count", "pending_value",
        F.when(F.col("revenue_prev") > 0, F.col("revenue_prev").cast("double") / float(s.short_days))
        .otherwise(F.lit(0.0)).alias("prior_daily_avg"),
    )


def gross_profit_from_facts(frames: RetailFrames) -> DataFrame:
    """Current-period margin: ``sum(revenue_30 - qty_30 x unit cost)`` over the per-SKU facts."""
    costs = margin.unit_costs(frames.products)
    cost = F.coalesce("unit_cost", F.lit(0).cast("decimal(18,4)"))
    return (
        frames.facts.join(costs, "sku", "left")
        .agg(F.coalesce(F.sum(margin.exact_margin("revenue_30", "qty_30", cost)), F.lit(0))
             .cast(margin.MARGIN).alias("gross_profit"))
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames side by side (each is exactly one row, so broadcasting is safe)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


EXECUTIVE_KPIS = ["revenue_current", "revenue_prev", "delta_pct", "avg_ticket", "gross_profit", "pending_count",
                  "pending_value", "prior_daily_avg", "key_sku_stockouts", "lost_revenue", "dead_value"]


def executive_report(frames: RetailFrames) -> dict[str, DataFrame]:
    """Executive page: revenue and ticket of the last 30 days, profit, pending lines,
    stock-out alerts and dead stock, as of ``frames.as_of``."""
    s = frames.settings
    coverage = frames.coverage()
    risk7 = inventory.stockout_risk(coverage, s.urgent_horizon)
    lost = inventory.stockout_lost_revenue(risk7, s.urgent_horizon, s.markup)
    key = inventory.key_sku_stockout(frames.shares(), coverage, s.key_min_share, s.key_max_days)
    catalog_dead = inventory.catalog_dead_stock(frames.recency(), frames.valued(), s.idle_days)
    kpis = _one_row(
        sales_kpis(frames),
        gross_profit_from_facts(frames),
        key.agg(F.count(F.lit(1)).alias("key_sku_stockouts")),
        lost.agg(F.coalesce(F.sum("lost_revenue"), F.lit(0.0)).alias("lost_revenue")),
        catalog_dead.agg(F.coalesce(F.sum("stock_value"), F.lit(0)).cast("decimal(38,7)").alias("dead_value")),
    ).select(*EXECUTIVE_KPIS)
    return {
        "executive_report": kpis,
        "pending_orders": sales_ops.pending_orders(frames.sales),
        "daily_revenue_vs_prior": sales_ops.daily_revenue_vs_prior(frames.sales, frames.as_of, s.long_days),
        "daily_revenue": sales_ops.daily_revenue(frames.sales, frames.as_of, s.short_days),
        "urgent_stockouts": inventory.urgent_stockouts(risk7, frames.products, s.urgent_n),
        "top_catalog_dead_stock": inventory.top_catalog_dead_stock(catalog_dead, s.catalog_dead_n),
    }


INVENTORY_KPIS = ["total_stock_value", "weighted_coverage", "items_out_of_stock", "out_of_stock_pct",
                  "dead_stock_value"]


def inventory_report(frames: RetailFrames) -> dict[str, DataFrame]:
    """Inventory page: stock value, weighted cover, stock-outs and dead stock, with the
    purchase list, the health table, the watch list, the dead-stock list and the ABC split."""
    s = frames.settings
    valued = frames.valued()
    coverage = frames.coverage()
    plan = frames.plan()
    health = frames.health()
    dead = inventory.dead_stock(health, s.idle_days)
    kpis = _one_row(
        inventory.total_stock_value(valued),
        inventory.weighted_coverage(coverage, s.no_demand_cover),
        inventory.stockout_rate(valued),
        inventory.dead_stock_value(dead),
    ).select(*INVENTORY_KPIS)
    return {
        "inventory_report": kpis,
        "replenishment_plan": plan.select(*inventory.PLAN_COLUMNS),
        "inventory_health": health,
        "stockout_watchlist": inventory.stockout_watchlist(
            inventory.stockout_risk(coverage, s.watch_horizon).select(*inventory.RISK_COLUMNS),
            frames.products, s.watch_n),
        "top_dead_stock": inventory.top_dead_stock(dead, s.dead_n),
        "abc_stock_value": abc_ops.abc_stock_value(health),
        "strategic_status": inventory.strategic_status(health, s.hero_days, s.idle_days, s.critical_value),
    }


SALES_KPIS = ["total_revenue", "total_orders", "best_channel", "best_channel_pct", "recurrence_rate",
              "operating_profit"]


def sales_report(frames: RetailFrames) -> dict[str, DataFrame]:
    """Sales page, all-time and independent of the clock: totals, channels, recurrence,
    operating profit and the most profitable products."""
    s = frames.settings
    days, customer_days = frames.channel_days(), frames.customer_days()
    share = channels.channel_share(days.withColumnRenamed("revenue", "total"))
    by_sku = frames.sku_margin()
    profitability = margin.product_profitability(by_sku, channels.main_channel(frames.sales), frames.products)
    kpis = _one_row(
        days.agg(F.coalesce(F.sum("revenue"), _money0()).cast(MONEY_SUM).alias("total_revenue"),
                 F.coalesce(F.sum("lines"), F.lit(0)).alias("total_orders")),
        channels.best_channel(share),
        customers.recurrence_rate(customer_days),
        margin.operating_profit(by_sku).select("operating_profit"),
    ).select(*SALES_KPIS)
    return {
        "sales_report": kpis,
        "channel_share": share,
        "daily_cohort": customers.daily_cohort(customer_days),
        "channel_evolution": days.where(F.col("channel").isNotNull()).select("sale_date", "channel", "revenue"),
        "top_margin_products": margin.top_margin_products(profitability, s.margin_n),
    }


# KPI name, source column, display kind, and the signal rule.
KPI_SIGNAL_RULES = [
    ("revenue_change", "delta_pct", "percent"),
    ("gross_profit", "gross_profit", "money"),
    ("operating_profit", "operating_profit", "money"),
    ("pending_lines", "pending_count", "count"),
    ("weighted_coverage", "weighted_coverage", "days"),
    ("items_out_of_stock", "items_out_of_stock", "count"),
    ("dead_stock_value", "dead_stock_value", "money"),
    ("recurrence_rate", "recurrence_rate", "percent"),
    ("retention_tier", "recurrence_rate", "percent"),
]


def _signal(kpi: str, v) -> F.Column:
    pick = {
        "revenue_change": F.when(v >= 0, "positive").otherwise("negative"),
        "gross_profit": F.when(v > 0, "positive").otherwise("negative"),
        "operating_profit": F.when(v > 0, "positive").otherwise("negative"),
        "pending_lines": F.when(v > 0, "warning").otherwise("positive"),
        "weighted_coverage": F.when(v > 30, "positive").otherwise("warning"),
        "items_out_of_stock": F.when(v > 0, "negative").otherwise("positive"),
        "dead_stock_value": F.when(v > 1000, "negative").otherwise("warning"),
        "recurrence_rate": F.when(v > 30, "positive").otherwise("warning"),
        "retention_tier": F.when(v > 40, "excellent").when(v > 20, "improvable").otherwise("low"),
    }
    return pick[kpi]


def kpi_signals(executive: DataFrame, inventory_kpis: DataFrame, sales_kpis_row: DataFrame) -> DataFrame:
    """Headline KPIs as ``kpi, value, display, signal`` rows (nine rows)."""
    wide = _one_row(
        executive.select("delta_pct", "gross_profit", "pending_count"),
        inventory_kpis.select("weighted_coverage", "items_out_of_stock", "dead_stock_value"),
        sales_kpis_row.select("operating_profit", "recurrence_rate"),
    )
    rows = F.array(*[
        F.struct(F.lit(name).alias("kpi"), F.col(src).cast("double").alias("value"),
                 display_amount(F.col(src), kind).alias("display"),
                 _signal(name, F.col(src).cast("double")).alias("signal"))
        for name, src, kind in KPI_SIGNAL_RULES
    ])
    return wide.select(F.inline(rows))
