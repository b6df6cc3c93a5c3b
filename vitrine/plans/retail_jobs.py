"""Retail jobs: each takes a Spark session and the folder holding the tables
(``order_lines``, ``product_catalog``, ``stock_levels`` as ``<name>.parquet``)
and returns the job's result as a DataFrame.

Single-output jobs compose lazily and write nothing; the caller decides how to
consume the frame. Jobs with outputs (cleaning, reports, exports) write to
``out_dir``, by default below ``spark.checkpoint.dir``, and return what they
wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.expressions import days_before
from vitrine.operators import abc as abc_ops
from vitrine.operators import channels, customers, history, inventory, margin, quality, rollup, sales
from vitrine.plans import exports, reports
from vitrine.plans.runs import (
    RETAIL_TABLES,
    clean_once,
    default_out_dir,
    lazy_frames,
    lazy_sales,
    persisted_frames,
    products_of,
    raw_order_lines,
    stock_of,
    tables_signature,
    write_outputs,
)
from vitrine.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from vitrine.sources import retail
from vitrine.sources.storage import run_key

AS_OF = DEFAULT_AS_OF


# Loading -------------------------------------------------------------------------------------

def load_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the sales export into the shared folder, quarantining unusable order times;
    returns the cleaned lines (cancelled ones included)."""
    folders, _ = clean_once(spark, data_dir, out_dir or default_out_dir(spark))
    return retail.read_clean_sales(spark, folders)


def order_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantined lines of the same cleaning run, raw values kept."""
    folders, _ = clean_once(spark, data_dir, out_dir or default_out_dir(spark))
    return retail.read_quarantine(spark, folders)


def valid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines that count as revenue: every status except exactly 'cancelado'."""
    return lazy_sales(spark, data_dir)


def load_retail_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the catalogue and the stock snapshot (no rows when clean)."""
    return retail.key_violations(products_of(spark, data_dir), stock_of(spark, data_dir))


# Sales ---------------------------------------------------------------------------------------

def period_slice(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Valid lines of the last 2 x days, labelled current or prior period."""
    return sales.period_slice(lazy_sales(spark, data_dir, days_before(as_of, 2 * days)), as_of, days)


def revenue_growth(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Revenue of the current period against the prior one, with the change in percent."""
    return sales.revenue_growth(lazy_sales(spark, data_dir, days_before(as_of, 2 * days)), as_of, days)


def average_ticket(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Current-period revenue per sales line."""
    return sales.average_ticket(lazy_sales(spark, data_dir, days_before(as_of, days)), as_of, days)


def prior_daily_average(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Prior-period revenue per day, the baseline of the daily chart."""
    return sales.prior_daily_average(lazy_sales(spark, data_dir, days_before(as_of, 2 * days)), as_of, days)


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and late lines of any date, largest value first, for follow-up."""
    return sales.pending_orders(lazy_sales(spark, data_dir))


def pending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of the open and late lines."""
    return sales.pending_summary(lazy_sales(spark, data_dir).where(sales.is_pending()))


def resolve_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending lines with an order number taken from order_id, else id, else a running number."""
    return sales.resolve_order_id(sales.pending_orders(lazy_sales(spark, data_dir)))


def daily_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Revenue per calendar day of the current period."""
    return sales.daily_revenue(lazy_sales(spark, data_dir, days_before(as_of, days)), as_of, days)


def daily_revenue_vs_prior(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                           days: int = 90) -> DataFrame:
    """Daily revenue of the last 90 days beside the revenue 90 days earlier."""
    return sales.daily_revenue_vs_prior(lazy_sales(spark, data_dir, days_before(as_of, 2 * days + 1)), as_of, days)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue and number of valid lines."""
    return sales.sales_totals(lazy_sales(spark, data_dir))


# Per SKU -------------------------------------------------------------------------------------

def sku_rollup(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per-SKU summary: all-time revenue and quantity, last sale, 30-day revenue, 90-day quantity, lines."""
    return rollup.sku_rollup(lazy_sales(spark, data_dir), as_of)


def sku_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int | None = None) -> DataFrame:
    """Revenue per SKU, all-time or over the current period."""
    return rollup.sku_revenue(lazy_sales(spark, data_dir), as_of, days)


def sku_revenue_share(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Each SKU's fraction of current-period revenue."""
    return rollup.sku_revenue_share(lazy_sales(spark, data_dir, days_before(as_of, days)), as_of, days)


def sales_velocity(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 90) -> DataFrame:
    """Units sold per day for each SKU over the last 90 days."""
    return rollup.sales_velocity(lazy_sales(spark, data_dir, days_before(as_of, days)), as_of, days)


def days_without_sale(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every catalogue product with its last sale and the whole days since."""
    return rollup.days_without_sale(rollup.last_sales(lazy_sales(spark, data_dir)), products_of(spark, data_dir),
                                    as_of)


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto class A, B or C of every sold SKU by all-time revenue."""
    return abc_ops.abc_classification(rollup.sku_revenue(lazy_sales(spark, data_dir)))


def abc_classification_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of every sold SKU with each share within 0.001 of the exact one, shuffling
    only the SKUs of heavy revenue buckets."""
    return abc_ops.abc_classification_approx(rollup.sku_revenue(lazy_sales(spark, data_dir)))


def line_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line with its catalogue unit cost, line cost and margin."""
    return margin.line_margin(lazy_sales(spark, data_dir), products_of(spark, data_dir))


def sku_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time quantity, revenue and margin per SKU with its catalogue name."""
    return margin.sku_margin(margin.sku_sales(lazy_sales(spark, data_dir)), products_of(spark, data_dir)) \
        .drop("_cost_total")


def operating_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time margin and cost of goods over every valid line."""
    return margin.operating_profit(
        margin.sku_margin(margin.sku_sales(lazy_sales(spark, data_dir)), products_of(spark, data_dir)))


def gross_profit(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Margin earned over the current period."""
    return margin.gross_profit(lazy_sales(spark, data_dir, days_before(as_of, days)), products_of(spark, data_dir), as_of, days)


def sku_price_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average realised unit price and catalogue unit cost per SKU."""
    return margin.sku_price_cost(lazy_sales(spark, data_dir), products_of(spark, data_dir))


def _profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    s, products = lazy_sales(spark, data_dir), products_of(spark, data_dir)
    by_sku = margin.sku_margin(margin.sku_sales(s), products).drop("_cost_total")
    return margin.product_profitability(by_sku, channels.main_channel(s), products)


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU revenue, margin, margin percentage, main channel, price and cost."""
    return _profitability(spark, data_dir)


def top_margin_products(spark: SparkSession, data_dir: str, n: int = DEFAULTS.margin_n) -> DataFrame:
    """The products with the largest all-time margin amount."""
    return margin.top_margin_products(_profitability(spark, data_dir), n)


# Channels and customers ----------------------------------------------------------------------

def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per sales channel and its share of channel revenue."""
    return channels.channel_share(lazy_sales(spark, data_dir))


def best_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the most all-time revenue and its share."""
    return channels.best_channel(channels.channel_share(lazy_sales(spark, data_dir)))


def main_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each SKU, the channel that brought it the most revenue."""
    return channels.main_channel(lazy_sales(spark, data_dir))


def channel_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per calendar day and channel."""
    return channels.channel_evolution(lazy_sales(spark, data_dir))


def customer_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line labelled as a customer's first purchase or a returning one."""
    return customers.customer_recurrence(lazy_sales(spark, data_dir))


def recurrence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines that come from returning customers."""
    return customers.recurrence_rate(customers.customer_days(lazy_sales(spark, data_dir)))


def daily_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day split between new and returning customers."""
    return customers.daily_cohort(customers.customer_days(lazy_sales(spark, data_dir)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, and for how much."""
    return history.customer_retention(lazy_sales(spark, data_dir))


def executive_history(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Revenue, ticket and profit of the trailing period as they stood on every past day."""
    return history.executive_history(lazy_sales(spark, data_dir), products_of(spark, data_dir), as_of, days)


# Data quality --------------------------------------------------------------------------------

def retail_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows with each kind of defect in the retail tables, and the revenue they touch."""
    return quality.retail_data_audit(raw_order_lines(spark, data_dir), products_of(spark, data_dir),
                                     stock_of(spark, data_dir))


def unmatched_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold SKUs missing from the catalogue, the SKU each probably stands for, and the cost left out."""
    return quality.unmatched_skus(lazy_sales(spark, data_dir), products_of(spark, data_dir))


# Stock ---------------------------------------------------------------------------------------

def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock row valued at its unit cost, unusable numbers as zero."""
    return inventory.stock_valuation(stock_of(spark, data_dir))


def total_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of all stock on hand."""
    return inventory.total_stock_value(inventory.stock_valuation(stock_of(spark, data_dir)))


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows at exactly zero and their share of all stock rows."""
    return inventory.stockout_rate(inventory.stock_valuation(stock_of(spark, data_dir)))


def distinct_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct SKU and name pairs of the catalogue."""
    return inventory.distinct_product_names(products_of(spark, data_dir))


def _coverage(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    recent = lazy_sales(spark, data_dir, days_before(as_of, DEFAULTS.long_days))
    velocity = rollup.sales_velocity(recent, as_of, DEFAULTS.long_days)
    return inventory.stock_coverage(inventory.stock_valuation(stock_of(spark, data_dir)), velocity)


def stock_coverage(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Days of stock left at the 90-day selling pace, for every stock row."""
    return _coverage(spark, data_dir, as_of).select(*inventory.COVERAGE_COLUMNS)


def replenishment_plan(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                       reorder_days: int = DEFAULTS.reorder_days) -> DataFrame:
    """Every stock row flagged to buy when it covers less than 15 days."""
    plan = inventory.replenishment_plan(_coverage(spark, data_dir, as_of), reorder_days)
    return plan.select(*inventory.PLAN_COLUMNS)


def stockout_risk(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                  horizon: int = DEFAULTS.urgent_horizon) -> DataFrame:
    """Stock rows that sell, have stock and run out within the horizon."""
    return inventory.stockout_risk(_coverage(spark, data_dir, as_of), horizon).select(*inventory.RISK_COLUMNS)


def stockout_lost_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                          horizon: int = DEFAULTS.urgent_horizon, markup: float = DEFAULTS.markup) -> DataFrame:
    """Revenue likely lost over the horizon by SKUs about to run out."""
    risk = inventory.stockout_risk(_coverage(spark, data_dir, as_of), horizon)
    return inventory.stockout_lost_revenue(risk, horizon, markup)


def urgent_stockouts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                     n: int = DEFAULTS.urgent_n) -> DataFrame:
    """The ten SKUs closest to running out within 7 days."""
    risk = inventory.stockout_risk(_coverage(spark, data_dir, as_of), DEFAULTS.urgent_horizon)
    return inventory.urgent_stockouts(risk, products_of(spark, data_dir), n)


def stockout_watchlist(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                       n: int = DEFAULTS.watch_n) -> DataFrame:
    """The SKUs with the least cover among those running out within 30 days."""
    risk = inventory.stockout_risk(_coverage(spark, data_dir, as_of), DEFAULTS.watch_horizon)
    return inventory.stockout_watchlist(risk.select(*inventory.RISK_COLUMNS), products_of(spark, data_dir), n)


def weighted_coverage(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Average days of cover weighted by stock value."""
    return inventory.weighted_coverage(_coverage(spark, data_dir, as_of))


def key_sku_stockout(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                     min_share: float = DEFAULTS.key_min_share, max_days: int = DEFAULTS.key_max_days) -> DataFrame:
    """SKUs above 5% of recent revenue that run out within 5 days."""
    recent = lazy_sales(spark, data_dir, days_before(as_of, DEFAULTS.short_days))
    shares = rollup.sku_revenue_share(recent, as_of, DEFAULTS.short_days, keep_base=True)
    return inventory.key_sku_stockout(shares, _coverage(spark, data_dir, as_of), min_share, max_days)


def inventory_health(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """One row per stock row: value, cover, reorder flag, idle days and ABC class."""
    return lazy_frames(spark, data_dir, as_of).health()


def strategic_status(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every stock row sorted into stock-out, hero, critical dead, slow or normal."""
    return inventory.strategic_status(lazy_frames(spark, data_dir, as_of).health())


def dead_stock(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
               idle_days: int = DEFAULTS.idle_days) -> DataFrame:
    """Stock rows of products idle for more than 90 days."""
    return inventory.dead_stock(lazy_frames(spark, data_dir, as_of).health(), idle_days)


def top_dead_stock(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, n: int = DEFAULTS.dead_n) -> DataFrame:
    """The idle products tying up the most stock value."""
    return inventory.top_dead_stock(inventory.dead_stock(lazy_frames(spark, data_dir, as_of).health()), n)


def dead_stock_value(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Total value of stock idle for more than 90 days."""
    return inventory.dead_stock_value(inventory.dead_stock(lazy_frames(spark, data_dir, as_of).health()))


def abc_stock_value(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stock value held in each class A, B and C."""
    return abc_ops.abc_stock_value(lazy_frames(spark, data_dir, as_of).health())


def catalog_dead_stock(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                       idle_days: int = DEFAULTS.idle_days) -> DataFrame:
    """Catalogue products idle for more than 90 days with the stock value they tie up."""
    f = lazy_frames(spark, data_dir, as_of)
    return inventory.catalog_dead_stock(f.recency(), f.valued(), idle_days)


def top_catalog_dead_stock(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                           n: int = DEFAULTS.catalog_dead_n) -> DataFrame:
    """The five idle catalogue products tying up the most stock value."""
    f = lazy_frames(spark, data_dir, as_of)
    return inventory.top_catalog_dead_stock(inventory.catalog_dead_stock(f.recency(), f.valued()), n)


# Reports -------------------------------------------------------------------------------------

def _report(spark: SparkSession, data_dir: str, builder, name: str, as_of: datetime,
            out_dir: str | None, settings: Settings) -> DataFrame:
    out = out_dir or default_out_dir(spark)
    frames, key = persisted_frames(spark, data_dir, out, as_of, settings)
    paths = write_outputs(builder(frames), f"{out}/{name}/{key}")
    return spark.read.parquet(paths[name])


def executive_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                     out_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the executive KPI row and its detail lists; returns the KPI row."""
    return _report(spark, data_dir, reports.executive_report, "executive_report", as_of, out_dir, settings)


def inventory_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                     out_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the inventory KPI row, its detail tables and the ABC export; returns the KPI row."""
    out = out_dir or default_out_dir(spark)
    frames, key = persisted_frames(spark, data_dir, out, as_of, settings)
    outputs = reports.inventory_report(frames)
    paths = write_outputs(outputs, f"{out}/inventory_report/{key}")
    status = spark.read.parquet(paths["strategic_status"])
    rows = exports.write_rows(exports.abc_report_export(status), f"{out}/inventory_report/{key}/export_abc_report_rows")
    exports.write_single_csv(rows, exports.ABC_HEADERS, f"{out}/inventory_report/{key}/export_abc_report")
    return spark.read.parquet(paths["inventory_report"])


def sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the sales KPI row and its detail tables; returns the KPI row."""
    return _report(spark, data_dir, reports.sales_report, "sales_report", AS_OF, out_dir, settings)


def kpi_signals(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                out_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Headline KPIs as rows with a value, a display text and a signal. Shares the cleaned lines
    and the intermediate tables of the reports, which are written once."""
    f, _ = persisted_frames(spark, data_dir, out_dir or default_out_dir(spark), as_of, settings)
    return reports.kpi_signals(reports.executive_report(f)["executive_report"],
                               reports.inventory_report(f)["inventory_report"],
                               reports.sales_report(f)["sales_report"])


# Exports -------------------------------------------------------------------------------------

def _export(spark: SparkSession, df: DataFrame, headers, name: str, key: str, out_dir: str | None) -> DataFrame:
    out = out_dir or default_out_dir(spark)
    rows = exports.write_rows(df, f"{out}/{name}_rows/{key}")
    exports.write_single_csv(rows, headers, f"{out}/{name}/{key}")
    return rows


def export_pending_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the pending-lines spreadsheet (one CSV with Portuguese headers); returns its rows."""
    s = lazy_sales(spark, data_dir)
    df = exports.pending_orders_export(sales.pending_orders(s))
    return _export(spark, df, exports.PENDING_HEADERS, "export_pending_orders",
                   run_key(tables_signature(spark, data_dir, "order_lines")), out_dir)


def export_abc_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Writes the ABC and strategic-status spreadsheet of every stock row; returns its rows."""
    f = lazy_frames(spark, data_dir, as_of)
    df = exports.abc_report_export(inventory.strategic_status(f.health()))
    return _export(spark, df, exports.ABC_HEADERS, "export_abc_report",
                   run_key(as_of.isoformat(), tables_signature(spark, data_dir, *RETAIL_TABLES)), out_dir)


def export_replenishment(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Writes the purchase-list spreadsheet of every stock row; returns its rows."""
    products = products_of(spark, data_dir)
    plan = inventory.replenishment_plan(_coverage(spark, data_dir, as_of)).select(*inventory.PLAN_COLUMNS)
    df = exports.replenishment_export(inventory.stock_display_name(plan, products))
    return _export(spark, df, exports.REPLENISHMENT_HEADERS, "export_replenishment",
                   run_key(as_of.isoformat(), tables_signature(spark, data_dir, *RETAIL_TABLES)), out_dir)


def export_dead_stock(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Writes the spreadsheet of the idle products tying up the most value; returns its rows."""
    f = lazy_frames(spark, data_dir, as_of)
    df = exports.dead_stock_export(inventory.top_dead_stock(inventory.dead_stock(f.health())))
    return _export(spark, df, exports.DEAD_STOCK_HEADERS, "export_dead_stock",
                   run_key(as_of.isoformat(), tables_signature(spark, data_dir, *RETAIL_TABLES)), out_dir)


# Nightly refresh -----------------------------------------------------------------------------

REFRESH_OUTPUTS = [
    "executive_report", "pending_orders", "daily_revenue_vs_prior", "daily_revenue", "urgent_stockouts",
    "top_catalog_dead_stock", "inventory_report", "replenishment_plan", "inventory_health",
    "stockout_watchlist", "top_dead_stock", "abc_stock_value", "sales_report", "channel_share",
    "daily_cohort", "channel_evolution", "top_margin_products",
]


def nightly_dashboard_refresh(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                              out_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Load and check the retail tables, compute the three reports as of one time and
    write every output to its own folder. Returns ``output, rows`` per output.

    A rerun after a stop finds the committed outputs and redoes only the missing ones."""
    out = out_dir or default_out_dir(spark)
    violations = load_retail_reference(spark, data_dir)
    frames, key = persisted_frames(spark, data_dir, out, as_of, settings)
    base = f"{out}/nightly_dashboard_refresh/{key}"
    write_outputs({"retail_key_violations": violations}, base)
    outputs: dict[str, DataFrame] = {}
    outputs.update(reports.executive_report(frames))
    outputs.update(reports.inventory_report(frames))
    outputs.update(reports.sales_report(frames))
    outputs = {name: outputs[name] for name in REFRESH_OUTPUTS}
    paths = write_outputs(outputs, base)
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda n: (n, spark.read.parquet(paths[n]).count()), REFRESH_OUTPUTS))
    return spark.createDataFrame(counts, "output string, rows bigint")
