"""Sales-line operators: valid lines, trailing periods, pending lines and revenue KPIs.

Conventions shared by every operator that takes ``sales``:

* ``sales`` are cleaned lines (``vitrine.sources.retail``); cancelled lines are
  removed by :func:`valid_sales` before any revenue is counted.
* "Orders" are lines: tickets, pending counts and recurrence count rows, copies
  included, never distinct order ids or customers.
* Periods are trailing windows of exact 24-hour days ending at ``as_of``. A
  current period has no upper bound, so lines dated after ``as_of`` count as
  current. Bounds are folded to literals so they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import ntz_literal, safe_div, shifted_date
from vitrine.functions.expressions import days_before
from vitrine.operators.ranking import row_number_global
from vitrine.settings import DEFAULT_AS_OF, STATUS_CANCELLED, STATUS_LATE, STATUS_OPEN

MONEY_SUM = "decimal(38,4)"
QTY_SUM = "decimal(38,3)"
SALES_COLUMNS = ["order_id", "created_at", "total", "status", "channel", "sku", "qty", "customer_id"]


def valid_sales(clean: DataFrame, cancelled: str = STATUS_CANCELLED) -> DataFrame:
    """Drop cancelled lines. Open, late, other and null statuses all count as revenue;
    ``'cancelado '`` with a trailing space is not cancelled."""
    return clean.where(~F.col("status").eqNullSafe(F.lit(cancelled)))


def since(as_of: datetime, days: int) -> Column:
    """``created_at >= as_of - days`` as a pushed-down literal bound."""
    return F.col("created_at") >= ntz_literal(days_before(as_of, days))


MONTH_PARTITION = "sale_month"


def recent(sales: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Lines with ``created_at >= as_of - days``. When the lines carry the ``sale_month``
    partition column of a written cleaning run, the same bound is applied to it so that
    older months are pruned before any file is opened."""
    cond = since(as_of, days)
    if MONTH_PARTITION in sales.columns:
        cond = cond & (F.col(MONTH_PARTITION) >= F.lit(days_before(as_of, days).strftime("%Y-%m")))
    return sales.where(cond)


def period_slice(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Label lines ``current`` (``created_at >= as_of - days``) or ``prior``
    (``[as_of - 2·days, as_of - days)``); older lines are dropped."""
    return recent(sales, as_of, 2 * days).withColumn(
        "period", F.when(since(as_of, days), F.lit("current")).otherwise(F.lit("prior"))
    )


def _sum0(c: Column, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def period_totals(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row: ``revenue_current, revenue_prev, lines_current`` in a single pass."""
    cur = since(as_of, days)
    return recent(sales, as_of, 2 * days).agg(
        _sum0(F.when(cur, F.col("total")), MONEY_SUM).alias("revenue_current"),
        _sum0(F.when(~cur, F.col("total")), MONEY_SUM).alias("revenue_prev"),
        F.count(F.when(cur, F.lit(1))).alias("lines_current"),
    )


def growth_columns(totals: DataFrame) -> DataFrame:
    """Add ``delta_pct = 100 x (current - prev) / prev`` (0 when prev is 0)."""
    return totals.withColumn(
        "delta_pct",
        safe_div((F.col("revenue_current") - F.col("revenue_prev")).cast("double") * 100.0, "revenue_prev"),
    )


def revenue_growth(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """``revenue_current, revenue_prev, delta_pct`` of two trailing periods."""
    return growth_columns(period_totals(sales, as_of, days)).select("revenue_current", "revenue_prev", "delta_pct")


def average_ticket(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Current-period revenue per line: revenue / max(lines, 1)."""
    t = period_totals(sales, as_of, days)
    return t.select(
        (F.col("revenue_current").cast("double") / F.greatest(F.col("lines_current"), F.lit(1))).alias("avg_ticket")
    )


def prior_daily_average(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Prior-period revenue / days when positive, else 0. The divisor is always ``days``."""
    t = period_totals(sales, as_of, days)
    return t.select(
        F.when(F.col("revenue_prev") > 0, F.col("revenue_prev").cast("double") / float(days))
        .otherwise(F.lit(0.0)).alias("prior_daily_avg")
    )


def is_pending(statuses: tuple[str, ...] = (STATUS_OPEN, STATUS_LATE)) -> Column:
    return F.col("status").isin(*statuses)


def pending_orders(sales: DataFrame, statuses: tuple[str, ...] = (STATUS_OPEN, STATUS_LATE)) -> DataFrame:
    """All open or late lines, any date, by ``total`` descending then ``order_id`` (nulls last)."""
    return (
        sales.where(is_pending(statuses))
        .select("order_id", "total", "status", "created_at")
        .orderBy(F.col("total").desc(), F.col("order_id").asc_nulls_last())
    )


def pending_summary(pending: DataFrame) -> DataFrame:
    """``pending_count`` (lines) and ``pending_value`` of the pending lines."""
    return pending.agg(
        F.count(F.lit(1)).alias("pending_count"),
        _sum0(F.col("total"), MONEY_SUM).alias("pending_value"),
    )


def resolve_order_id(pending: DataFrame) -> DataFrame:
    """Give every line an order number, decided by column presence, not by nulls:
    ``order_id`` when the input has it, else ``id`` as text, else ``PED-1..n`` numbered
    by ``created_at, total, status`` ascending, nulls first."""
    cols = pending.columns
    if "order_id" in cols:
        return pending
    if "id" in cols:
        return pending.withColumn("order_id", F.col("id").cast("string")).drop("id")
    numbered = row_number_global(pending, [F.col(c) for c in ("created_at", "total", "status")], "_n")
    return numbered.withColumn("order_id", F.concat(F.lit("PED-"), F.col("_n").cast("string"))).drop("_n")


def daily_revenue(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """``sale_date, revenue`` over the current period; days without lines are absent."""
    return (
        recent(sales, as_of, days)
        .groupBy(F.to_date("created_at").alias("sale_date"))
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    )


def daily_revenue_vs_prior(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Current-period revenue per date beside the prior-period revenue of lines whose
    ``created_at + days`` falls on that date. Dates with only prior revenue are absent."""
    cur = since(as_of, days)
    shifted = F.when(cur, shifted_date("created_at")).otherwise(shifted_date("created_at", days))
    return (
        recent(sales, as_of, 2 * days)
        .groupBy(shifted.alias("sale_date"))
        .agg(
            _sum0(F.when(cur, F.col("total")), MONEY_SUM).alias("revenue_current"),
            _sum0(F.when(~cur, F.col("total")), MONEY_SUM).alias("revenue_prev"),
            F.count(F.when(cur, F.lit(1))).alias("_current_lines"),
        )
        .where(F.col("_current_lines") > 0)
        .drop("_current_lines")
    )


def sales_totals(sales: DataFrame) -> DataFrame:
    """All-time ``total_revenue`` and ``total_orders`` (a count of lines)."""
    return sales.agg(
        _sum0(F.col("total"), MONEY_SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    )
