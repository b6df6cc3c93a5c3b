"""First purchase versus returning customers.

A line is ``new`` when its customer is known and its time equals that
customer's earliest valid line (every line tied at that instant is new);
otherwise it is ``returning``, and a null customer is always returning. The
walk-in buyer id is an ordinary id, so it can hold a large share of all lines:
the rate and the daily split are computed with aggregations only (combined
map-side), and the line-level labels join a one-row-per-customer table with hot customers
split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.channels import daily_channels
from vitrine.operators.joins import hot_keys, salted_lookup
from vitrine.operators.sales import MONEY_SUM


def first_purchases(sales: DataFrame) -> DataFrame:
    """``customer_id, first_at, lines`` for every known customer."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("first_at"), F.count(F.lit(1)).alias("lines"))
    )


def customer_recurrence(sales: DataFrame, max_hot: int = 256, salts: int = 32) -> DataFrame:
    """Every valid line with ``customer_type`` ``new`` or ``returning``.

    Each line needs its customer's first instant, a lookup join on the customer id.
    Customers holding more than ``1 / max_hot`` of the lines (the walk-in buyer) are
    split over ``salts`` tasks (see :mod:`vitrine.operators.joins`)."""
    firsts = first_purchases(sales)
    hot = hot_keys(firsts, "customer_id", "lines", max_hot)
    is_new = F.col("customer_id").isNotNull() & (F.col("created_at") == F.col("first_at"))
    lookup = firsts.select("customer_id", "first_at")
    return salted_lookup(sales, lookup, "customer_id", hot, salts).select(
        "order_id", "created_at", "total", "channel", "sku", "customer_id",
        F.when(is_new, F.lit("new")).otherwise(F.lit("returning")).alias("customer_type"),
    )


def _first_instants(sales: DataFrame) -> DataFrame:
    """Per known customer, its first instant with the revenue and line count at that instant."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "created_at")
        .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .groupBy("customer_id")
        .agg(F.min_by(F.struct("created_at", "revenue", "lines"), F.col("created_at")).alias("f"))
        .select(F.col("f.created_at").alias("created_at"), F.col("f.revenue").alias("revenue"),
                F.col("f.lines").alias("lines"))
    )


def customer_days(sales: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per day with lines, revenue and lines of all customers (``all_rev, all_lines``) and of first
    purchases (``new_rev, new_lines``). ``totals`` takes daily sums that are already at hand
    (``sale_date, revenue, lines``, also in several rows a day) and saves a pass over the lines."""
    if totals is None:
        totals = daily_channels(sales)
    all_days = totals.groupBy("sale_date").agg(F.sum("revenue").alias("all_rev"), F.sum("lines").alias("all_lines"))
    new_days = (
        _first_instants(sales)
        .groupBy(F.to_date("created_at").alias("sale_date"))
        .agg(F.sum("revenue").alias("new_rev"), F.sum("lines").alias("new_lines"))
    )
    return all_days.join(new_days, "sale_date", "left").select(
        "sale_date", "all_rev", "all_lines",
        F.coalesce("new_rev", F.lit(0)).alias("new_rev"), F.coalesce("new_lines", F.lit(0)).alias("new_lines"),
    )


def recurrence_rate(days: DataFrame) -> DataFrame:
    """One row: ``100 x returning lines / all lines`` (0 without lines), from :func:`customer_days`."""
    sums = days.agg(F.sum("all_lines").alias("all_lines"), F.sum("new_lines").alias("new_lines"))
    return sums.select(
        F.when(F.col("all_lines") > 0,
               (F.col("all_lines") - F.col("new_lines")).cast("double") * 100.0 / F.col("all_lines"))
        .otherwise(F.lit(0.0)).alias("recurrence_rate")
    )


def daily_cohort(days: DataFrame) -> DataFrame:
    """``sale_date, customer_type, revenue``: all-time revenue per day of new and of returning
    lines, from :func:`customer_days`; only combinations with lines appear."""
    new = days.where(F.col("new_lines") > 0).select(
        "sale_date", F.lit("new").alias("customer_type"), F.col("new_rev").cast(MONEY_SUM).alias("revenue"))
    returning = days.where(F.col("all_lines") > F.col("new_lines")).select(
        "sale_date", F.lit("returning").alias("customer_type"),
        (F.col("all_rev") - F.col("new_rev")).cast(MONEY_SUM).alias("revenue"))
    return new.unionByName(returning)
