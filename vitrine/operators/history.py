"""Sales over time: the headline figures as of every past day, and customer retention by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.margin import MARGIN, exact_margin, unit_costs
from vitrine.operators.sales import MONEY_SUM, growth_columns
from vitrine.settings import DEFAULT_AS_OF


def _sum_when(cond: Column, value: str, dtype: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast(dtype)


def executive_history(sales: DataFrame, products: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Revenue, ticket and profit as they stood at the start of every day from the day after
    the first line up to ``as_of``, each over the ``days`` before it and compared with the
    ``days`` before those. Costs are those of ``products`` on every date.

    Lines are summed per day first. A day's sums then go to each of the later days that
    count them (``2 x days`` small rows a day), so the work is one pass over the lines
    however many dates are reported."""
    per_sku = (
        sales.groupBy(F.to_date("created_at").alias("day"), "sku")
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"), F.sum("qty").alias("qty"),
             F.count(F.lit(1)).alias("lines"))
    )
    cost = F.coalesce("unit_cost", F.lit(0).cast("decimal(18,4)"))
    profit = (per_sku.join(unit_costs(products), "sku", "left")
              .groupBy("day").agg(F.sum(exact_margin("revenue", "qty", cost)).alias("profit")))
    per_day = (per_sku.groupBy("day").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
               .join(profit, "day"))
    last = F.lit(as_of.date())
    first = sales.agg(F.date_add(F.to_date(F.min("created_at")), 1).alias("first")).where(F.col("first") <= last)
    calendar = first.select(F.explode(F.sequence("first", last)).alias("as_of_date"))
    counted = per_day.select("*", F.explode(F.sequence(F.lit(1), F.lit(2 * days))).alias("age")) \
        .withColumn("as_of_date", F.date_add("day", F.col("age")))
    current = F.col("age") <= days
    totals = calendar.join(counted, "as_of_date", "left").groupBy("as_of_date").agg(
        _sum_when(current, "revenue", MONEY_SUM).alias("revenue_current"),
        _sum_when(~current, "revenue", MONEY_SUM).alias("revenue_prev"),
        _sum_when(current, "lines", "bigint").alias("lines"),
        _sum_when(current, "profit", MARGIN).alias("gross_profit"),
    )
    return growth_columns(totals).select(
        "as_of_date", "revenue_current", "revenue_prev", "delta_pct",
        (F.col("revenue_current").cast("double") / F.greatest("lines", F.lit(1))).alias("avg_ticket"),
        "gross_profit")


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the known customers who first bought in ``cohort_month``, how many bought again
    ``months_later`` months after it, and for how much.

    Lines are summed per customer and month before anything else, so a customer has at most
    one row a month in the steps that follow."""
    month = F.trunc(F.to_date("created_at"), "month")
    per_month = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month.alias("month"))
        .agg(F.sum("total").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = per_month.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "customers",
        (F.col("customers") * 100.0 / F.col("cohort_size")).cast("double").alias("retention_pct"), "revenue")
