"""Pareto (ABC) classes of SKUs by revenue.

SKUs are ranked by revenue descending, then SKU ascending. ``cum_share`` is the
revenue of a SKU and every SKU ranked before it over ``max(total, 1)``; a SKU is
``A`` up to 0.8, ``B`` up to 0.95 and ``C`` beyond. The share includes the SKU
itself, so a sole SKU is ``C``. The thresholds are compared on exact decimals
(``cum <= 0.8 x base``), never on a rounded double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import running_sum
from vitrine.settings import DEFAULTS


def abc_order() -> list:
    """Ranking of the classification: revenue descending, then SKU ascending."""
    return [-F.col("revenue"), F.col("sku")]


def _classify(ranked: DataFrame, a: float, b: float) -> DataFrame:
    base = F.greatest(F.col("_total"), F.lit(Decimal(1)))
    cum = F.col("_cum")
    return ranked.select(
        "sku",
        F.col("revenue").cast("decimal(38,4)").alias("revenue"),
        (cum.cast("double") / base.cast("double")).alias("cum_share"),
        F.when(cum <= F.lit(Decimal(str(a))) * base, F.lit("A"))
        .when(cum <= F.lit(Decimal(str(b))) * base, F.lit("B"))
        .otherwise(F.lit("C")).alias("abc"),
    )


def abc_classification(sku_revenue: DataFrame, a: float = DEFAULTS.abc_a, b: float = DEFAULTS.abc_b,
                       num_slices: int | None = None) -> DataFrame:
    """``sku, revenue, cum_share, abc`` for every row of ``sku_revenue`` (``sku, revenue``).

    The running sum is computed over slices of the ranking (see
    :mod:`vitrine.operators.ranking`), so no task holds more than its slices of SKUs."""
    ranked = running_sum(sku_revenue.select("sku", "revenue"), abc_order(), "revenue", "_cum", num_slices,
                         total_out="_total")
    return _classify(ranked, a, b)


# Resolution of the revenue buckets of the approximate classification: 512 buckets per
# factor e of revenue, so a bucket spans about 0.2% of revenue.
BUCKETS_PER_E = 512


def _revenue_bucket(revenue: Column) -> Column:
    """Bucket id that grows as the ranking goes on: positive revenues from high to low,
    then zero, then negative revenues from small to large losses."""
    step = F.floor(F.log(F.abs(revenue).cast("double")) * BUCKETS_PER_E)
    return (F.when(revenue > 0, F.lit(1_000_000) - step)
            .when(revenue == 0, F.lit(2_000_000))
            .otherwise(F.lit(3_000_000) + step)).cast("bigint")


def abc_classification_approx(sku_revenue: DataFrame, a: float = DEFAULTS.abc_a, b: float = DEFAULTS.abc_b,
                              tolerance: float = 0.001, num_slices: int | None = None) -> DataFrame:
    """ABC classes with ``cum_share`` within ``tolerance`` of the exact value, with less shuffling.

    SKUs fall into fine revenue buckets in ranking order. Revenue is a decimal, so its
    magnitude spans a bounded range and there are at most some 45,000 buckets per
    sign: the bucket table is small enough to order in one task and to broadcast. A
    bucket is light when it holds one SKU, or absolute revenue of at most ``tolerance`` of
    the total; its SKUs take the cumulative revenue at the end of their bucket, which is off
    by less than the bucket's weight, and need no shuffle of SKU rows. Only SKUs of heavy
    buckets (large groups of nearly equal revenues) go through the exact running sum.
    Shares stay monotone along the ranking, so classes never go back.
    """
    rev = sku_revenue.select("sku", "revenue").withColumn("_bucket", _revenue_bucket(F.col("revenue")))
    per_bucket = rev.groupBy("_bucket").agg(F.sum("revenue").alias("_w"), F.sum(F.abs("revenue")).alias("_absw"),
                                           F.count(F.lit(1)).alias("_skus"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,4)")
    table = (
        per_bucket.withColumn("_total", F.sum("_w").over(Window.partitionBy()))
        .withColumn("_heavy", (F.col("_skus") > 1) & (F.col("_absw") > F.lit(Decimal(str(tolerance))) *
                                                      F.greatest(F.col("_total"), F.lit(Decimal(1)))))
        .withColumn("_bucket_start", F.coalesce(F.sum("_w").over(before), zero))
        .withColumn("_light_before", F.coalesce(
            F.sum(F.when(~F.col("_heavy"), F.col("_w")).otherwise(zero)).over(before), zero))
    )
    placed = rev.join(F.broadcast(table), "_bucket", "inner")
    light = placed.where(~F.col("_heavy")).withColumn("_cum", F.col("_bucket_start") + F.col("_w"))
    heavy_rows = placed.where(F.col("_heavy")).select("sku", "revenue", "_total", "_light_before")
    heavy = running_sum(heavy_rows, abc_order(), "revenue", "_cum_heavy", num_slices) \
        .withColumn("_cum", F.col("_cum_heavy") + F.col("_light_before"))
    cols = ["sku", "revenue", "_cum", "_total"]
    return _classify(light.select(*cols).unionByName(heavy.select(*cols)), a, b)


def abc_stock_value(health: DataFrame) -> DataFrame:
    """``abc, value``: stock value per class, always the three rows A, B and C."""
    spark = health.sparkSession
    zeros = spark.createDataFrame([("A",), ("B",), ("C",)], "abc string").select(
        "abc", F.lit(0).cast("decimal(33,7)").alias("stock_value"))
    return (
        health.select("abc", "stock_value")
        .unionByName(zeros)
        .groupBy("abc")
        .agg(F.sum("stock_value").cast("decimal(38,7)").alias("value"))
    )
