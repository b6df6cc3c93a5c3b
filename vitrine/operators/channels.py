"""Sales-channel operators. Channels compare exactly as stored (case, spaces and
Unicode form matter); lines with a null channel count in the sales totals but
in no channel figure."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.rollup import with_total
from vitrine.operators.sales import MONEY_SUM


def daily_channels(sales: DataFrame) -> DataFrame:
    """``sale_date, channel, revenue, lines`` for every date and channel with lines, the null
    channel included: a small table from which totals, shares and the evolution follow."""
    return sales.groupBy(F.to_date("created_at").alias("sale_date"), "channel").agg(
        F.sum("total").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def channel_share(sales: DataFrame) -> DataFrame:
    """``channel, revenue, pct`` all-time, ``pct = 100 x revenue / max(channel total, 1)``."""
    rev = (
        sales.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    )
    base = F.greatest(F.col("_total"), F.lit(Decimal(1))).cast("double")
    return with_total(rev, "revenue", "_total").select(
        "channel", "revenue", (F.col("revenue").cast("double") * 100.0 / base).alias("pct")
    )


def best_channel(share: DataFrame) -> DataFrame:
    """One row: the channel with the most revenue (ties to the smallest name) and its
    ``pct``; ``'N/A'`` and 0 when there is no channel."""
    pick = F.min_by(F.struct("channel", "pct"), F.struct((-F.col("revenue")).alias("r"), F.col("channel")))
    return share.agg(pick.alias("_best")).select(
        F.coalesce(F.col("_best.channel"), F.lit("N/A")).alias("best_channel"),
        F.coalesce(F.col("_best.pct"), F.lit(0.0)).alias("best_channel_pct"),
    )


def main_channel(sales: DataFrame) -> DataFrame:
    """``sku, main_channel, channel_revenue``: per non-null SKU, the channel with the largest
    all-time revenue, ties to the smallest channel name. Two aggregations, no window,
    so a hot SKU is combined map-side."""
    per_pair = (
        sales.where(F.col("sku").isNotNull() & F.col("channel").isNotNull())
        .groupBy("sku", "channel")
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    )
    pick = F.min_by(F.struct("channel", "revenue"), F.struct((-F.col("revenue")).alias("r"), F.col("channel")))
    return per_pair.groupBy("sku").agg(pick.alias("_m")).select(
        "sku", F.col("_m.channel").alias("main_channel"), F.col("_m.revenue").alias("channel_revenue")
    )


def channel_evolution(sales: DataFrame) -> DataFrame:
    """``sale_date, channel, revenue`` for every date and non-null channel with lines."""
    return (
        sales.where(F.col("channel").isNotNull())
        .groupBy(F.to_date("created_at").alias("sale_date"), "channel")
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    )
