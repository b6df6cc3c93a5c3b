"""Per-SKU sales aggregates.

:func:`sku_rollup` is the centre of the inventory and margin work: one
``groupBy('sku')`` over valid lines yields all-time revenue and quantity, the
last sale, 30-day revenue and 90-day quantity together. The hash aggregate
combines map-side first, so a best-selling SKU that holds a large share of all
lines costs no more than any other key in the shuffle.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import elapsed_days, ntz_literal
from vitrine.operators.sales import MONEY_SUM, QTY_SUM, recent, since
from vitrine.settings import DEFAULT_AS_OF


def _sum_if(cond, c: str, dtype: str):
    return F.sum(F.when(cond, F.col(c)).otherwise(F.lit(0))).cast(dtype)


ROLLUP_COLUMNS = ["sku", "revenue_all", "qty_all", "last_sale", "revenue_30", "qty_90", "lines"]


def sku_facts(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, short_days: int = 30,
              long_days: int = 90) -> DataFrame:
    """Every per-SKU sales figure the reports need, in one aggregation; the null SKU
    has a row too. Adds ``qty_30`` (current-period quantity) to :data:`ROLLUP_COLUMNS`."""
    return sales.groupBy("sku").agg(
        F.sum("total").cast(MONEY_SUM).alias("revenue_all"),
        F.sum("qty").cast(QTY_SUM).alias("qty_all"),
        F.max("created_at").alias("last_sale"),
        _sum_if(since(as_of, short_days), "total", MONEY_SUM).alias("revenue_30"),
        _sum_if(since(as_of, long_days), "qty", QTY_SUM).alias("qty_90"),
        F.count(F.lit(1)).alias("lines"),
        _sum_if(since(as_of, short_days), "qty", QTY_SUM).alias("qty_30"),
        F.count(F.when(since(as_of, short_days), F.lit(1))).alias("lines_30"),
    )


def sku_rollup(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, short_days: int = 30,
               long_days: int = 90) -> DataFrame:
    """One row per non-null SKU of the valid lines: ``revenue_all, qty_all, last_sale,
    revenue_30, qty_90, lines``."""
    facts = sku_facts(sales.where(F.col("sku").isNotNull()), as_of, short_days, long_days)
    return facts.select(*ROLLUP_COLUMNS)


def sku_revenue(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """``sku, revenue`` per non-null SKU, all-time when ``days`` is None, else over the
    current period."""
    scoped = sales if days is None else recent(sales, as_of, days)
    return (
        scoped.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    )


def with_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Attach the grand total of ``value`` as column ``out`` (0 when there are no rows).

    The total is a one-row aggregate, so broadcasting it is always safe."""
    total = df.agg(F.coalesce(F.sum(value), F.lit(0)).alias(out))
    return df.crossJoin(F.broadcast(total))


def sku_revenue_share(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30,
                      keep_base: bool = False) -> DataFrame:
    """``sku, revenue, share`` with ``share = revenue / max(total, 1)``, a fraction.

    With ``keep_base`` the exact denominator is kept as ``share_base`` so that
    thresholds on the share can be compared without rounding."""
    rev = with_total(sku_revenue(sales, as_of, days), "revenue", "_total")
    base = F.greatest(F.col("_total"), F.lit(Decimal(1))).alias("share_base")
    out = rev.select("sku", "revenue", (F.col("revenue").cast("double") / base.cast("double")).alias("share"), base)
    return out if keep_base else out.drop("share_base")


def sales_velocity(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """``sku, qty_90, daily_qty`` with ``daily_qty = qty_90 / days`` (the divisor stays
    ``days`` even for shorter histories)."""
    return (
        recent(sales, as_of, days).where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("qty").cast(QTY_SUM).alias("qty_90"))
        .withColumn("daily_qty", F.col("qty_90").cast("double") / float(days))
    )


def last_sales(sales: DataFrame) -> DataFrame:
    """``sku, last_sale`` over every valid line, any date."""
    return sales.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.max("created_at").alias("last_sale"))


def days_without_sale(last_sale: DataFrame, products: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every catalogue product with its ``last_sale`` and the whole days elapsed since.

    ``last_sale`` is any frame with ``sku, last_sale`` (the rollup or :func:`last_sales`).
    Never sold gives 0; a sale after ``as_of`` gives a negative count.
    """
    idle = elapsed_days("last_sale", ntz_literal(as_of))
    return (
        products.select("sku", "product_name")
        .join(last_sale.select("sku", "last_sale"), "sku", "left")
        .withColumn("days_without_sale", F.coalesce(idle, F.lit(0)).cast("int"))
    )
