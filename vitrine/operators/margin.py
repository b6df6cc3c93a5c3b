"""Cost and margin: line margin, per-SKU margin, profits and product profitability.

Unit cost is the catalogue cost of the exact SKU, 0 when the SKU is null,
unknown or has no cost. Because a SKU's unit cost is one value, a SKU's margin
is ``sum(total) - sum(qty) x cost``: the per-SKU operators aggregate first and
join the catalogue afterwards, so the join is SKU-sized rather than line-sized.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import clamp, safe_div
from vitrine.operators.joins import hot_keys, salted_lookup
from vitrine.operators.sales import MONEY_SUM, QTY_SUM, recent
from vitrine.settings import DEFAULT_AS_OF

MARGIN = "decimal(38,7)"


# Widths whose product and difference keep all seven decimals.
EXACT_QTY, EXACT_MONEY = "decimal(18,3)", "decimal(34,4)"


def exact_margin(revenue: str, qty: str, cost: Column) -> Column:
    """``revenue - qty x cost`` of summed columns, exact to the seventh decimal."""
    return (F.col(revenue).cast(EXACT_MONEY) - F.col(qty).cast(EXACT_QTY) * cost).cast(MARGIN)


def unit_costs(products: DataFrame) -> DataFrame:
    return products.select("sku", F.coalesce("cost", F.lit(0).cast("decimal(18,4)")).alias("unit_cost"))


def line_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every valid line with ``unit_cost``, ``cost_total = qty x unit_cost`` and
    ``margin = total - cost_total``, both exact. Best sellers and lines without a SKU are
    spread over several tasks."""
    lines = sales.groupBy("sku").agg(F.count(F.lit(1)).alias("_lines"))
    hot = hot_keys(lines, "sku", "_lines", 256)
    cost = F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(18,4)"))
    return (
        salted_lookup(sales, unit_costs(products), "sku", hot)
        .select(
            "order_id", "created_at", "sku", "channel", "customer_id", "qty", "total",
            cost.alias("unit_cost"),
            (F.col("qty") * cost).cast(MARGIN).alias("cost_total"),
            # Subtracted before widening: a wider operand would cut the seventh decimal.
            (F.col("total") - F.col("qty") * cost).cast(MARGIN).alias("margin"),
        )
    )


def sku_sales(sales: DataFrame) -> DataFrame:
    """``sku, qty_sold, revenue, lines`` per SKU of the valid lines, the null SKU included."""
    return sales.groupBy("sku").agg(
        F.sum("qty").cast(QTY_SUM).alias("qty_sold"),
        F.sum("total").cast(MONEY_SUM).alias("revenue"),
    )


def sku_margin(totals: DataFrame, products: DataFrame) -> DataFrame:
    """``sku, product_name, qty_sold, revenue, margin`` per SKU from per-SKU ``totals``
    (``sku, qty_sold, revenue``, see :func:`sku_sales`), the null SKU included.
    ``product_name`` is the catalogue name, ``'Unknown'`` without one."""
    names = products.select("sku", "product_name", "cost")
    cost = F.coalesce(F.col("cost"), F.lit(0).cast("decimal(18,4)"))
    return (
        totals.select("sku", "qty_sold", "revenue")
        .join(names, "sku", "left")
        .select(
            "sku",
            F.coalesce("product_name", F.lit("Unknown")).alias("product_name"),
            "qty_sold", "revenue",
            exact_margin("revenue", "qty_sold", cost).alias("margin"),
            (F.col("qty_sold").cast(EXACT_QTY) * cost).cast(MARGIN).alias("_cost_total"),
        )
    )


def operating_profit(margin_by_sku: DataFrame) -> DataFrame:
    """All-time ``operating_profit = sum(margin)`` and ``total_cost = sum(cost_total)``
    from :func:`sku_margin` rows; both 0 without lines."""
    return margin_by_sku.agg(
        F.coalesce(F.sum("margin"), F.lit(0)).cast(MARGIN).alias("operating_profit"),
        F.coalesce(F.sum("_cost_total"), F.lit(0)).cast(MARGIN).alias("total_cost"),
    )


def gross_profit(sales: DataFrame, products: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 days: int = 30) -> DataFrame:
    """Margin of the current period: one row, 0 without lines."""
    current = sku_margin(sku_sales(recent(sales, as_of, days)), products)
    return current.agg(F.coalesce(F.sum("margin"), F.lit(0)).cast(MARGIN).alias("gross_profit"))


def sku_price_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``sku, avg_price, unit_cost`` per non-null SKU: realised price = revenue / quantity
    (0 without quantity) and the catalogue cost (0 when absent)."""
    return (
        sku_sales(sales.where(F.col("sku").isNotNull()))
        .join(unit_costs(products), "sku", "left")
        .select(
            "sku",
            safe_div("revenue", "qty_sold").alias("avg_price"),
            F.coalesce("unit_cost", F.lit(0).cast("decimal(18,4)")).alias("unit_cost"),
        )
    )


def product_profitability(margin_by_sku: DataFrame, main_channels: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`sku_margin` rows plus ``margin_pct``, ``main_channel`` (``'N/A'`` without one),
    ``avg_price`` and ``unit_cost``."""
    costs = unit_costs(products)
    return (
        margin_by_sku.join(main_channels.select("sku", "main_channel"), "sku", "left")
        .join(costs, "sku", "left")
        .select(
            "sku", "product_name", "qty_sold", "revenue", "margin",
            safe_div(F.col("margin").cast("double") * 100.0, "revenue").alias("margin_pct"),
            F.coalesce("main_channel", F.lit("N/A")).alias("main_channel"),
            F.when(F.col("sku").isNull(), F.lit(0.0)).otherwise(safe_div("revenue", "qty_sold")).alias("avg_price"),
            F.when(F.col("sku").isNull(), F.lit(0).cast("decimal(18,4)"))
            .otherwise(F.coalesce("unit_cost", F.lit(0).cast("decimal(18,4)"))).alias("unit_cost"),
        )
    )


def top_margin_products(profitability: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the largest margin amount, ties by SKU (null SKU last)."""
    return (
        profitability.orderBy(F.col("margin").desc(), F.col("sku").asc_nulls_last())
        .limit(n)
        .withColumn("margin_pct_norm", clamp("margin_pct", 0.0, 100.0) / 100.0)
    )
