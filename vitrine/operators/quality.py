"""Defects of the retail tables and the revenue they touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import parse_decimal_text, parse_wallclock, unusable_decimal_text
from vitrine.operators.margin import EXACT_QTY, MARGIN
from vitrine.operators.sales import MONEY_SUM, valid_sales


def _found(rows: Column, revenue: Column) -> list[Column]:
    return [F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(revenue, F.lit(0)).cast(MONEY_SUM).alias("revenue")]


def _by_flag(df: DataFrame, checks: dict[str, Column], rows: str | None = None) -> DataFrame:
    """``check, rows, revenue`` for every named condition, from one aggregation over ``df``. The
    column ``rows`` says how many rows each row stands for (one without it)."""
    count = F.lit(1) if rows is None else F.col(rows)
    one = df.agg(*[F.struct(*_found(F.sum(F.when(cond, count)), F.sum(F.when(cond, F.col("total"))))).alias(name)
                   for name, cond in checks.items()])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name)["rows"].alias("rows"), F.col(name)["revenue"].alias("revenue"))
        for name in checks])))


def _line_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row: 32 bytes that are equal for rows equal in every column, null
    equal to null, and for no others. Each value follows its length in bytes, so that no text can
    pass for a column's end; a null has no length."""
    parts = []
    for name in df.columns:
        text = F.unix_micros(name).cast("string") if dict(df.dtypes)[name] == "timestamp" else F.col(name).cast("string")
        parts += [F.coalesce(F.octet_length(text).cast("string"), F.lit("")), F.lit(":"), F.coalesce(text, F.lit(""))]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def retail_data_audit(raw: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """``check, rows, revenue``: one row for every kind of defect, also when none is found.

    ``raw`` is the uncleaned export. ``bad_time``, ``bad_total``, ``bad_qty`` and
    ``repeated_line`` (all but one of equal rows) cover all of it; the ``null_*`` checks,
    ``unknown_sku`` and ``null_cost`` cover the lines that count as revenue. Checks of the
    stock and the catalogue have no revenue."""
    total = parse_decimal_text("total", "decimal(18,4)")
    every_line = _by_flag(
        raw.select(parse_wallclock("created_at").isNull().alias("time"),
                   unusable_decimal_text("total", "decimal(18,4)").alias("amount"),
                   unusable_decimal_text("qty", "decimal(14,3)").alias("qty"), total.alias("total")),
        {"bad_time": F.col("time"), "bad_total": F.col("amount"), "bad_qty": F.col("qty")})

    copies = raw.select(_line_digest(raw).alias("line"), total.alias("total")).groupBy("line", "total").agg(
        (F.count(F.lit(1)) - 1).alias("copies")).where("copies > 0")
    repeated = copies.agg(*_found(F.sum("copies"), F.sum(F.col("copies").cast("decimal(15,0)") * F.col("total")))) \
        .select(F.lit("repeated_line").alias("check"), "rows", "revenue")

    lines = valid_sales(raw.select(
        parse_wallclock("created_at").alias("created_at"), F.lower("status").alias("status"), total.alias("total"),
        "sku", "channel", "customer_id")).where(F.col("created_at").isNotNull())
    nulls = _by_flag(lines, {f"null_{name}": F.col(column).isNull() for name, column in
                             (("sku", "sku"), ("channel", "channel"), ("customer", "customer_id"))})

    per_sku = lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))
    catalogue = products.groupBy("sku").agg(F.bool_or(F.col("cost").isNull()).alias("no_cost"))
    against_catalogue = _by_flag(
        per_sku.join(catalogue, "sku", "left"),
        {"unknown_sku": F.col("no_cost").isNull(), "null_cost": F.col("no_cost")}, rows="lines")

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("check"), "rows", F.lit(None).cast(MONEY_SUM).alias("revenue"))

    parts = [repeated, nulls, against_catalogue,
             counted("negative_stock", stock.where(F.col("on_hand") < 0)),
             counted("stock_without_product", stock.join(products, "sku", "left_anti")),
             counted("product_without_stock", products.join(stock, "sku", "left_anti"))]
    for part in parts:
        every_line = every_line.unionByName(part)
    return every_line


def unmatched_skus(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sold SKUs that the catalogue lacks, with the one catalogue SKU that differs only in case
    and outer spaces (null when none or several do) and the cost that reported margins miss."""
    sold = sales.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").cast(MONEY_SUM).alias("revenue"),
        F.max("created_at").alias("last_sale"), F.sum("qty").alias("_qty"))
    plain = F.lower(F.trim("sku"))
    catalogue = products.where(F.col("sku").isNotNull()).groupBy(plain.alias("_plain")).agg(
        F.min("sku").alias("suggested_sku"), F.max("sku").alias("_last"), F.max("cost").alias("_cost"))
    only = catalogue.where(F.col("suggested_sku") == F.col("_last")).drop("_last")
    missing = F.col("_qty").cast(EXACT_QTY) * F.coalesce("_cost", F.lit(0).cast("decimal(18,4)"))
    return (
        sold.join(products, "sku", "left_anti")
        .withColumn("_plain", plain)
        .join(only, "_plain", "left")
        .select("sku", "lines", "revenue", "last_sale", "suggested_sku", missing.cast(MARGIN).alias("missing_cost"))
    )
