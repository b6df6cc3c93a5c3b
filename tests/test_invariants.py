"""Invariants that tie the jobs together, checked on the odd tables (nulls, copies, repeated keys)."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine.plans import retail_jobs


def odd() -> str:
    return os.path.join(data_root(), "odd")


def test_daily_cohort_sums_to_total_revenue(spark):
    cohort = retail_jobs.daily_cohort(spark, odd()).agg(F.sum("revenue")).first()[0]
    assert cohort == retail_jobs.sales_totals(spark, odd()).first().total_revenue


def test_abc_stock_value_sums_to_total_stock_value(spark):
    split = retail_jobs.abc_stock_value(spark, odd()).agg(F.sum("value")).first()[0]
    assert split == retail_jobs.total_stock_value(spark, odd()).first().total_stock_value


def test_sku_margin_equals_line_margin_grouped(spark):
    lines = retail_jobs.line_margin(spark, odd()).groupBy("sku").agg(
        F.sum("qty").alias("q"), F.sum("total").alias("r"), F.sum("margin").alias("m"))
    grouped = {r.sku: (r.q, r.r, r.m) for r in lines.collect()}
    per_sku = {r.sku: (r.qty_sold, r.revenue, r.margin) for r in retail_jobs.sku_margin(spark, odd()).collect()}
    assert per_sku == grouped


def test_operating_profit_plus_cost_is_revenue(spark):
    op = retail_jobs.operating_profit(spark, odd()).first()
    assert op.operating_profit + op.total_cost == retail_jobs.sales_totals(spark, odd()).first().total_revenue


def test_cancelled_lines_change_no_revenue_figure(spark, out_dir):
    # Copy the odd tables and append every line again with a cancelled status.
    folder = os.path.join(out_dir, "tables")
    os.makedirs(folder)
    for name in ("order_lines", "product_catalog", "stock_levels"):
        table = pq.read_table(os.path.join(odd(), f"{name}.parquet"))
        if name == "order_lines":
            import pyarrow as pa
            import pyarrow.compute as pc
            cancelled = table.set_column(table.schema.get_field_index("status"), "status",
                                         pc.cast(pa.array(["CANCELADO"] * table.num_rows), pa.string()))
            table = pa.concat_tables([table, cancelled])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    for job in ("sales_totals", "sku_rollup", "channel_share", "abc_classification", "daily_cohort"):
        a = sorted(map(tuple, getattr(retail_jobs, job)(spark, odd()).collect()), key=repr)
        b = sorted(map(tuple, getattr(retail_jobs, job)(spark, folder).collect()), key=repr)
        assert a == b, job
