"""The dashboards of all shops equal the reports of each shop alone. All rows are made up."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import line, make_tables
from vitrine.operators.dashboards import EXECUTIVE, SALES, shop_cohort_days, shop_sku_sums
from vitrine.plans import reports
from vitrine.plans.dashboards import shop_dashboards
from vitrine.plans.runs import lazy_sales, products_of, stock_of
from vitrine.plans.reports import RetailFrames
from vitrine.sources.shops import load_shops
from vitrine.sources.storage import committed_attempt


def test_all_shops_at_once_equal_each_shop_alone(spark, out_dir):
    rng, flags = random.Random(1), {1: (True, True, True), 2: (True, True, False), 3: (True, False, True), 4: (True, True, True),
                                    5: (False, True, True), 6: (True, False, False)}
    start, lines = datetime(2026, 7, 1), []
    for i in range(600):
        lines.append(line(str(start - timedelta(hours=rng.randint(-20, 2_000))), total=str(rng.randint(-5, 90)), qty=str(rng.randint(0, 4)),
                          status=rng.choice(["pago", "em aberto", "atrasado", "cancelado", None]), channel=rng.choice(["web", "loja", None]),
                          sku=rng.choice(["A", "B", "C", "X", None]), customer_id=rng.choice([None, *(f"C{k}" for k in range(40))]),
                          order_id=f"{rng.choice([1, 1, 1, 2, 3, 5, 6])}-{i}"))
    folder = make_tables(spark, order_lines=lines, product_catalog=[(s, s * 3, Decimal(k)) for k, s in enumerate("ABC", 3)],
                         shops=[(t, "Loja", f"u{t}", None, a, c, False, p, None, 0) for t, (a, c, p) in flags.items()])
    sales = lazy_sales(spark, folder).withColumn("tenant_id", F.substring_index("order_id", "-", 1).cast("long"))
    products = products_of(spark, folder)
    found = {r.tenant_id: r for r in shop_dashboards(sales, load_shops(spark, f"{folder}/shops.parquet"), products, out_dir).collect()}
    assert set(found) == {1, 2, 3, 4}

    def written(name, tenant):
        rows = spark.read.parquet(committed_attempt(spark, f"{out_dir}/{name}")).where(F.col("tenant_id") == tenant)
        return rows.drop("tenant_id")

    for tenant in found:
        alone = RetailFrames.build(sales.where(F.col("tenant_id") == tenant).drop("tenant_id"), products, stock_of(spark, folder))
        for columns, build, name, allowed in ((EXECUTIVE, reports.executive_report, "executive_report", flags[tenant][1]),
                                              (SALES, reports.sales_report, "sales_report", flags[tenant][2])):
            outputs = build(alone)
            row = outputs[name].first()
            for c in columns:
                expected = row[c] if allowed else None
                assert found[tenant][c] == (pytest.approx(expected) if isinstance(expected, float) else expected), (tenant, c)
            for detail in ("pending_orders", "daily_revenue", "channel_share", "daily_cohort", "top_margin_products"):
                if detail in outputs:
                    rows = written(detail, tenant)
                    shared = [c for c in outputs[detail].columns if c in rows.columns]
                    want = outputs[detail].select(*shared).collect() if allowed else []
                    assert sorted(map(str, rows.select(*shared).collect())) == sorted(map(str, want)), (tenant, detail)


def test_each_table_of_sums_reads_and_shuffles_the_lines_once(spark, out_dir):
    folder = make_tables(spark, order_lines=[line("2026-06-01 10:00:00")])
    sales = lazy_sales(spark, folder).withColumn("tenant_id", F.coalesce(F.length("order_id"), F.lit(0)).cast("long"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows at once which shuffles are reused
    try:
        sums, days = (df._jdf.queryExecution().executedPlan().toString() for df in (shop_sku_sums(sales), shop_cohort_days(sales)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert (sums.count("FileScan"), sums.count("Exchange")) == (1, 1)
    assert days.count("FileScan") == 1 and "ReusedExchange" in days
