"""Physical-plan checks and properties of the scalable building blocks."""

import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import running_sum
from vitrine.plans import retail_jobs, shop_jobs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")  # else long filters are cut in the plan's text
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_retail_job(spark, sf0001):
    for name in ("sku_margin", "abc_classification", "customer_recurrence", "inventory_health", "daily_cohort",
                 "main_channel", "kpi_signals", "line_margin"):
        plan = _plan(getattr(retail_jobs, name)(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_period_bound_reaches_the_scan_of_the_cleaned_table(spark, sf0001, out_dir):
    clean = retail_jobs.load_order_lines(spark, sf0001, out_dir)
    from vitrine.operators.sales import daily_revenue
    plan = _plan(daily_revenue(clean))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan


def test_trailing_periods_prune_old_months_of_a_cleaning_run(spark, sf0001, out_dir):
    from vitrine.operators.sales import daily_revenue, valid_sales
    from vitrine.plans.runs import clean_once
    from vitrine.sources.retail import read_clean_sales
    path, _ = clean_once(spark, sf0001, out_dir)
    plan = _plan(daily_revenue(valid_sales(read_clean_sales(spark, path, with_month=True))))
    assert re.search(r"PartitionFilters: \[[^\]]*\(sale_month#\d+ >= 2026-", plan)


def test_cleaned_lines_are_written_without_a_shuffle(spark, sf0001, out_dir):
    from vitrine.plans.runs import raw_order_lines
    from vitrine.sources.retail import tag_order_lines, write_tagged_lines
    lines, sc = tag_order_lines(raw_order_lines(spark, sf0001)), spark.sparkContext
    sc.setJobGroup("write-lines", "write cleaned lines")
    try:
        write_tagged_lines(lines, f"{out_dir}/lines")
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("write-lines")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [len(j.stageIds) for j in jobs] == [1]
    assert spark.read.parquet(f"{out_dir}/lines").count() == lines.count()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(retail_jobs.sales_totals(spark, sf0001))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "product_name" not in read and "customer_id" not in read and "channel" not in read


def test_abc_has_no_single_partition_window_over_skus(spark, sf0001):
    df = retail_jobs.abc_classification(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # SKU rows are windowed per slice; the only single-partition exchange carries the slice
    # totals (a few for each shuffle partition).
    assert "hashpartitioning(_slice" in plan
    assert plan.count("Exchange SinglePartition") == 1


def test_audit_log_limit_is_applied_before_the_shuffle(spark, sf0001):
    plan = _plan(shop_jobs.recent_audit_log(spark, sf0001, 20))
    assert "WindowGroupLimit" in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 200), st.booleans()), min_size=0, max_size=60),
       st.integers(1, 6))
def test_running_sum_equals_plain_window(spark, values, slices):
    # Many equal values (a hot tie) and negative values included.
    rows = [(f"k{i:03d}", Decimal(v if hot else 7)) for i, (v, hot) in enumerate(values)]
    df = spark.createDataFrame(rows, "sku string, revenue decimal(18,4)")
    got = {r.sku: r.cum for r in running_sum(df, [-F.col("revenue"), F.col("sku")], "revenue", "cum", slices).collect()}
    w = Window.orderBy(F.col("revenue").desc(), F.col("sku").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r.sku: r.cum for r in df.withColumn("cum", F.sum("revenue").over(w)).collect()}
    assert got == want


def test_building_a_ranking_runs_no_job(spark, sf0001):
    sc = spark.sparkContext
    sc.setJobGroup("ranking-plan", "planning only")
    try:
        retail_jobs.abc_classification(spark, sf0001)
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("ranking-plan")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Reading a Parquet footer for the stored columns is one task; nothing else may run.
    assert all(len(j.stageIds) == 1 for j in jobs) and len(jobs) <= 1


def test_ranking_splits_a_hot_tie_over_slices(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("sku"), F.lit(5).alias("revenue"))
    ranked = running_sum(df, [-F.col("revenue"), F.col("sku")], "revenue", "cum", 16)
    inside = [len(p) for p in ranked.select("sku").rdd.glom().collect()]
    assert max(inside) < 15000
    assert ranked.agg(F.countDistinct("cum"), F.max("cum")).first()[:] == (20000, 100000)


def test_recurrence_aggregates_equal_the_line_labels(spark, sf0001):
    labels = retail_jobs.customer_recurrence(spark, sf0001)
    agg = labels.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("customer_type") == "returning", 1)).alias("r"))
    row = agg.first()
    rate = retail_jobs.recurrence_rate(spark, sf0001).first().recurrence_rate
    assert abs(rate - 100.0 * row.r / row.n) < 1e-9
    by_label = {tuple(r[:2]): r[2] for r in labels.groupBy(F.to_date("created_at"), "customer_type")
                .agg(F.sum("total")).collect()}
    cohort = {(r.sale_date, r.customer_type): r.revenue for r in retail_jobs.daily_cohort(spark, sf0001).collect()}
    assert cohort == by_label


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    base = sorted(map(tuple, retail_jobs.abc_classification(spark, sf0001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(random.choice([1, 3, 13])))
        assert sorted(map(tuple, retail_jobs.abc_classification(spark, sf0001).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_salted_lookup_equals_plain_join_with_a_hot_key(spark):
    from vitrine.operators.joins import hot_keys, salted_lookup
    # A third of the rows share one key, some keys are null, one key has no lookup row.
    big = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 10 = 1 THEN NULL ELSE concat('k', id % 50) END AS key")
    small = spark.range(49).selectExpr("concat('k', id) AS key", "id * 10 AS value").union(
        spark.createDataFrame([("HOT", -1)], "key string, value bigint"))
    counts = big.groupBy("key").count()
    hot = hot_keys(counts, "key", "count", 16)
    assert [r.key for r in hot.collect()] == ["HOT"]
    got = sorted(map(tuple, salted_lookup(big, small, "key", hot, 8).select("id", "key", "value").collect()))
    want = sorted(map(tuple, big.join(small, "key", "left").select("id", "key", "value").collect()))
    assert got == want
