"""What happens after a first run: replaced and late files, repeated appends, exact sums.
All rows are made up for the tests."""

import glob
import os
import shutil
import time
from datetime import datetime, timezone
from decimal import Decimal

from tests.tables import line, make_tables
from vitrine import settings
from vitrine.plans import retail_jobs, shop_jobs
from vitrine.streaming import jobs as stream_jobs

T0 = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_replaced_export_is_cleaned_again(spark, out_dir):
    folder = make_tables(spark, order_lines=[line("2026-06-01 10:00:00")])
    assert retail_jobs.load_order_lines(spark, folder, out_dir).count() == 1
    newer = make_tables(spark, order_lines=[line("2026-06-01 10:00:00"), line("2026-06-02 10:00:00")])
    shutil.copy(f"{newer}/order_lines.parquet", f"{folder}/order_lines.parquet")
    assert retail_jobs.load_order_lines(spark, folder, out_dir).count() == 2
    assert retail_jobs.export_pending_orders(spark, folder, out_dir=out_dir).count() == 0


def test_only_new_files_are_cleaned(spark, out_dir):
    folder = make_tables(spark, streamed=("order_lines",))

    def arrive(name, *times):
        source = make_tables(spark, order_lines=[line(t) for t in times])
        shutil.copy(f"{source}/order_lines.parquet", f"{folder}/order_lines.parquet/{name}.parquet")

    def written():
        return {f: os.path.getmtime(f) for f in glob.glob(f"{out_dir}/order_lines_clean/*/lines/*/*/*/*.parquet")}

    def lines(out):
        clean, bad = retail_jobs.load_order_lines(spark, folder, out), retail_jobs.order_lines_quarantine(spark, folder, out)
        return sorted(str(r.created_at) for r in clean.collect()) + sorted(r.created_at for r in bad.collect())

    arrive("a", "2026-05-01 10:00:00", "bad")
    arrive("b", "2026-06-01 10:00:00")
    assert len(lines(out_dir)) == 3
    before = written()
    arrive("c", "2026-06-02 10:00:00", "worse")
    assert lines(out_dir) == lines(f"{out_dir}/fresh") and len(lines(out_dir)) == 5
    after = written()
    assert before.items() <= after.items() and len(after) == len(before) + 2
    assert lines(out_dir) and written() == after  # nothing new, nothing written
    arrive("a", "2026-05-03 10:00:00")  # replaced: its old lines count no longer
    os.remove(f"{folder}/order_lines.parquet/c.parquet")
    assert lines(out_dir) == ["2026-05-03 10:00:00", "2026-06-01 10:00:00"]


def test_changed_rules_compute_anew(spark, out_dir, monkeypatch):
    folder = make_tables(spark, order_lines=[line("2026-06-01 10:00:00")])
    first = retail_jobs.sales_report(spark, folder, out_dir=out_dir).inputFiles()
    assert retail_jobs.sales_report(spark, folder, out_dir=out_dir).inputFiles() == first
    monkeypatch.setattr(settings, "RULES_VERSION", -1)
    assert retail_jobs.sales_report(spark, folder, out_dir=out_dir).inputFiles() != first


def test_streams_read_files_that_are_dated_long_ago(spark, out_dir):
    folder = make_tables(spark, streamed=("order_lines",))
    assert stream_jobs.stream_order_lines_ingest(spark, folder, out_dir).count() == 0
    for part, age in ((1, 0), (2, 30)):
        source = make_tables(spark, order_lines=[line(f"2026-06-0{part} 10:00:00")])
        target = f"{folder}/order_lines.parquet/part-{part}.parquet"
        shutil.copy(f"{source}/order_lines.parquet", target)
        os.utime(target, (time.time() - age * 86400,) * 2)
        assert stream_jobs.stream_order_lines_ingest(spark, folder, out_dir).count() == part


def test_margins_keep_the_seventh_decimal(spark):
    folder = make_tables(spark, order_lines=[line("2026-06-20 10:00:00", total="1", qty="0.333", sku="A")],
                         product_catalog=[("A", "a", Decimal("1.2345"))])
    expected = Decimal("0.5889115")
    assert retail_jobs.line_margin(spark, folder).first().margin == expected
    assert retail_jobs.sku_margin(spark, folder).first().margin == expected
    assert retail_jobs.gross_profit(spark, folder).first().gross_profit == expected
    assert retail_jobs.operating_profit(spark, folder).first().total_cost == Decimal("0.4110885")


def test_equal_cover_is_tied_by_sku(spark):
    folder = make_tables(spark, order_lines=[line("2026-06-20 10:00:00", sku="B", qty="7"), line("2026-06-20 10:00:00", sku="A", qty="10")],
                         stock_levels=[("B", "b", Decimal("0.7"), Decimal(1)), ("A", "a", Decimal(1), Decimal(1))])
    assert [r.sku for r in retail_jobs.stockout_watchlist(spark, folder).collect()] == ["A", "B"]


def test_unusable_text_is_recognised_without_casting(spark):
    folder = make_tables(spark, order_lines=[line("2026-06-01 10:00:00\n"), line("2026-06-01 10:00:00", total="1e-30000000")])
    assert [r.total for r in retail_jobs.valid_order_lines(spark, folder).collect()] == [0]


def test_period_jobs_bound_the_raw_scan(spark):
    folder = make_tables(spark, order_lines=[line("2026-06-20 10:00:00")])
    for job in (retail_jobs.revenue_growth, retail_jobs.average_ticket, retail_jobs.gross_profit, retail_jobs.daily_revenue,
                retail_jobs.sku_revenue_share, retail_jobs.sales_velocity, retail_jobs.stock_coverage):
        assert "GreaterThanOrEqual(created_at,2026-0" in job(spark, folder)._jdf.queryExecution().toString()


def test_appended_entries_have_their_own_ids_and_are_read(spark, out_dir):
    shop = (1, "Shop", "shop", None, True, True, True, True, None, 0)
    folder = make_tables(spark, shops=[shop], usage_log=[(5, 1, "old", T0)], shop_changes=[(1, 1, False, None, None, None)],
                         shop_removals=[(1, T0)])
    other = make_tables(spark, shops=[shop], usage_log=[(5, 1, "old", T0)])
    for day in (1, 2, 2):
        shop_jobs.append_audit_log(spark, folder, as_of=datetime(2026, 7, day), out_dir=out_dir)
    ids = [r.log_id for r in shop_jobs.recent_audit_log(spark, folder, tenant_id=1, out_dir=out_dir).collect()]
    assert sorted(ids) == [5, 6, 7]
    assert shop_jobs.audit_log(spark, other, out_dir).count() == 1
    assert shop_jobs.purge_shops(spark, folder, out_dir).count() == 0
