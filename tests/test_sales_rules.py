"""Period bounds, tickets, margins, channels and customers on small made-up tables."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

from tests.tables import line, make_tables
from vitrine.plans import retail_jobs

D = Decimal


def test_period_bounds_are_exact(spark):
    folder = make_tables(spark, order_lines=[
        line("2026-06-01 00:00:00", order_id="exactly30"),
        line("2026-05-31 23:59:59.999999", order_id="older"),
        line("2026-05-02 00:00:00", order_id="exactly60"),
        line("2026-05-01 23:59:59.999999", order_id="dropped"),
        line("2026-07-02 00:00:00", order_id="tomorrow"),
    ])
    got = {r.order_id: r.period for r in retail_jobs.period_slice(spark, folder).collect()}
    assert got == {"exactly30": "current", "older": "prior", "exactly60": "prior", "tomorrow": "current"}
    growth = retail_jobs.revenue_growth(spark, folder).first()
    assert growth.revenue_current == D("20") and growth.revenue_prev == D("20") and growth.delta_pct == 0.0


def test_ticket_counts_lines_and_empty_is_zero(spark):
    folder = make_tables(spark, order_lines=[line("2026-06-20 10:00:00", total="10"),
                                             line("2026-06-20 10:00:00", total="30")])
    assert retail_jobs.average_ticket(spark, folder).first().avg_ticket == 20.0
    empty = make_tables(spark)
    assert retail_jobs.average_ticket(spark, empty).first().avg_ticket == 0.0
    assert tuple(retail_jobs.revenue_growth(spark, empty).first()) == (0, 0, 0.0)
    assert retail_jobs.prior_daily_average(spark, empty).first().prior_daily_avg == 0.0


def test_daily_vs_prior_keeps_only_dates_with_current_revenue(spark):
    folder = make_tables(spark, order_lines=[
        line("2026-06-10 12:00:00", total="5"),
        line("2026-03-12 12:00:00", total="7"),    # + 90 days -> 2026-06-10
        line("2026-03-20 12:00:00", total="9"),    # + 90 days -> 2026-06-18, no current sale
    ])
    rows = [tuple(r) for r in retail_jobs.daily_revenue_vs_prior(spark, folder).collect()]
    assert rows == [(datetime(2026, 6, 10).date(), D("5.0000"), D("7.0000"))]


def test_unknown_sku_margin_equals_revenue(spark):
    folder = make_tables(spark, order_lines=[line("2025-01-01 00:00:00", total="100", sku="NOPE"),
                                             line("2025-01-01 00:00:00", total="50", sku=None, qty="2")],
                         product_catalog=[("S1", "Shirt", D("3"))])
    rows = {r.sku: r for r in retail_jobs.sku_margin(spark, folder).collect()}
    assert rows["NOPE"].margin == D("100") and rows["NOPE"].product_name == "Unknown"
    assert rows[None].margin == D("50") and rows[None].product_name == "Unknown"
    prof = {r.sku: r for r in retail_jobs.product_profitability(spark, folder).collect()}
    assert prof[None].main_channel == "N/A" and prof[None].avg_price == 0.0 and prof[None].unit_cost == 0
    op = retail_jobs.operating_profit(spark, folder).first()
    assert op.operating_profit + op.total_cost == D("150")


def test_channel_share_ignores_null_channel_and_ties_pick_smallest(spark):
    folder = make_tables(spark, order_lines=[
        line("2025-01-01 00:00:00", total="60", channel="x"),
        line("2025-01-01 00:00:00", total="40", channel=None),
        line("2025-01-02 00:00:00", total="10", channel="b", sku="T"),
        line("2025-01-02 00:00:00", total="10", channel="a", sku="T"),
    ])
    share = {r.channel: r.pct for r in retail_jobs.channel_share(spark, folder).collect()}
    assert abs(share["x"] - 75.0) < 1e-9
    best = retail_jobs.best_channel(spark, folder).first()
    assert best.best_channel == "x"
    main = {r.sku: r.main_channel for r in retail_jobs.main_channel(spark, folder).collect()}
    assert main["T"] == "a"
    assert retail_jobs.sales_totals(spark, folder).first().total_revenue == D("120")


def test_customer_recurrence_rules(spark):
    folder = make_tables(spark, order_lines=[
        line("2025-01-01 00:00:00", customer_id="C1", order_id="1"),
        line("2025-01-01 00:00:00", customer_id="C1", order_id="2"),
        line("2025-01-02 00:00:00", customer_id="C1", order_id="3"),
        line("2025-01-01 00:00:00", customer_id=None, order_id="4"),
        line("2025-01-03 00:00:00", customer_id="CONSUMIDOR FINAL", order_id="5"),
    ])
    got = {r.order_id: r.customer_type for r in retail_jobs.customer_recurrence(spark, folder).collect()}
    assert got == {"1": "new", "2": "new", "3": "returning", "4": "returning", "5": "new"}
    assert abs(retail_jobs.recurrence_rate(spark, folder).first().recurrence_rate - 40.0) < 1e-9
    cohort = {(r.sale_date.isoformat(), r.customer_type): r.revenue
              for r in retail_jobs.daily_cohort(spark, folder).collect()}
    assert cohort == {("2025-01-01", "new"): D("20"), ("2025-01-01", "returning"): D("10"),
                      ("2025-01-02", "returning"): D("10"), ("2025-01-03", "new"): D("10")}


def test_sales_report_without_sales_is_one_row_of_zeros(spark, out_dir):
    folder = make_tables(spark)
    row = retail_jobs.sales_report(spark, folder, out_dir).first()
    assert tuple(row) == (0, 0, "N/A", 0.0, 0.0, 0)


def test_line_margin_of_a_best_seller_and_of_lines_without_a_sku(spark):
    day = "2026-06-01 10:00:00"
    lines = [line(day, "10.00", sku="HOT", order_id=f"A{i}") for i in range(300)]
    lines += [line(day, "5.00", sku=None, order_id=f"B{i}") for i in range(100)] + [line(day, "7.00", sku="RARE")]
    folder = make_tables(spark, order_lines=lines, product_catalog=[("HOT", "h", Decimal("4")), ("RARE", "r", Decimal("2"))])
    found = Counter((r.sku, float(r.margin)) for r in retail_jobs.line_margin(spark, folder).collect())
    assert found == {("HOT", 6.0): 300, (None, 5.0): 100, ("RARE", 5.0): 1}
