"""Stock cover, replenishment, ABC, dead stock and strategic status on small made-up tables."""

from decimal import Decimal

from tests.tables import line, make_tables
from vitrine.plans import retail_jobs

D = Decimal


def _sales_of(sku, units, day="2026-06-15 00:00:00", total="1"):
    return line(day, total=total, sku=sku, qty=str(units))


def test_cover_thresholds_are_exact(spark):
    folder = make_tables(spark, order_lines=[_sales_of(s, 90) for s in ("B14", "O15", "NEG")],
                         stock_levels=[("B14", None, D(14), D(1)), ("O15", None, D(15), D(1)),
                                       ("NEG", None, D(-1), D(1)), ("IDLE", None, D(0), D(1))])
    plan = {r.sku: r for r in retail_jobs.replenishment_plan(spark, folder).collect()}
    assert {k: v.reorder_status for k, v in plan.items()} == {"B14": "buy", "O15": "ok", "NEG": "buy", "IDLE": "ok"}
    assert plan["IDLE"].coverage_days == 999.0
    rate = retail_jobs.stockout_rate(spark, folder).first()
    assert rate.items_out_of_stock == 1 and rate.out_of_stock_pct == 25.0


def test_watch_list_horizon_is_strict(spark):
    folder = make_tables(spark, order_lines=[_sales_of("C29", 90), _sales_of("C30", 90)],
                         stock_levels=[("C29", "Twenty-nine", D(29), D(1)), ("C30", None, D(30), D(1))])
    watch = retail_jobs.stockout_watchlist(spark, folder).collect()
    assert [(r.sku, r.product_name) for r in watch] == [("C29", "Twenty-nine")]


def test_lost_revenue(spark):
    folder = make_tables(spark, order_lines=[_sales_of("L", 90)], stock_levels=[("L", None, D(3), D(10))])
    row = retail_jobs.stockout_lost_revenue(spark, folder).first()
    assert abs(row.lost_revenue - 100.0) < 1e-9


def test_abc_examples(spark):
    def classes(revenues):
        rows = [line("2025-01-01 00:00:00", total=str(v), sku=f"K{i}") for i, v in enumerate(revenues)]
        got = retail_jobs.abc_classification(spark, make_tables(spark, order_lines=rows)).collect()
        return [r.abc for r in sorted(got, key=lambda r: r.sku)]

    assert classes(["80", "15", "5"]) == ["A", "B", "C"]
    assert classes(["85", "15"]) == ["B", "C"]
    assert classes(["100"]) == ["C"]
    assert classes(["0.5"]) == ["A"]
    assert classes(["90", "-5", "15"]) == ["B", "C", "C"]


def test_abc_negative_revenue_ranks_last(spark):
    rows = [line("2025-01-01 00:00:00", total=v, sku=s) for s, v in [("P", "70"), ("N", "-10"), ("Q", "40")]]
    got = {r.sku: r for r in retail_jobs.abc_classification(spark, make_tables(spark, order_lines=rows)).collect()}
    assert got["N"].cum_share == 1.0 and got["N"].abc == "C"
    assert got["P"].abc == "A" and got["Q"].abc == "C" and abs(got["Q"].cum_share - 1.1) < 1e-12


def test_days_without_sale_floor(spark):
    folder = make_tables(spark, order_lines=[
        line("2026-04-01 01:00:00", sku="A"),   # 90 days 23 hours
        line("2026-04-01 00:00:00", sku="B"),   # 91 days
        line("2026-07-01 01:00:00", sku="D"),   # one hour after the reference time
    ], product_catalog=[(s, None, D(1)) for s in "ABCD"])
    got = {r.sku: r.days_without_sale for r in retail_jobs.days_without_sale(spark, folder).collect()}
    assert got == {"A": 90, "B": 91, "C": 0, "D": -1}


def test_strategic_status_rules(spark):
    sales = [line("2026-04-01 00:00:00", sku=s, total="1") for s in ("S500", "S50001")]
    sales += [line(d, sku=s, total=t) for s, d, t in (("H29", "2026-06-02 00:00:00", "40"),
                                                      ("H30", "2026-06-01 00:00:00", "40"),
                                                      ("W", "2026-06-20 00:00:00", "20"))]
    stock = [("S500", None, D(500), D(1)), ("S50001", None, D("500.01"), D(1)), ("H29", None, D(1), D(1)),
             ("H30", None, D(1), D(1)), ("Z", None, D(0), D(1))]
    catalog = [(s, None, D(1)) for s in ("S500", "S50001", "H29", "H30", "Z")]
    folder = make_tables(spark, order_lines=sales, stock_levels=stock, product_catalog=catalog)
    got = {r.sku: r.strategic_status for r in retail_jobs.strategic_status(spark, folder).collect()}
    assert got["S500"] == "slow" and got["S50001"] == "dead_critical" and got["Z"] == "stockout"
    abc = {r.sku: r.abc for r in retail_jobs.inventory_health(spark, folder).collect()}
    assert abc["H29"] == "A" and abc["H30"] == "A"
    assert got["H29"] == "hero" and got["H30"] == "normal"


def test_catalog_dead_stock_uses_stock_cost(spark):
    folder = make_tables(spark, order_lines=[line("2026-03-01 00:00:00", sku="OLD")],
                         product_catalog=[("OLD", "Old thing", D(5)), ("NEVER", None, D(5))],
                         stock_levels=[("OLD", None, D(10), D(7))])
    rows = [tuple(r) for r in retail_jobs.catalog_dead_stock(spark, folder).collect()]
    assert rows == [("OLD", "Old thing", 122, D("70.0000000"))]


def test_key_sku_share_threshold(spark):
    sales = [line("2026-06-20 00:00:00", sku="K5", total="5", qty="90"),
             line("2026-06-20 00:00:00", sku="K6", total="6", qty="90"),
             line("2026-06-20 00:00:00", sku="BIG", total="89")]
    stock = [("K5", None, D(0), D(1)), ("K6", None, D(0), D(1))]
    folder = make_tables(spark, order_lines=sales, stock_levels=stock)
    assert [r.sku for r in retail_jobs.key_sku_stockout(spark, folder).collect()] == ["K6"]


def test_abc_stock_value_has_three_rows(spark):
    folder = make_tables(spark, stock_levels=[("S", None, D(2), D(3))])
    got = {r.abc: r.value for r in retail_jobs.abc_stock_value(spark, folder).collect()}
    assert got == {"A": 0, "B": 0, "C": D(6)}
