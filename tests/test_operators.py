"""Operator-level checks on frames built in the test (all values made up)."""

from datetime import datetime
from decimal import Decimal

from vitrine.operators import sales
from vitrine.plans import reports


def test_order_numbers_follow_column_presence(spark):
    rows = [(Decimal("5"), "em aberto", datetime(2026, 6, 2)), (Decimal("1"), "atrasado", None),
            (Decimal("7"), "em aberto", datetime(2026, 6, 1)), (Decimal("3"), "em aberto", datetime(2026, 6, 1))]
    df = spark.createDataFrame(rows, "total decimal(18,4), status string, created_at timestamp_ntz")
    numbered = {(r.total, r.created_at): r.order_id for r in sales.resolve_order_id(df).collect()}
    # Ordered by created_at, total, status ascending with nulls first.
    assert numbered == {(Decimal("1.0000"), None): "PED-1", (Decimal("3.0000"), datetime(2026, 6, 1)): "PED-2",
                        (Decimal("7.0000"), datetime(2026, 6, 1)): "PED-3",
                        (Decimal("5.0000"), datetime(2026, 6, 2)): "PED-4"}
    with_id = df.withColumn("id", df.total.cast("int"))
    assert sorted(r.order_id for r in sales.resolve_order_id(with_id).collect()) == ["1", "3", "5", "7"]
    with_order = df.withColumn("order_id", df.status)
    assert sales.resolve_order_id(with_order).columns == with_order.columns


def test_order_numbers_are_dense_over_many_slices(spark):
    df = spark.range(1000).selectExpr("cast(id % 37 as decimal(18,4)) as total", "'x' as status",
                                      "cast(null as timestamp_ntz) as created_at")
    ids = sorted(int(r.order_id.split("-")[1]) for r in sales.resolve_order_id(df).collect())
    assert ids == list(range(1, 1001))


def test_kpi_signal_rules(spark):
    executive = spark.createDataFrame([(-0.5, Decimal("0"), 3)], "delta_pct double, gross_profit decimal(38,7), "
                                                                 "pending_count bigint")
    inventory = spark.createDataFrame([(30.0, 0, Decimal("0"))], "weighted_coverage double, "
                                                                 "items_out_of_stock bigint, dead_stock_value decimal(38,7)")
    sales_row = spark.createDataFrame([(Decimal("10"), 40.0)], "operating_profit decimal(38,7), recurrence_rate double")
    got = {r.kpi: (r.value, r.signal) for r in reports.kpi_signals(executive, inventory, sales_row).collect()}
    assert got == {
        "revenue_change": (-0.5, "negative"), "gross_profit": (0.0, "negative"),
        "operating_profit": (10.0, "positive"), "pending_lines": (3.0, "warning"),
        "weighted_coverage": (30.0, "warning"), "items_out_of_stock": (0.0, "positive"),
        "dead_stock_value": (0.0, "warning"), "recurrence_rate": (40.0, "positive"),
        "retention_tier": (40.0, "improvable"),
    }
