from datetime import datetime
from decimal import Decimal

import pytest

from tests.tables import line, make_tables
from vitrine.plans import retail_jobs
from vitrine.sources import retail
from vitrine.sources.tables import MissingColumnsError


def test_order_times_amounts_and_status_are_cleaned(spark, out_dir):
    rows = [
        line("2025-03-01 10:00:00", total="12.50", qty="2", order_id="a"),
        line("2025-03-01T10:00:00", total="abc", order_id="b"),
        line("2025-03-01 10:00:00.123456", total="1,5", order_id="c"),
        line("2025-03-01 10:00:00.1", total="NaN", status="CANCELADO", order_id="d"),
        line("2025-03-01 10:00:00", total="1e2", status="Em Aberto ", order_id="e"),
        line("2025-03-01 10:00:00", total="Infinity", status=None, order_id="f"),
        line("2025-03-01 10:00:00", total=" -3.00005 ", qty=None, order_id="g"),
        line("2025-03-01 10:00:00", total="", qty="", order_id="h"),
        line(None, order_id="q1"),
        line("", order_id="q2"),
        line("0000-00-00 00:00:00", order_id="q3"),
        line("2025-02-31 10:00:00", order_id="q4"),
        line("01/03/2025 10:00", order_id="q5"),
        line(" 2025-03-01 10:00:00", order_id="q6"),
        line("2025-03-01 10:00:00+00:00", order_id="q7"),
    ]
    folder = make_tables(spark, order_lines=rows)
    clean = {r.order_id: r for r in retail_jobs.load_order_lines(spark, folder, out_dir).collect()}
    assert sorted(clean) == list("abcdefgh")
    assert clean["a"].total == Decimal("12.5000") and clean["a"].qty == Decimal("2.000")
    assert clean["b"].total == 0 and clean["b"].created_at == datetime(2025, 3, 1, 10)
    assert clean["c"].total == 0 and clean["c"].created_at == datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert clean["d"].total == 0 and clean["d"].status == "cancelado"
    assert clean["e"].total == Decimal("100.0000") and clean["e"].status == "em aberto "
    assert clean["f"].total == 0 and clean["f"].status is None
    assert clean["g"].total == Decimal("-3.0001") and clean["g"].qty == 0
    assert clean["h"].total == 0 and clean["h"].qty == 0
    quarantine = retail_jobs.order_lines_quarantine(spark, folder, out_dir).collect()
    assert sorted(r.order_id for r in quarantine) == ["q1", "q2", "q3", "q4", "q5", "q6", "q7"]
    assert {r.order_id: r.created_at for r in quarantine}["q5"] == "01/03/2025 10:00"


def test_cleaning_rerun_reuses_the_committed_output(spark, out_dir):
    folder = make_tables(spark, order_lines=[line("2025-03-01 10:00:00"), line("2025-03-01 10:00:00")])
    first = retail_jobs.load_order_lines(spark, folder, out_dir).inputFiles()
    again = retail_jobs.load_order_lines(spark, folder, out_dir)
    assert again.inputFiles() == first
    assert again.count() == 2  # copies stay copies, nothing doubled


def test_missing_business_column_fails_clearly(spark):
    folder = make_tables(spark)
    df = spark.read.parquet(f"{folder}/order_lines.parquet").drop("status")
    df.write.parquet(f"{folder}/no_status.parquet")
    with pytest.raises(MissingColumnsError, match="status"):
        retail.read_raw_order_lines(spark, f"{folder}/no_status.parquet")


def test_cancelled_means_exactly_cancelado(spark):
    folder = make_tables(spark, order_lines=[
        line("2025-03-01 10:00:00", status="CANCELADO", order_id="x"),
        line("2025-03-01 10:00:00", status="cancelado ", order_id="y"),
        line("2025-03-01 10:00:00", status=None, order_id="z"),
        line("2025-03-01 10:00:00", status="devolvido", order_id="w"),
    ])
    kept = sorted(r.order_id for r in retail_jobs.valid_order_lines(spark, folder).collect())
    assert kept == ["w", "y", "z"]


def test_key_violations(spark):
    folder = make_tables(spark, product_catalog=[("S1", "a", Decimal(1)), ("S1", "b", Decimal(2)),
                                                 (None, "c", Decimal(3)), ("s1", "d", Decimal(4))],
                         stock_levels=[("S2", None, Decimal(1), Decimal(1))])
    got = {(r.table_name, r.sku, r.problem, r.rows) for r in retail_jobs.load_retail_reference(spark, folder).collect()}
    assert got == {("product_catalog", "S1", "repeated_sku", 2), ("product_catalog", None, "null_sku", 1)}


def test_written_clean_lines_leave_out_what_only_the_quarantine_shows(spark, out_dir):
    folder = make_tables(spark, order_lines=[line("2026-06-01 10:00:00", product_name="Lamp"), line("soon", product_name="Chair")])
    quarantine = retail_jobs.order_lines_quarantine(spark, folder, out_dir).collect()
    assert [(r.created_at, r.product_name, r.synced_at is None) for r in quarantine] == [("soon", "Chair", False)]
    folders, _ = retail_jobs.clean_once(spark, folder, out_dir)
    written = spark.read.parquet(*[f"{f}/kind=clean" for f in folders]).collect()
    assert [(r.order_id, r.product_name, r.synced_at) for r in written] == [("PED-1", None, None)]


def test_repeated_lines_are_compared_by_a_short_value_that_tells_all_others_apart(spark):
    # Made-up lines: the first comes three times; the others differ from it or each other in one place.
    same = line("2026-06-01 10:00:00", total="2.50", sku="A", qty="1", customer_id=None)
    rows = [same] * 3 + [line("2026-06-01 10:00:00", total="2.50", sku="A", qty="1", customer_id=""),
                         line("2026-06-01 10:00:00", sku="A1:", qty="B"), line("2026-06-01 10:00:00", sku="A", qty="1:B"),
                         line("2026-06-01 10:00:00", sku=None, qty="0:"), line("2026-06-01 10:00:00", sku="", qty=":")]
    audit = retail_jobs.retail_data_audit(spark, make_tables(spark, order_lines=rows))
    assert [tuple(r) for r in audit.where("check = 'repeated_line'").collect()] == [("repeated_line", 2, Decimal("5.0000"))]
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line#" in plan and "hashpartitioning(order_id#" not in plan
