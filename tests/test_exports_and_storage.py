"""Spreadsheet exports, snapshot storage and the nightly refresh."""

import csv
import glob
from decimal import Decimal

from tests.tables import line, make_tables
from vitrine.plans import exports, retail_jobs
from vitrine.sources.storage import committed_attempt, list_subfolders, write_once

D = Decimal


def _csv_rows(folder: str) -> list[list[str]]:
    files = glob.glob(f"{folder}/*/attempt-*/*.csv")
    assert len(files) == 1, files
    with open(files[0], encoding="utf-8", newline="") as fh:
        return list(csv.reader(fh))


def test_pending_export_headers_and_order_survive_a_round_trip(spark, out_dir):
    folder = make_tables(spark, order_lines=[
        line("2026-06-03 10:00:00", total="5", status="em aberto", order_id="PED-2"),
        line("2026-06-04 10:00:00", total="50", status="atrasado", order_id=None),
        line("2026-06-05 10:00:00", total="50", status="Em aberto", order_id="PED-9"),
        line("2026-06-05 10:00:00", total="70", status="em aberto ", order_id="PED-3"),
    ])
    rows = retail_jobs.export_pending_orders(spark, folder, out_dir).collect()
    assert [r.numero_pedido for r in rows] == ["PED-9", None, "PED-2"]
    written = _csv_rows(f"{out_dir}/export_pending_orders")
    assert written[0] == [h for _, h in exports.PENDING_HEADERS]
    assert [r[0] for r in written[1:]] == ["PED-9", "", "PED-2"]
    assert written[1][3] == "05/06/2026"
    back = spark.read.option("header", "true").csv(glob.glob(f"{out_dir}/export_pending_orders/*/attempt-*")[0])
    assert back.columns == ["Nº Pedido", "Valor (R$)", "Status", "Data"]


def test_abc_and_dead_stock_exports(spark, out_dir):
    folder = make_tables(spark, order_lines=[line("2026-01-01 00:00:00", sku="S1"), line("2026-01-01 00:00:00", sku="S2")],
                         product_catalog=[("S1", "Um", D(1)), ("S2", "Dois", D(1))],
                         stock_levels=[("S1", None, D(10), D(100)), ("S2", None, D(1), D(2)), ("S3", "Tres", D(0), D(1))])
    abc = retail_jobs.export_abc_report(spark, folder, out_dir=out_dir).collect()
    assert [r.sku for r in abc] == ["S1", "S2", "S3"]
    assert [r.area_status for r in abc] == ["💀 Estoque Morto (Crítico)", "🐢 Estoque Lento", "🚨 Ruptura"]
    written = _csv_rows(f"{out_dir}/export_abc_report")
    assert written[0] == [h for _, h in exports.ABC_HEADERS]
    dead = retail_jobs.export_dead_stock(spark, folder, out_dir=out_dir).collect()
    assert [(r.produto, r.dias_parado) for r in dead] == [("Um", 181), ("Dois", 181)]
    assert _csv_rows(f"{out_dir}/export_dead_stock")[0] == ["Produto", "Dias Parado", "Custo Unit.", "Total Travado R$"]
    repl = {r.sku: r for r in retail_jobs.export_replenishment(spark, folder, out_dir=out_dir).collect()}
    assert repl["S3"].produto == "Tres" and repl["S1"].produto == "Um" and repl["S1"].status == "OK"


def test_a_large_export_is_sorted_by_many_tasks_into_one_file(spark, out_dir):
    rows = spark.range(50_000).selectExpr("concat('S', lpad(id, 6, '0')) as sku", "pmod(hash(id), 1000) as v", "'a,\"b\"' as name")
    ordered = exports.write_rows(rows.orderBy("v", "sku"), f"{out_dir}/rows")
    assert "Coalesce 1" not in ordered._jdf.queryExecution().toString()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folder = exports.write_single_csv(ordered, [("sku", "SKU"), ("v", "Área"), ("name", "Nome")], f"{out_dir}/export/x")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(f"{out_dir}/export/x/parts/*/part-*.csv")) > 1
    assert exports.write_single_csv(ordered, [], f"{out_dir}/export/x") == folder
    found = _csv_rows(f"{out_dir}/export")
    assert found[0] == ["SKU", "Área", "Nome"] and len(found) == 50_001
    assert found[1:] == sorted(found[1:], key=lambda r: (int(r[1]), r[0])) and found[1][2] == 'a,"b"'


def test_write_once_ignores_abandoned_attempts(spark, out_dir):
    base = f"{out_dir}/table"
    # An attempt folder without the success marker, as a stopped job leaves it.
    spark.range(3).write.parquet(f"{base}/attempt-0-abandoned")
    import os
    os.remove(f"{base}/attempt-0-abandoned/_SUCCESS")
    assert committed_attempt(spark, base) is None
    path = write_once(spark.range(5), base)
    assert committed_attempt(spark, base) == path and spark.read.parquet(path).count() == 5
    assert write_once(spark.range(7), base) == path
    assert len(list_subfolders(spark, base)) == 2


def test_nightly_refresh_writes_every_output_once(spark, out_dir):
    folder = make_tables(spark, order_lines=[line("2026-06-20 10:00:00", total="30", sku="S1", status="em aberto"),
                                             line("2026-02-01 10:00:00", total="10", sku="S2")],
                         product_catalog=[("S1", "Um", D(1)), ("S2", "Dois", D(1))],
                         stock_levels=[("S1", None, D(1), D(1)), ("S2", None, D(5), D(200))])
    counts = {r.output: r.rows for r in retail_jobs.nightly_dashboard_refresh(spark, folder, out_dir=out_dir).collect()}
    assert set(counts) == set(retail_jobs.REFRESH_OUTPUTS)
    assert counts["executive_report"] == 1 and counts["pending_orders"] == 1 and counts["inventory_health"] == 2
    before = sorted(glob.glob(f"{out_dir}/nightly_dashboard_refresh/*/*/attempt-*"))
    again = {r.output: r.rows for r in retail_jobs.nightly_dashboard_refresh(spark, folder, out_dir=out_dir).collect()}
    assert again == counts
    assert sorted(glob.glob(f"{out_dir}/nightly_dashboard_refresh/*/*/attempt-*")) == before


def test_report_thresholds_follow_settings(spark, out_dir):
    from vitrine.settings import Settings
    folder = make_tables(spark, order_lines=[line("2026-05-01 10:00:00", sku="S1")],
                         product_catalog=[("S1", "Um", D(1))], stock_levels=[("S1", None, D(4), D(250))])
    default = retail_jobs.inventory_report(spark, folder, out_dir=out_dir).first()
    strict = retail_jobs.inventory_report(spark, folder, out_dir=out_dir, settings=Settings(idle_days=30)).first()
    assert default.dead_stock_value == 0 and strict.dead_stock_value == D(1000)
