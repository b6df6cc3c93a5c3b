"""Every job that has reference SQL returns the same rows as DuckDB on the sf0.01 tables."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from vitrine.plans import retail_jobs, shop_jobs
from vitrine.plans.oracle import reference_sql

TABLES = ["order_lines", "product_catalog", "stock_levels", "shops", "usage_log", "shop_changes",
          "login_attempts", "token_grants", "shop_signups", "shop_removals"]
# Jobs whose output order is part of the result.
ORDERED = {"pending_orders", "export_pending_orders", "export_abc_report", "export_dead_stock", "list_shops", "urgent_stockouts", "stockout_watchlist", "top_dead_stock",
           "top_catalog_dead_stock", "top_margin_products"}


def job(name):
    return getattr(retail_jobs, name, None) or getattr(shop_jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    """A table folder and a DuckDB connection with its tables as views. ``odd`` holds
    nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, tables, name, out_dir):
    folder, duck = tables
    fn = job(name)
    kwargs = {"out_dir": out_dir} if "out_dir" in fn.__code__.co_varnames else {}
    got_df = fn(spark, folder, **kwargs)
    got = [tuple(r) for r in got_df.collect()]
    res = duck.execute(reference_sql()[name])
    want = res.fetchall()
    assert [c.lower() for c in got_df.columns] == [d[0].lower() for d in res.description]
    if name in ("pending_orders", "export_pending_orders"):
        # Rows equal in total and order_id may come in any order.
        assert [(r[0], r[1]) for r in got] == [(r[0], r[1]) for r in want]
        assert_same_rows(got, want)
    else:
        assert_same_rows(got, want, ordered=name in ORDERED)
