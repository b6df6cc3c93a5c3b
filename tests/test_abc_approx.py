"""The approximate ABC classification stays within its error bound of the exact one."""

import os
from decimal import Decimal

from tests.conftest import data_root
from vitrine.operators import abc
from vitrine.plans import retail_jobs

RANK = {"A": 0, "B": 1, "C": 2}


def _check(exact, approx, tolerance=0.001):
    ex = {r.sku: r for r in exact.collect()}
    ap = {r.sku: r for r in approx.collect()}
    assert set(ex) == set(ap)
    for sku, e in ex.items():
        a = ap[sku]
        assert a.revenue == e.revenue
        assert abs(a.cum_share - e.cum_share) <= tolerance + 1e-12, sku
        if min(abs(e.cum_share - 0.8), abs(e.cum_share - 0.95)) > tolerance:
            assert a.abc == e.abc, sku
    ordered = sorted(ap.values(), key=lambda r: (-r.revenue, r.sku))
    assert all(RANK[x.abc] <= RANK[y.abc] for x, y in zip(ordered, ordered[1:]))


def test_hot_ties_negatives_and_zeros(spark):
    rows = [(f"t{i:05d}", Decimal("3.5")) for i in range(3000)]          # a third: one revenue value
    rows += [(f"s{i:05d}", Decimal(i % 997) / 7) for i in range(6000)]   # a spread, zeros included
    rows += [("big1", Decimal(40000)), ("big2", Decimal(25000)), ("neg1", Decimal(-300)), ("neg2", Decimal("-0.01"))]
    df = spark.createDataFrame(rows, "sku string, revenue decimal(38,4)")
    _check(abc.abc_classification(df), abc.abc_classification_approx(df))


def test_matches_exact_on_the_tables(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder)
        _check(retail_jobs.abc_classification(spark, path), retail_jobs.abc_classification_approx(spark, path))
