"""The nightly refresh (cleaned once, month-partitioned, shared intermediates written once)
gives exactly the rows of the same-named single jobs, which compose everything lazily."""

import os

from tests.compare import assert_same_rows
from tests.conftest import data_root
from vitrine.plans import retail_jobs
from vitrine.sources.storage import committed_attempt, list_subfolders


def test_refresh_outputs_equal_single_jobs(spark, out_dir):
    folder = os.path.join(data_root(), "odd")
    counts = {r.output: r.rows for r in retail_jobs.nightly_dashboard_refresh(spark, folder, out_dir=out_dir).collect()}
    run = list_subfolders(spark, f"{out_dir}/nightly_dashboard_refresh")[0]
    for name in retail_jobs.REFRESH_OUTPUTS:
        written = spark.read.parquet(committed_attempt(spark, f"{out_dir}/nightly_dashboard_refresh/{run}/{name}"))
        fn = getattr(retail_jobs, name)
        kwargs = {"out_dir": f"{out_dir}/single"} if "out_dir" in fn.__code__.co_varnames else {}
        single = fn(spark, folder, **kwargs)
        got, want = [tuple(r) for r in written.collect()], [tuple(r) for r in single.collect()]
        assert written.columns == single.columns, name
        assert counts[name] == len(want), name
        assert_same_rows(got, want)
