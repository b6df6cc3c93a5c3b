"""The command-line runner."""

import pytest

from vitrine.__main__ import job_names, main


def test_cli_lists_jobs_and_runs_one(spark, sf0001, out_dir, capsys):
    names = job_names()
    assert {"nightly_dashboard_refresh", "top_margin_products", "stream_sku_rollup", "list_shops"} <= set(names)
    main(["best_channel", sf0001])
    assert "best_channel_pct" in capsys.readouterr().out
    main(["revenue_growth", sf0001, "--as-of", "2026-06-01 00:00:00", "--output", f"{out_dir}/growth"])
    assert spark.read.parquet(f"{out_dir}/growth").count() == 1
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])
