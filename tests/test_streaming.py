"""Streaming jobs: the final result equals the batch job, and a restart neither loses
nor double-counts lines. Files arrive one after another in a made-up export folder."""

import glob
import os
import shutil
from datetime import datetime, timezone

from tests.compare import assert_same_rows
from tests.tables import line, make_tables
from vitrine.plans import retail_jobs, shop_jobs
from vitrine.streaming import jobs as stream_jobs


def _arrive(src_folder: str, dst_folder: str, name: str, part: int) -> None:
    """Move the table of ``src_folder`` into ``dst_folder/name.parquet/`` as a new file."""
    shutil.copy(f"{src_folder}/{name}.parquet", f"{dst_folder}/{name}.parquet/part-{part:03d}.parquet")


def test_streams_match_batch_after_restart(spark, out_dir):
    first = [line("2026-06-01 10:00:00", total="10", channel="web", sku="A"),
             line("2026-06-01 10:00:00", total="10", channel="web", sku="A"),
             line("bad", total="1"),
             line("2026-06-02 10:00:00", total="5", channel="loja", sku="B", status="cancelado")]
    late = [line("2026-05-01 10:00:00", total="7", channel="web", sku="A"),
            line("2026-06-01 11:00:00", total="3", channel="web", sku="C", customer_id=None)]
    src1, src2 = make_tables(spark, order_lines=first), make_tables(spark, order_lines=late)
    folder = make_tables(spark, streamed=("order_lines",))
    _arrive(src1, folder, "order_lines", 1)

    daily = stream_jobs.stream_channel_daily_revenue(spark, folder, out_dir)
    assert {(str(r.sale_date), r.channel): float(r.revenue) for r in daily.collect()} == {("2026-06-01", "web"): 20.0}

    _arrive(src2, folder, "order_lines", 2)
    for _ in range(2):   # the second run after the restart finds nothing new
        daily = stream_jobs.stream_channel_daily_revenue(spark, folder, out_dir)
        batch = retail_jobs.channel_evolution(spark, folder)
        assert_same_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in batch.collect()])

        rollup = stream_jobs.stream_sku_rollup(spark, folder, out_dir=out_dir)
        assert_same_rows([tuple(r) for r in rollup.collect()],
                         [tuple(r) for r in retail_jobs.sku_rollup(spark, folder).collect()])

        ingested = stream_jobs.stream_order_lines_ingest(spark, folder, out_dir)
        assert_same_rows([tuple(r) for r in ingested.collect()],
                         [tuple(r) for r in retail_jobs.load_order_lines(spark, folder, out_dir).collect()])


def test_next_night_reads_only_new_files(spark, out_dir):
    folder = make_tables(spark, streamed=("order_lines",))
    days = [(f"2026-0{m}-{d:02d} {h}", str(m * d)) for m in (3, 5, 6) for d in (1, 2, 30) for h in ("07:59:59", "08:00:00", "23:00:00")]
    _arrive(make_tables(spark, order_lines=[line(t, total=v, sku=v) for t, v in days]), folder, "order_lines", 1)
    for as_of in (datetime(2026, 6, 30, 8), datetime(2026, 7, 1, 8), datetime(2026, 8, 4, 8)):
        batch = retail_jobs.sku_rollup(spark, everything := folder if as_of.day == 30 else everything, as_of).collect()
        streamed = stream_jobs.stream_sku_rollup(spark, folder, as_of, out_dir).collect()
        assert_same_rows([tuple(r) for r in streamed], [tuple(r) for r in batch])
        if as_of.day == 30:  # the files of the first night are gone; their sums stay
            everything = make_tables(spark, order_lines=[line(t, total=v, sku=v) for t, v in days])
            os.remove(f"{folder}/order_lines.parquet/part-001.parquet")
    assert glob.glob(f"{out_dir}/streams/*/*/checkpoint/state/0/*/*.zip")  # kept on disk by RocksDB


def test_login_stream_counts_copies_once_across_batches(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=timezone.utc)
    shops = [(1, "Loja", "u1", None, True, True, False, False, None, 2)]
    src1 = make_tables(spark, login_attempts=[(1, t, True), (1, t, False)])
    src2 = make_tables(spark, login_attempts=[(1, t, True), (1, t.replace(day=2), True)])
    folder = make_tables(spark, streamed=("login_attempts",), shops=shops)
    _arrive(src1, folder, "login_attempts", 1)
    assert stream_jobs.stream_login_rollup(spark, folder, out_dir).first().login_count == 3
    _arrive(src2, folder, "login_attempts", 2)
    streamed = stream_jobs.stream_login_rollup(spark, folder, out_dir).first()
    batch = shop_jobs.login_rollup(spark, folder, out_dir).first()
    assert tuple(streamed) == tuple(batch) and streamed.login_count == 4


def test_compaction_keeps_the_latest_values(spark, out_dir):
    from vitrine.streaming.jobs import BATCH, compact, read_latest
    table = f"{out_dir}/rollup"
    from vitrine.sources.storage import write_once
    for batch, value in enumerate([1, 2, 3, 4, 5]):
        rows = [("a", value), ("b", 10 * batch)] if batch % 2 == 0 else [("a", value)]
        df = spark.createDataFrame(rows, "k string, v bigint").selectExpr("k", "v", f"cast({batch} as bigint) AS {BATCH}")
        write_once(df, f"{table}/batch={batch:012d}")
        if batch == 2:
            compact(spark, table, ["k"], ["v"], every=3)
    before = sorted(map(tuple, read_latest(spark, table, ["k"], ["v"]).collect()))
    assert before == [("a", 5), ("b", 40)]
    import os
    assert [n for n in os.listdir(table) if n.startswith("compact=")] == ["compact=000000000002"]
    compact(spark, table, ["k"], ["v"], every=2)
    assert sorted(map(tuple, read_latest(spark, table, ["k"], ["v"]).collect())) == before


def test_ingest_writes_lines_unsorted_and_restores_the_session(spark, out_dir, monkeypatch):
    limit, seen, run = "spark.sql.maxConcurrentOutputFileWriters", [], stream_jobs._run
    monkeypatch.setattr(stream_jobs, "_run", lambda *args: (seen.append(spark.conf.get(limit, None)), run(*args)))
    folder = make_tables(spark, order_lines=[line("2026-06-01 10:00:00"), line("2026-05-01 10:00:00"), line("bad")])
    assert stream_jobs.stream_order_lines_ingest(spark, folder, out_dir).count() == 2
    assert int(seen[0] or 0) > 1 and spark.conf.get(limit, None) is None
