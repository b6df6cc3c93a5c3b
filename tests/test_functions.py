"""Column expressions on values built in the test."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from vitrine import functions as vf


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [(10.0, 4.0, 35.0, None, "Loja Moda", None), (1.0, 0.0, -3.0, 2.0, None, "MODA_1")],
        "n double, d double, x double, y double, a string, b string")
    rows = df.select(
        vf.safe_div("n", "d").alias("div"),
        vf.clamp("x", 0.0, 30.0).alias("c"),
        vf.clamp("y", 0.0, 30.0).alias("cn"),
        (vf.contains_ci("a", "moda") | vf.contains_ci("b", "moda")).alias("hit"),
        vf.display_amount(F.lit(1234.5), "money").alias("money"),
        vf.display_amount(F.lit(-2.0), "money").alias("neg"),
        vf.display_amount(F.lit(12.345), "percent").alias("pct"),
    ).collect()
    assert [(r.div, r.c, r.cn, r.hit) for r in rows] == [(2.5, 30.0, None, True), (0.0, 0.0, 2.0, True)]
    assert (rows[0].money, rows[0].neg, rows[0].pct) == ("R$ 1,234.50", "-R$ 2.00", "12.3%")


def test_flags_dates_and_zones(spark):
    df = spark.createDataFrame([(True, False, True), (False, False, False)], "a boolean, b boolean, c boolean")
    got = [r[0] for r in df.select(vf.flag_list([("a", "A"), ("b", "B"), ("c", "C")])).collect()]
    assert got == ["A C", "-"]
    ts = spark.createDataFrame([("2026-02-03 23:30:00",)], "s string").select(
        vf.parse_wallclock("s").alias("t"))
    row = ts.select(vf.display_date("t").alias("d"), vf.shifted_date("t", 1).alias("next"),
                    vf.elapsed_days("t", vf.ntz_literal(datetime(2026, 2, 5, 23, 29))).alias("idle"),
                    F.unix_micros(vf.local_instant("t")).alias("utc")).first()
    assert row.d == "03/02/2026" and str(row.next) == "2026-02-04" and row.idle == 1
    # 23:30 in Sao Paulo (UTC-3 in February 2026) is 02:30 UTC the next day.
    want = datetime(2026, 2, 4, 2, 30, tzinfo=timezone.utc)
    assert row.utc == int(want.timestamp() * 1_000_000)


def test_local_times_shown_twice_or_skipped_are_standard_time(spark):
    # Summer time in Sao Paulo began on 2018-11-04 00:00 and ended on 2019-02-17 00:00.
    rows = [("2018-11-04 00:30:00", "2018-11-04 03:30:00"), ("2019-02-16 23:30:00", "2019-02-17 02:30:00"),
            ("2019-01-10 12:00:00", "2019-01-10 14:00:00"), ("2019-03-10 12:00:00.5", "2019-03-10 15:00:00.5"), (None, None)]
    df = spark.createDataFrame(rows, "local string, utc string").select(
        vf.local_instant(F.col("local").cast("timestamp_ntz")).alias("got"), F.col("utc").cast("timestamp").alias("want"))
    assert df.where(~F.col("got").eqNullSafe(F.col("want"))).count() == 0


def test_unusable_numbers_are_told_from_zeros(spark):
    texts = {"1.5": False, "0": False, "0e99999": False, "1e-99999": False, " 2 ": False,
             "1e99999": True, "1e17": True, "1,5": True, "": True, "NaN": True, None: True}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r[0]: r[1] for r in df.select("s", vf.unusable_decimal_text("s", "decimal(18,4)")).collect()}
    assert got == texts


def test_number_parsing(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("1e3",), ("1,5",), ("NaN",), (None,), ("-0.00005",)], "s string")
    got = [r[0] for r in df.select(vf.parse_decimal_text("s", "decimal(18,4)")).collect()]
    assert [str(v) for v in got] == ["1.5000", "1000.0000", "0.0000", "0.0000", "0.0000", "-0.0001"]
    lenient = [r[0] for r in df.select(vf.number_or_zero("s", "decimal(18,4)")).collect()]
    assert str(lenient[1]) == "1000.0000" and str(lenient[4]) == "0.0000"
