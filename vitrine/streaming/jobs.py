"""Streaming jobs over the sales export and the sign-in attempts.

Sources are file streams with declared schemas (no inference). Every job keeps
its checkpoint below ``out_dir`` (by default below ``spark.checkpoint.dir``),
so a stopped job restarts where its last committed batch ended:

* cleaning appends to a Parquet file sink, whose commit log makes every batch
  land exactly once;
* the rollups keep running totals in the state store (no watermark, so no line
  is ever dropped for lateness) and append each batch's updated rows, tagged
  with the batch id, to a table of committed batch folders. The current value of
  a key is its row from the highest batch; a batch that is replayed after a stop
  writes the same rows again under the same id, so nothing is counted twice.
  Every 16 batches the current values are written as a compaction, and readers
  start from the newest compaction instead of the first batch.

The jobs run with an ``availableNow`` trigger: they process everything that has
arrived and stop, which suits a scheduled run. ``trigger`` may be changed to a
processing-time trigger for a continuously running job.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import shops as shop_ops
from vitrine.operators.sales import MONEY_SUM, QTY_SUM, valid_sales
from vitrine.plans.runs import default_out_dir
from vitrine.settings import DEFAULT_AS_OF, DEFAULTS
from vitrine.sources import schemas
from vitrine.sources.retail import CLEAN_PARTITIONS, SALES_COLUMNS, tag_order_lines
from vitrine.sources.shops import load_shops
from vitrine.sources.storage import committed_attempt, is_directory, list_subfolders, run_key, unsorted_writes, write_once
from vitrine.sources.tables import MissingColumnsError, table_path

BATCH = "_batch"


# Files admitted per micro-batch: enough that a large export is read in few batches, while
# files still enter in arrival order from one batch to the next.
MAX_FILES_PER_BATCH = 1000
# Files are read however old they are. The source then remembers the name of every file it
# has read, about 200 bytes of driver memory each.
MAX_FILE_AGE = "36500d"


def _stream(spark: SparkSession, path: str, schema, required, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """A file stream over ``path`` with a declared schema. A table stored as one file is
    streamed from its folder with a file-name filter, since a stream source is a folder."""
    try:
        stored = spark.read.parquet(path).columns
    except AnalysisException:
        stored = None  # nothing has arrived yet: the declared schema is all there is to check
    missing = [c for c in required if stored is not None and c not in stored]
    if missing:
        raise MissingColumnsError(f"{path} lacks required column(s): {', '.join(missing)}")
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files)
              .option("maxFileAge", MAX_FILE_AGE)
              .option("latestFirst", "false"))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def order_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales export read as a stream of files in arrival order."""
    return _stream(spark, table_path(data_dir, "order_lines"), schemas.RAW_ORDER_LINES,
                   schemas.ORDER_LINES_REQUIRED)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_dir(spark: SparkSession, out_dir: str | None, name: str, source: str) -> str:
    return f"{out_dir or default_out_dir(spark)}/streams/{name}/{run_key(name, source)}"


def stream_order_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean order lines as files arrive: usable lines and the quarantine go to one
    exactly-once Parquet sink partitioned by ``kind``. Returns the cleaned lines."""
    base = _stream_dir(spark, out_dir, "order_lines_ingest", data_dir)
    tagged = tag_order_lines(order_lines_stream(spark, data_dir))
    writer = tagged.writeStream.format("parquet").partitionBy(*CLEAN_PARTITIONS).option("path", f"{base}/table")
    with unsorted_writes(spark):
        _run(writer, f"{base}/checkpoint")
    return read_ingested(spark, base)


def read_ingested(spark: SparkSession, base: str, kind: str = "clean") -> DataFrame:
    """Committed rows of the ingest sink (read through its commit log)."""
    declared = tag_order_lines(spark.createDataFrame([], schemas.RAW_ORDER_LINES)).schema
    df = spark.read.schema(declared).parquet(f"{base}/table").where(F.col("kind") == kind)
    return df.select(*SALES_COLUMNS) if kind == "clean" else df


def _append_batches(table_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), f"{table_dir}/batch={batch_id:012d}")
    return write_batch


def _committed(spark: SparkSession, table_dir: str, prefix: str) -> list[tuple[int, str]]:
    """``(id, path)`` of the committed ``<prefix>=<id>`` folders below ``table_dir``."""
    found = []
    for name in list_subfolders(spark, table_dir):
        if name.startswith(f"{prefix}="):
            path = committed_attempt(spark, f"{table_dir}/{name}")
            if path:
                found.append((int(name.split("=", 1)[1]), path))
    return sorted(found)


def _latest_rows(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Rows of the newest compaction plus every later batch, reduced to the row of the
    highest batch per key (the batch id is kept)."""
    compactions = _committed(spark, table_dir, "compact")
    since_id = compactions[-1][0] if compactions else -1
    paths = [p for i, p in _committed(spark, table_dir, "batch") if i > since_id]
    if compactions:
        paths.insert(0, compactions[-1][1])
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values + [BATCH]])


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Current value of every key: its row from the highest committed batch."""
    rows = _latest_rows(spark, table_dir, keys, values)
    return None if rows is None else rows.drop(BATCH)


def compact(spark: SparkSession, table_dir: str, keys: list[str], values: list[str], every: int = 16) -> None:
    """Write the current value of every key as a compaction once ``every`` batches have
    accumulated since the last one; readers then start from it and skip older batches.
    Older folders are left in place."""
    compactions = _committed(spark, table_dir, "compact")
    since_id = compactions[-1][0] if compactions else -1
    newer = [i for i, _ in _committed(spark, table_dir, "batch") if i > since_id]
    if len(newer) < every:
        return
    rows = _latest_rows(spark, table_dir, keys, values)
    write_once(rows, f"{table_dir}/compact={max(newer):012d}")


def _valid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = tag_order_lines(order_lines_stream(spark, data_dir))
    return valid_sales(tagged.where(F.col("kind") == "clean").select(*SALES_COLUMNS))


def stream_channel_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue per day and channel kept current as lines arrive; late lines update their own day."""
    base = _stream_dir(spark, out_dir, "channel_daily_revenue", data_dir)
    totals = (_valid_stream(spark, data_dir).where(F.col("channel").isNotNull())
              .groupBy(F.to_date("created_at").alias("sale_date"), "channel")
              .agg(F.sum("total").cast(MONEY_SUM).alias("revenue")))
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_batches(f"{base}/table"))
    _run(writer, f"{base}/checkpoint")
    compact(spark, f"{base}/table", ["sale_date", "channel"], ["revenue"])
    out = read_latest(spark, f"{base}/table", ["sale_date", "channel"], ["revenue"])
    return out if out is not None else spark.createDataFrame([], "sale_date date, channel string, revenue decimal(38,4)")


def stream_sku_rollup(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """The per-SKU sales summary kept current as lines arrive.

    The stream keeps sums per SKU and day; the trailing periods are cut when they are read, so
    the next night's ``as_of`` reads new files only. Days begin at the time of day of ``as_of``,
    which keeps the periods exact; each time of day has a stream of its own."""
    start = timedelta(hours=as_of.hour, minutes=as_of.minute, seconds=as_of.second, microseconds=as_of.microsecond)
    base = _stream_dir(spark, out_dir, f"sku_days_{as_of:%H%M%S%f}", data_dir)
    day = F.to_date(F.col("created_at") - F.lit(start))
    totals = (_valid_stream(spark, data_dir).where(F.col("sku").isNotNull()).groupBy("sku", day.alias("day")).agg(
        F.sum("total").cast(MONEY_SUM).alias("revenue"), F.sum("qty").cast(QTY_SUM).alias("qty"),
        F.max("created_at").alias("last_sale"), F.count(F.lit(1)).alias("lines")))
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_batches(f"{base}/table"))
    _run(writer, f"{base}/checkpoint")
    keys, values = ["sku", "day"], ["revenue", "qty", "last_sale", "lines"]
    compact(spark, f"{base}/table", keys, values)
    days = read_latest(spark, f"{base}/table", keys, values)
    if days is None:
        days = spark.createDataFrame([], "sku string, day date, revenue decimal(38,4), qty decimal(38,3), "
                                         "last_sale timestamp_ntz, lines bigint")

    def within(column: str, period: int) -> Column:
        return F.when(F.col("day") >= F.lit((as_of - start - timedelta(days=period)).date()), F.col(column)).otherwise(F.lit(0))

    return days.groupBy("sku").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue_all"), F.sum("qty").cast(QTY_SUM).alias("qty_all"),
        F.max("last_sale").alias("last_sale"),
        F.sum(within("revenue", DEFAULTS.short_days)).cast(MONEY_SUM).alias("revenue_30"),
        F.sum(within("qty", DEFAULTS.long_days)).cast(QTY_SUM).alias("qty_90"), F.sum("lines").alias("lines"))


def stream_login_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sign-in attempts applied to shop login counters as they arrive.

    Successful attempts are de-duplicated on ``(tenant_id, ts)`` across batches and
    counted per shop in the state store; the counters are applied to the shops
    snapshot taken at the start."""
    shops = load_shops(spark, table_path(data_dir, "shops"))
    base = _stream_dir(spark, out_dir, "login_rollup", data_dir)
    attempts = _stream(spark, table_path(data_dir, "login_attempts"), schemas.LOGIN_ATTEMPTS,
                       ("tenant_id", "ts", "success"))
    counters = (attempts.where(F.col("success")).select("tenant_id", "ts")
                .dropDuplicates(["tenant_id", "ts"])
                .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_last")))
    writer = counters.writeStream.outputMode("update").foreachBatch(_append_batches(f"{base}/table"))
    _run(writer, f"{base}/checkpoint")
    compact(spark, f"{base}/table", ["tenant_id"], ["_n", "_last"])
    latest = read_latest(spark, f"{base}/table", ["tenant_id"], ["_n", "_last"])
    if latest is None:
        latest = spark.createDataFrame([], "tenant_id bigint, _n bigint, _last timestamp")
    return shop_ops.apply_login_counters(shops, latest).select("tenant_id", "is_active", "last_login", "login_count")
