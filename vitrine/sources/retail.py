"""Loading and cleaning of the sales export, the catalogue and the stock snapshot."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.functions import parse_decimal_text, parse_wallclock
from vitrine.operators.sales import MONTH_PARTITION
from vitrine.sources import schemas
from vitrine.sources.storage import data_files, file_summary, is_committed, list_subfolders, run_key, unsorted_writes
from vitrine.sources.tables import read_declared

SALES_COLUMNS = [f.name for f in schemas.SALES.fields]
RAW_COLUMNS = [f.name for f in schemas.RAW_ORDER_LINES.fields]
# Columns converted by the cleaning step; the quarantine keeps their raw text.
CONVERTED = ("created_at", "total", "qty", "status")
# Columns of the export that no cleaned line has.
QUARANTINE_ONLY = ("product_name", "synced_at")


def read_raw_order_lines(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """The sales export as text, with a declared schema; fails if a business column is missing."""
    return read_declared(spark, path, schemas.RAW_ORDER_LINES, schemas.ORDER_LINES_REQUIRED, fmt)


def tag_order_lines(raw: DataFrame) -> DataFrame:
    """Parse every raw line once and tag it ``clean`` or ``quarantine``.

    Order times must be ``yyyy-MM-dd HH:mm:ss`` (or with ``T``), optionally with
    1 to 6 fractional digits, and name a real calendar time. Amounts and
    quantities are decimal text rounded half up; anything else is 0. Status is
    lower-cased but not trimmed. Quarantined lines keep their raw text; columns that
    only they need are null in clean lines, which keeps the written table small.
    """
    created = parse_wallclock("created_at")
    usable = created.isNotNull()
    return raw.select(
        "order_id",
        created.alias("created_at"),
        parse_decimal_text("total", "decimal(18,4)").alias("total"),
        F.lower("status").alias("status"),
        "channel", "sku",
        parse_decimal_text("qty", "decimal(14,3)").alias("qty"),
        "customer_id",
        *[F.when(~usable, F.col(c)).alias(c) for c in QUARANTINE_ONLY],
        *[F.when(~usable, F.col(c)).alias(f"raw_{c}") for c in CONVERTED],
        F.when(usable, F.lit("clean")).otherwise(F.lit("quarantine")).alias("kind"),
        F.date_format(created, "yyyy-MM").alias(MONTH_PARTITION),
    )


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Cleaned sales lines (lazy): the lines whose order time parses, typed."""
    return tag_order_lines(raw).where(F.col("kind") == "clean").select(*SALES_COLUMNS)


def quarantined_order_lines(raw: DataFrame) -> DataFrame:
    """Lines whose order time is unusable, with their raw values (lazy)."""
    tagged = tag_order_lines(raw).where(F.col("kind") == "quarantine")
    return tagged.select(*[F.col(f"raw_{c}").alias(c) if c in CONVERTED else F.col(c) for c in RAW_COLUMNS])


# Partitioning of written cleaned lines: by kind, then by month of the order time, so that
# trailing-period jobs prune old months (see ``vitrine.operators.sales.recent``).
CLEAN_PARTITIONS = ["kind", MONTH_PARTITION]
_WRITTEN = StructType([StructField("batch", StringType()), StructField("kind", StringType()),
                       StructField(MONTH_PARTITION, StringType())])


def write_tagged_lines(lines: DataFrame, path: str) -> None:
    """Write the lines of :func:`tag_order_lines`. Each task writes the lines that it reads: an export
    is mostly in order of time, so a task meets few months, and no line is shuffled or sorted."""
    with unsorted_writes(lines.sparkSession):
        lines.write.partitionBy(*CLEAN_PARTITIONS).parquet(path)


def clean_new_files(spark: SparkSession, path: str, out_dir: str) -> tuple[list[str], str]:
    """Clean what is new in the export at ``path``; returns the folders that together hold its
    cleaned and quarantined lines, and a key of its present files.

    Each run writes the lines of the files that no earlier run has cleaned as one batch, then
    the list of those files. That list makes the batch count, so a stopped run leaves nothing
    behind. A batch with a file that has since been replaced or removed counts no longer; its
    other files are cleaned again.
    """
    base = f"{out_dir}/order_lines_clean/{run_key(path)}"
    present = data_files(spark, path)
    batches, new = _valid_batches(spark, base, present), present
    if batches:
        cleaned = _file_lists(spark, base, batches)
        new = present.join(cleaned, ["file", "length", "changed"], "left_anti")
    names = [r["file"] for r in new.select("file").collect()]
    if names:
        batch = uuid.uuid4().hex
        lines = tag_order_lines(read_raw_order_lines(spark, names))
        write_tagged_lines(lines, f"{base}/lines/batch={batch}")
        new.write.parquet(f"{base}/files/batch={batch}")
        batches.append(batch)
    return [f"{base}/lines/batch={b}" for b in sorted(batches)], run_key(base, file_summary(present))


def _file_lists(spark: SparkSession, base: str, batches: list[str]) -> DataFrame:
    schema = "file string, length long, changed timestamp, batch string"
    return spark.read.schema(schema).option("basePath", f"{base}/files").parquet(*[f"{base}/files/batch={b}" for b in batches])


def _valid_batches(spark: SparkSession, base: str, present: DataFrame) -> list[str]:
    """Committed batches whose files are all present and unchanged. Where runs at the same time
    have cleaned the same file, the first batch by name keeps it and the others do not count."""
    names = [f.removeprefix("batch=") for f in list_subfolders(spark, f"{base}/files") if is_committed(spark, f"{base}/files/{f}")]
    if not names:
        return []
    lists, key = _file_lists(spark, base, names), ["file", "length", "changed"]
    owners = lists.groupBy(*key).agg(F.min("batch").alias("owner")).join(present, key, "left_semi")
    checked = lists.join(owners, key, "left").groupBy("batch").agg(F.bool_and(F.col("batch").eqNullSafe(F.col("owner"))).alias("valid"))
    return sorted(r["batch"] for r in checked.filter("valid").collect())


def _written_lines(spark: SparkSession, folders: list[str], kind: str) -> DataFrame:
    declared = tag_order_lines(spark.createDataFrame([], schemas.RAW_ORDER_LINES)).schema
    schema = StructType([f for f in declared if f.name not in CLEAN_PARTITIONS] + _WRITTEN.fields)
    if not folders:
        return spark.createDataFrame([], schema)
    base = folders[0].rpartition("/")[0]
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).where(F.col("kind") == kind)


def read_clean_sales(spark: SparkSession, folders: list[str], with_month: bool = False) -> DataFrame:
    """The cleaned sales lines in ``folders`` (see :func:`clean_new_files`).

    With ``with_month`` the ``sale_month`` partition column is kept, which lets the
    trailing-period operators prune old months."""
    return _written_lines(spark, folders, "clean").select(*SALES_COLUMNS, *([MONTH_PARTITION] if with_month else []))


def read_quarantine(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The quarantined lines in ``folders``, raw values kept."""
    return _written_lines(spark, folders, "quarantine").select(
        *[F.col(f"raw_{c}").alias(c) if c in CONVERTED else F.col(c) for c in RAW_COLUMNS])


def load_products(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The catalogue: ``sku, product_name, cost``; fails without ``sku`` or ``cost``."""
    return read_declared(spark, path, schemas.PRODUCTS, schemas.PRODUCTS_REQUIRED, fmt)


def load_stock(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stock snapshot: ``sku, product_name, on_hand, cost``; fails without the last three."""
    return read_declared(spark, path, schemas.STOCK, schemas.STOCK_REQUIRED, fmt)


def key_violations(products: DataFrame, stock: DataFrame) -> DataFrame:
    """SKU values that would multiply joined rows: repeated SKUs and null SKUs of both tables.

    Returns ``table_name, sku, problem, rows``; no violation gives no rows. The
    check is one aggregation per table and does not stop the load.
    """
    def per_table(df: DataFrame, name: str) -> DataFrame:
        counted = df.groupBy("sku").agg(F.count(F.lit(1)).alias("rows"))
        return counted.where(F.col("sku").isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"),
            "sku",
            F.when(F.col("sku").isNull(), F.lit("null_sku")).otherwise(F.lit("repeated_sku")).alias("problem"),
            F.col("rows").cast("bigint").alias("rows"),
        )

    return per_table(products, "product_catalog").unionByName(per_table(stock, "stock_levels"))


__all__ = [
    "read_raw_order_lines", "tag_order_lines", "clean_order_lines", "quarantined_order_lines",
    "clean_new_files", "read_clean_sales", "read_quarantine", "load_products",
    "load_stock", "key_violations",
]
