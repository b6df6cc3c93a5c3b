"""Preparing the inputs of a run and writing its outputs to the shared folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.rollup import sku_facts
from vitrine.operators.sales import valid_sales
from vitrine.plans.reports import RetailFrames
from vitrine.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from vitrine.sources.retail import (
    clean_new_files,
    clean_order_lines,
    load_products,
    load_stock,
    read_clean_sales,
    read_raw_order_lines,
)
from vitrine.sources.storage import input_signature, run_key, shared_root, write_once
from vitrine.sources.tables import table_path


def default_out_dir(spark: SparkSession) -> str:
    """Where jobs write when no folder is given: ``<spark.checkpoint.dir>/vitrine``."""
    return f"{shared_root(spark)}/vitrine"


def raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_order_lines(spark, table_path(data_dir, "order_lines"))


def lazy_sales(spark: SparkSession, data_dir: str, first: datetime | None = None) -> DataFrame:
    """Valid sales lines cleaned inside the query plan (nothing written). With ``first``, lines
    of earlier days may be missing: usable order times start with ``yyyy-MM-dd``, so a bound on
    the raw text reaches the scan and skips old row groups before anything is parsed."""
    raw = raw_order_lines(spark, data_dir)
    if first is not None:
        raw = raw.where(F.col("created_at") >= first.strftime("%Y-%m-%d"))
    return valid_sales(clean_order_lines(raw))


def products_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_products(spark, table_path(data_dir, "product_catalog"))


def stock_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stock(spark, table_path(data_dir, "stock_levels"))


def lazy_frames(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                settings: Settings = DEFAULTS) -> RetailFrames:
    """Report inputs composed lazily from the raw tables; for single queries."""
    return RetailFrames.build(lazy_sales(spark, data_dir), products_of(spark, data_dir),
                              stock_of(spark, data_dir), as_of, settings)


def clean_once(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[list[str], str]:
    """Clean the files of the sales export that no earlier run has cleaned. Returns the folders
    that hold all cleaned lines, and the key of the export as it is now."""
    return clean_new_files(spark, table_path(data_dir, "order_lines"), out_dir)


def tables_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """The state of the files behind the named tables, for run keys."""
    return input_signature(spark, *[table_path(data_dir, n) for n in names])


RETAIL_TABLES = ("order_lines", "product_catalog", "stock_levels")


def persisted_frames(spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     settings: Settings = DEFAULTS) -> tuple[RetailFrames, str]:
    """Report inputs for a multi-output run: the sales export is cleaned once and the
    per-SKU facts are written once, so every output reads them instead of recomputing
    the lineage. Returns the frames and the run key."""
    folders, clean_key = clean_once(spark, data_dir, out_dir)
    sales = valid_sales(read_clean_sales(spark, folders, with_month=True))
    products, stock = products_of(spark, data_dir), stock_of(spark, data_dir)
    key = run_key(clean_key, as_of.isoformat(), repr(settings), tables_signature(spark, data_dir, *RETAIL_TABLES[1:]))
    facts_path = write_once(sku_facts(sales, as_of, settings.short_days, settings.long_days),
                            f"{out_dir}/sku_facts/{key}")
    facts = spark.read.parquet(facts_path)
    frames = RetailFrames(sales, products, stock, facts, as_of, settings, stage_dir=f"{out_dir}/stages/{key}")
    return frames, key


def write_outputs(outputs: dict[str, DataFrame], base: str, parallel: int = 4) -> dict[str, str]:
    """Write each output to its own folder below ``base``; committed ones are not redone.

    The outputs are independent Spark jobs, so up to ``parallel`` of them are submitted
    at once; the scheduler then fills the executors that a small output leaves idle."""
    names = list(outputs)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = pool.map(lambda n: write_once(outputs[n], f"{base}/{n}"), names)
        return dict(zip(names, paths))
