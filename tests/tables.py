"""Small hand-built table folders for tests. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from vitrine.sources import schemas

SCHEMAS = {
    "order_lines": schemas.RAW_ORDER_LINES,
    "product_catalog": schemas.PRODUCTS,
    "stock_levels": schemas.STOCK,
    "shops": schemas.SHOPS,
    "usage_log": schemas.USAGE_LOG,
    "shop_changes": schemas.SHOP_CHANGES,
    "login_attempts": schemas.LOGIN_ATTEMPTS,
    "token_grants": schemas.TOKEN_GRANTS,
    "shop_signups": schemas.SHOP_SIGNUPS,
    "shop_removals": schemas.SHOP_REMOVALS,
}
SYNCED = datetime(2026, 7, 1, tzinfo=timezone.utc)


def line(created_at, total="10.00", status="pago", channel="web", sku="S1", qty="1", customer_id="C1",
         order_id="PED-1", product_name=None):
    return (order_id, created_at, total, status, channel, sku, qty, customer_id, product_name, SYNCED)


def _arrow_type(dtype):
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
            T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC"),
            T.TimestampNTZType: pa.timestamp("us")}[type(dtype)]


def make_tables(spark: SparkSession, streamed: tuple[str, ...] = (), **tables) -> str:
    """Write each given table (a list of tuples in its schema's order) as one Parquet
    file in a fresh folder; tables not given are written empty. Tables named in
    ``streamed`` become empty folders that files can arrive in. Returns the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        if name in streamed:
            os.makedirs(f"{folder}/{name}.parquet")
            continue
        rows = tables.get(name, [])
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.Table.from_arrays([pa.array(list(c), type=t.type) for c, t in zip(columns, arrow_schema)],
                                     schema=arrow_schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
