"""Loading of the shop (tenant) tables and the audit trail.

Only the listed columns are ever read: password hashes, ERP client secrets and
access or refresh tokens stay in the source even when it has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from vitrine.functions import local_instant
from vitrine.sources import schemas
from vitrine.sources.tables import read_declared

SHOP_COLUMNS = [f.name for f in schemas.SHOPS.fields]


def load_shops(spark: SparkSession, path: str, fmt: str = "parquet", expiry_zone: str | None = None) -> DataFrame:
    """The shops. ``expiry_zone`` names the time zone of token expiries that were stored as
    wall-clock times, such as ``America/Sao_Paulo``; without it they are instants."""
    shops = read_declared(spark, path, schemas.SHOPS, SHOP_COLUMNS, fmt)
    if expiry_zone is None:
        return shops
    return shops.withColumn("token_expires_at", local_instant("token_expires_at", expiry_zone))


def with_instants(df: DataFrame, schema: StructType, zone: str) -> DataFrame:
    """The columns of ``schema`` only, its times read from wall-clock times in ``zone``."""
    return df.select(*[
        (local_instant(f.name, zone) if f.dataType == TimestampType() else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def load_usage_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.USAGE_LOG, [f.name for f in schemas.USAGE_LOG.fields], fmt)


def load_shop_changes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.SHOP_CHANGES, ("change_id", "tenant_id"), fmt)


def load_login_attempts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.LOGIN_ATTEMPTS, ("tenant_id", "ts", "success"), fmt)


def load_token_grants(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.TOKEN_GRANTS, ("tenant_id", "granted_at"), fmt)


def load_shop_signups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.SHOP_SIGNUPS, ("tenant_id", "company_name", "username"), fmt)


def load_shop_removals(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.SHOP_REMOVALS, ("tenant_id",), fmt)
