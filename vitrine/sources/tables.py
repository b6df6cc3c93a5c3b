"""Declared-schema readers shared by the retail and shop loaders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """An input table lacks columns that the jobs need."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    required: Iterable[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` with a declared schema, after checking the stored columns.

    Columns of the schema that the source lacks are an error when they are
    required and null otherwise. Columns the schema does not name are never
    read, so extra (for instance credential) columns cannot leak through.
    """
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    stored = spark.read.format(fmt).options(**opts).load(path).columns
    missing = [c for c in required if c not in stored]
    if missing:
        raise MissingColumnsError(f"{path if isinstance(path, str) else path[0]} lacks required column(s): {', '.join(missing)}")
    present = StructType([f for f in schema.fields if f.name in stored])
    df = spark.read.format(fmt).options(**opts).schema(present).load(path)
    return df.select(*[
        (F.col(f.name) if f.name in stored else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
