"""Running sums and row numbers over one global order, without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task. Here split points cut the order into slices: each row finds its slice,
the slices are summed, the few slice totals become offsets, and a window inside
each slice adds its offset.

Both branches (the slice totals and the rows) must see the same slices, also
when Spark computes them apart or again after losing an executor. The split
points are therefore the keys with the smallest hashes, which depend on nothing
but the keys themselves. They fall evenly over the rows, ties in the leading
column included, and nothing runs or is written before the result is asked for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, SLICE = "_key", "_slice"
# Slices for each shuffle partition: hashed split points give slices of uneven length, and
# several in a task even that out.
SLICES_PER_PARTITION = 4


def _split_points(df: DataFrame, order_by: list[Column], wanted: int, block: int) -> DataFrame:
    """One row: ``_points``, up to ``wanted`` keys in ascending order, and ``_heads``, the first
    key of every ``block`` of them."""
    names = [f"_k{i}" for i in range(len(order_by))]
    keys = df.select(*[c.alias(n) for c, n in zip(order_by, names)]).distinct()
    picked = keys.orderBy(F.xxhash64(*names), *names).limit(wanted)
    points = picked.agg(F.sort_array(F.collect_list(F.struct(*names))).alias("_points"))
    return points.withColumn("_heads", F.filter("_points", lambda _, i: i % block == 0))


def _slice_of(key: Column, block: int) -> Column:
    """A number that never falls along the order: split points up to ``key``, first counted by
    block, then inside the one block that is left."""
    heads = F.size(F.filter("_heads", lambda p: p <= key))
    inside = F.slice("_points", (heads - 1) * block + 1, F.lit(block))
    return F.when(heads == 0, F.lit(0)).otherwise(heads * (block + 1) + F.size(F.filter(inside, lambda p: p <= key)))


def running_sum(
    df: DataFrame,
    order_by: list[Column],
    value: Column | str,
    out: str,
    num_slices: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over this row and every row before it in ``order_by``,
    and, when ``total_out`` is given, the grand total of ``value`` as that column.

    ``order_by`` lists ascending columns, nulls first (negate a number to sort it downwards).
    It must be a total order (end with a unique column) for the result to be
    deterministic. Only rows equal in all of its columns are never split over tasks.
    """
    val = F.col(value) if isinstance(value, str) else value
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    wanted = num_slices or SLICES_PER_PARTITION * max(1, partitions)
    block = math.isqrt(wanted) + 1
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order_by)])
    sliced = (df.withColumn(KEY, key)
              .crossJoin(F.broadcast(_split_points(df, order_by, wanted, block)))  # one row
              .withColumn(SLICE, _slice_of(F.col(KEY), block))
              .drop("_points", "_heads"))
    totals = sliced.groupBy(SLICE).agg(F.sum(val).alias("_slice_total"))
    # One row a slice: safe to order in one task and to broadcast.
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_slice_total").over(Window.partitionBy()).alias(total_out)] if total_out else []
    offsets = totals.select(SLICE, F.sum("_slice_total").over(before).alias("_offset"), *extra)
    inside = Window.partitionBy(SLICE).orderBy(KEY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(_sum_type(df, val))
    return (
        sliced.join(F.broadcast(offsets), SLICE, "inner")
        .withColumn(out, F.coalesce(F.col("_offset"), zero) + F.sum(val).over(inside))
        .drop(SLICE, KEY, "_offset")
    )


def _sum_type(df: DataFrame, val: Column) -> str:
    return df.select(F.sum(val).alias("_v")).schema["_v"].dataType.simpleString()


def row_number_global(df: DataFrame, order_by: list[Column], out: str, num_slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of the row in ``order_by`` (rows equal in the key in any order)."""
    return running_sum(df, order_by, F.lit(1).cast("bigint"), out, num_slices)
