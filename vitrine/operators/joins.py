"""A many-to-one lookup join that splits hot keys.

When one key holds a large share of the big side (the walk-in buyer, a
best-selling SKU), a plain shuffle join sends all of its rows to one task.
Here the keys whose row count exceeds ``1 / max_hot`` of all rows are marked
hot (so there are at most ``max_hot`` of them, a bounded list that is safe to
broadcast). Rows of hot keys get a salt spread over ``salts`` values and the
lookup rows of hot keys are replicated once per salt; other keys keep salt 0.
The join on ``(key, salt)`` then spreads every hot key over ``salts`` tasks
while the lookup side grows by at most ``max_hot x salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(key_counts: DataFrame, key: str, count_col: str, max_hot: int) -> DataFrame:
    """Non-null keys whose count exceeds ``1 / max_hot`` of the total: at most ``max_hot`` rows."""
    total = key_counts.agg(F.sum(count_col).alias("_all"))
    return (key_counts.crossJoin(F.broadcast(total))
            .where(F.col(key).isNotNull() & (F.col(count_col) * max_hot > F.col("_all")))
            .select(key, F.lit(True).alias("_hot")))


def salted_lookup(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, salts: int = 32,
                  how: str = "left") -> DataFrame:
    """Join ``small`` (one row per ``key``) onto ``big`` with hot keys split over ``salts`` tasks.

    ``hot`` is the bounded frame from :func:`hot_keys`. Rows with a null key match nothing
    but would all meet in one task, so they are spread the same way (without replicas).
    The salt of a big-side row is a hash of the row, so it is the same when a lost task
    is recomputed."""
    tagged = big.join(F.broadcast(hot), key, "left")
    spread_row = F.col("_hot") | F.col(key).isNull()
    salt = F.when(spread_row, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    tagged = tagged.withColumn(SALT, F.coalesce(salt, F.lit(0)).cast("int")).drop("_hot")
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    replicated = (small.join(F.broadcast(hot), key, "left")
                  .withColumn(SALT, F.explode(spread)).drop("_hot"))
    return tagged.join(replicated, [key, SALT], how).drop(SALT)
