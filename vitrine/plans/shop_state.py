"""One current version of the shops and their audit trail.

A state folder holds numbered versions. Each is a small file that names the folders of both
tables, the largest log id ever given and the runs applied so far; it is put in place whole
and never replaced. A job reads the newest version, writes the tables it changes to new
folders and publishes the next version, so readers see all of its changes or none, old
versions stay readable, and what has been applied is not applied again. If another job has
published in the meantime, publishing fails and the job can simply be run again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ranking import row_number_global
from vitrine.sources.shops import load_shops, load_usage_log
from vitrine.sources.storage import list_files, publish_text, read_text
from vitrine.sources.tables import table_path


class VersionTaken(RuntimeError):
    """Another job has published a version since this one read the state."""


@dataclass(frozen=True)
class ShopState:
    spark: SparkSession
    folder: str
    number: int
    shops_path: str
    log_paths: tuple[str, ...]  # entries are appended as further folders
    last_log_id: int | None = None  # None: not looked up yet
    done: dict[str, str] = field(default_factory=dict)  # run key -> folder of its result

    @property
    def shops(self) -> DataFrame:
        return load_shops(self.spark, self.shops_path)

    @property
    def logs(self) -> DataFrame:
        return load_usage_log(self.spark, list(self.log_paths))

    def write(self, name: str, df: DataFrame) -> str:
        """Write a table of the next version; it counts once that version is published."""
        path = f"{self.folder}/tables/{name}-{self.number + 1:09d}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def numbered(self, entries: DataFrame) -> tuple[str, int]:
        """Write ``entries`` (``tenant_id, action, ts``) with ids after every id ever given, those of
        deleted entries included. Returns the folder and the largest id."""
        last = self.last_log_id
        if last is None:
            last = self.logs.agg(F.max("log_id")).first()[0] or 0
        rows = row_number_global(entries, [F.col(c) for c in ("tenant_id", "action", "ts")], "_n")
        path = self.write("entries", rows.select((F.col("_n") + last).cast("bigint").alias("log_id"), "tenant_id", "action", "ts"))
        return path, self.spark.read.parquet(path).agg(F.max("log_id")).first()[0] or last

    def publish(self, key: str, result: str, **changed) -> ShopState:
        """Make ``changed`` the next version, with ``result`` as the outcome of run ``key``."""
        following = replace(self, number=self.number + 1, done={**self.done, key: result}, **changed)
        text = json.dumps({"shops": following.shops_path, "usage_log": following.log_paths,
                           "last_log_id": following.last_log_id, "done": following.done})
        if not publish_text(self.spark, f"{self.folder}/versions/{following.number:09d}", text):
            raise VersionTaken(f"version {following.number} of {self.folder} exists already")
        return following


def open_state(spark: SparkSession, data_dir: str, folder: str) -> ShopState:
    """The newest version in ``folder``; before the first one, the stored tables in ``data_dir``."""
    names = list_files(spark, f"{folder}/versions")
    if not names:
        return ShopState(spark, folder, 0, table_path(data_dir, "shops"), (table_path(data_dir, "usage_log"),))
    now = json.loads(read_text(spark, f"{folder}/versions/{names[-1]}"))
    return ShopState(spark, folder, int(names[-1]), now["shops"], tuple(now["usage_log"]), now["last_log_id"], now["done"])
