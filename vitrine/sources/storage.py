"""Snapshot storage on the cluster's shared file system.

Outputs are never overwritten in place. Each write goes to a fresh attempt
folder below ``<root>/<name>/<key>``; Spark's output committer publishes the
files and the ``_SUCCESS`` marker only when the job commits, so a folder
without the marker is an abandoned attempt and readers ignore it. A rerun with
the same key finds the committed attempt and skips the work, which makes
every job safe to restart after a stop.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import settings

SUCCESS_MARKER = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).

    On a cluster it must be set to a folder every executor can reach (HDFS, S3, ...).
    A single-machine ``local`` session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]  # without the session's own folder
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("No shared folder configured: set spark.checkpoint.dir to a folder every "
                               "executor can reach (HDFS, S3, ...).")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path``, hidden ones left out."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())
    return sorted(n for n in names if not n.startswith((".", "_")))


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole. False, and no change, if ``path`` exists already."""
    fs, target = _fs(spark, path)
    draft = _fs(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")[1]
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False


def join_files(spark: SparkSession, header: str, folder: str, target: str) -> None:
    """One file from a header and the part files of ``folder``, in their order. A file system that
    can join files (HDFS) does so without moving them; elsewhere they are copied in a stream."""
    fs, path = _fs(spark, target)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    parts = [_fs(spark, f"{folder}/{name}")[1] for name in list_files(spark, folder)]
    out = fs.create(path, False)
    out.write(bytearray(header, "utf-8"))
    if parts and fs.hasPathCapability(path, "fs.capability.paths.concat"):
        out.close()
        sources = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = part
        fs.concat(path, sources)
        return
    for part in parts:
        stream = fs.open(part)
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
        stream.close()
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{SUCCESS_MARKER}")


def run_key(*parts: object) -> str:
    """A short stable key for a run, from its parameters and input files and from the version of
    the business rules, so that changed rules never find the figures of the old ones."""
    h = hashlib.sha1()
    for p in (settings.RULES_VERSION, *parts):
        if isinstance(p, (list, tuple, set, frozenset)):
            p = "|".join(sorted(map(str, p)))
        h.update(str(p).encode("utf-8"))
        h.update(b"\x00")
    return h.hexdigest()[:16]


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``file, length, changed`` of every file at or below ``paths``, as listed now. Spark lists the
    folders and its tasks hand out the entries; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return found.select(F.col("path").alias("file"), F.col("_metadata.file_size").alias("length"),
                        F.col("_metadata.file_modification_time").alias("changed"))


def file_summary(files: DataFrame) -> str:
    """One value for a list of files, whatever its order."""
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))


def input_signature(spark: SparkSession, *paths: str) -> str:
    """A summary of the names, lengths and times of all files at ``paths``, for use in a run key:
    a file replaced under its old name counts as new input."""
    return file_summary(data_files(spark, *paths))


def frame_signature(*frames: DataFrame) -> list[str]:
    """The same for the files that DataFrames read directly, without joins or sums in between."""
    parts = ("file_path", "file_size", "file_modification_time")
    return [file_summary(df.select(*[F.col(f"_metadata.{p}").alias(p) for p in parts]).distinct()) for df in frames]


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The committed attempt below ``base``, or None. Equal keys give equal content, so any
    committed attempt will do; the first by name is taken so readers agree."""
    for name in list_subfolders(spark, base):
        if name.startswith("attempt-") and is_committed(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 100) -> Iterator[None]:
    """Inside this block, a task that writes a partitioned table keeps one file open for each folder
    that it meets instead of sorting its rows by folder first. Rows of further folders than
    ``open_files`` are sorted. A limit that the session has set itself stays."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, open_files)
    try:
        yield
    finally:
        spark.conf.unset(name)


def write_once(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    partition_by: Iterable[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` below ``base`` unless a committed attempt already exists; return its path."""
    spark = df.sparkSession
    done = committed_attempt(spark, base)
    if done is not None:
        return done
    target = f"{base}/attempt-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(target)
    return target


def read_committed(spark: SparkSession, base: str, fmt: str = "parquet", schema=None) -> DataFrame:
    path = committed_attempt(spark, base)
    if path is None:
        raise FileNotFoundError(f"No committed output below {base}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
