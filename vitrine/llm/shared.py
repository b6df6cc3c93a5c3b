"""What the text operators share: byte-level text columns, written intermediates, hashing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def utf8(column: str = "text") -> Column:
    """The column's UTF-8 bytes, null as empty: ``bytes.lower`` and ``bytes.split`` then touch
    exactly the ASCII letters and the ASCII white space."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def intermediate_folder(spark: SparkSession) -> str:
    """A new folder below the shared folder that ``spark.checkpoint.dir`` names. Only a
    ``local`` session may lack one; it then gets a fresh folder of its own."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that every executor can reach.")
        root = tempfile.mkdtemp(prefix="vitrine-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/text-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back: its lineage is cut, and a lost
    executor costs a reread instead of a recomputation."""
    folder = intermediate_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class WordHashes(dict):
    """64-bit hashes of words, remembered until ``limit`` words are held."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    h = hashes.of(words)
    k = min(size, len(words))
    runs = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + h[i:len(words) - k + 1 + i])
    return np.unique(runs)


def rows_of(batches: Iterator, *names: str) -> Iterator[tuple]:
    """Rows of Arrow batches as plain tuples, a slice at a time to bound the Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part.column(n).to_pylist() for n in names))


def keep_rows(docs: DataFrame, unwanted) -> DataFrame:
    """``docs`` without the rows whose text ``unwanted`` (a function of UTF-8 bytes) rejects.
    Rows are judged where they are read: nothing is shuffled, and all columns pass unchanged."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            body = batch.select(["text"]).cast(pa.schema([("text", pa.binary())]))
            keep = [not unwanted(text or b"") for text, in rows_of([body], "text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
