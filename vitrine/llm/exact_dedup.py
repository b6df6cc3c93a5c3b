"""Exact duplicates by composable polynomial fingerprints.

A text without its white space is hashed in chunks, each by one product with a table of
powers; chunk hashes combine as ``H(xy) = H(x) * B^len(y) + H(y)``, so a huge document costs
the same per byte as a small one and its chunks may be hashed apart. Texts with equal
fingerprints are then compared chunk by chunk with the copy that stays. A text that differs
in spite of an equal fingerprint starts a group of its own, so a collision never drops a
document.
"""

from __future__ import annotations

import hashlib
import struct
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.llm.shared import WHITE_SPACE, rows_of, utf8, written

CHUNK = 4096
# Primes below 2^26: products of a byte and a power, summed over a chunk,
# stay below 2^46 and are exact in double precision.
PRIMES = (67108859, 67108837, 67108819, 67108777)
BASES = (25214903, 48271013, 16777259, 39916801)
SLOTS = 64  # a group's comparisons are spread over so many tasks


@lru_cache
def _powers(primes: tuple[int, ...]) -> np.ndarray:
    table = np.empty((CHUNK, len(primes)))
    for j, p in enumerate(primes):
        value = 1
        for i in range(CHUNK - 1, -1, -1):
            table[i, j] = value
            value = value * BASES[j] % p
    return table


def combine(left: tuple, right: tuple, right_length: int, primes: tuple[int, ...] = PRIMES) -> tuple:
    """The hash of two joined texts from their hashes and the second one's length in bytes."""
    return tuple((a * pow(b, right_length, p) + c) % p
                 for a, c, b, p in zip(left, right, BASES, primes))


def fingerprint(data: bytes, primes: tuple[int, ...] = PRIMES) -> tuple:
    """Polynomial hash of ``data`` under each prime (bytes count from 1, so zeros matter)."""
    if not data:
        return (0,) * len(primes)
    values = np.frombuffer(data, np.uint8).astype(np.float64) + 1
    first = len(data) % CHUNK
    table = _powers(primes)
    sums = [values[:first] @ table[CHUNK - first:]] if first else []
    if len(data) > first:
        sums.extend(values[first:].reshape(-1, CHUNK) @ table)
    shift = [pow(b, CHUNK, p) for b, p in zip(BASES, primes)]
    total = [0] * len(primes)
    for row in sums:
        total = [(t * s + int(x)) % p for t, s, x, p in zip(total, shift, row, primes)]
    return tuple(total)


def packed(text: bytes, primes: tuple[int, ...]) -> bytes:
    """Length and fingerprint as one comparable value."""
    return struct.pack(f">Q{len(primes)}I", len(text), *fingerprint(text, primes))


def fingerprints(docs: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """``doc_id``, code points of the text, fingerprint and SHA-256 of the text without white space."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, chars = batch.column("doc_id"), batch.column("n_chars")
            prints, digests = [], []
            for text, in rows_of([batch], "body"):
                text = text.translate(None, WHITE_SPACE)
                prints.append(packed(text, primes))
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays(
                [ids, chars, pa.array(prints, pa.binary()), pa.array(digests, pa.binary())],
                ["doc_id", "n_chars", "print", "sha256"])

    source = docs.select("doc_id", F.length(F.coalesce(F.col("text").cast("string"), F.lit("")))
                         .cast("long").alias("n_chars"), utf8().alias("body"))
    return source.mapInArrow(run, f"doc_id {id_type}, n_chars long, print binary, sha256 binary")


def differing(docs: DataFrame, members: DataFrame, primes: tuple[int, ...] = PRIMES,
              chunk_bytes: int = 1 << 20) -> DataFrame:
    """The ``members`` (``doc_id, print, keep_id``) whose text differs from that of ``keep_id``.

    Both texts travel as chunks. Rows are sorted so that the kept copy's chunk comes first and
    the others stream past it: a task holds two chunks, whatever the size of text or group.
    """
    id_type = docs.schema["doc_id"].dataType
    ids_arrow, ids = to_arrow_type(id_type), id_type.simpleString()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")
    others = members.filter("doc_id != keep_id").select("doc_id", "print", "keep_id", slot).distinct()
    leaders = others.select(F.col("keep_id").alias("doc_id"), "print", "keep_id", "slot").distinct()
    wanted = others.withColumn("role", F.lit(1)).unionByName(leaders.withColumn("role", F.lit(0)))
    fields = ["doc_id", "print", "keep_id", "slot", "role"]

    def chunks(batches):
        schema = pa.schema([("doc_id", ids_arrow), ("print", pa.binary()), ("keep_id", ids_arrow),
                            ("slot", pa.int32()), ("role", pa.int32()), ("part", pa.int32()), ("piece", pa.binary())])
        for *row, text in rows_of(batches, *fields, "body"):
            text = text.translate(None, WHITE_SPACE)
            if packed(text, primes) != row[1]:
                continue  # another row with the same id
            pieces = [text[i:i + chunk_bytes] for i in range(0, max(1, len(text)), chunk_bytes)]
            columns = [[value] * len(pieces) for value in row] + [list(range(len(pieces))), pieces]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def compare(batches):
        key, ours = None, b""
        for doc_id, mark, keep_id, slot_no, part, role, piece in rows_of(
                batches, "doc_id", "print", "keep_id", "slot", "part", "role", "piece"):
            if role == 0:
                key, ours = (mark, keep_id, slot_no, part), piece
            elif key != (mark, keep_id, slot_no, part) or piece != ours:
                yield pa.RecordBatch.from_arrays([pa.array([doc_id], ids_arrow), pa.array([mark], pa.binary())],
                                                 ["doc_id", "print"])

    pieces = (docs.select("doc_id", utf8().alias("body")).join(wanted, "doc_id").select(*fields, "body")
              .mapInArrow(chunks, f"doc_id {ids}, print binary, keep_id {ids}, slot int, role int, part int, piece binary"))
    place = ["print", "keep_id", "slot", "part"]
    return (pieces.repartition(*place).sortWithinPartitions(*place, "role")
            .mapInArrow(compare, f"doc_id {ids}, print binary").distinct())


def exact_duplicates(docs: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; other columns are ignored).

    Texts are equal when identical without ASCII white space; null counts as empty, and all
    empty texts are copies of each other. Of equal texts the one with the most code points
    stays, then the smallest ``doc_id`` (null ids last). Repeated rows are counted each and
    share their fate. Returns ``doc_id, keep_id, group_size, kept, text_sha256``; an empty
    table gives no rows.
    """
    pending, settled = written(fingerprints(docs, primes)), []
    while True:
        first = F.min(F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("last"), "doc_id"))
        groups = pending.groupBy("print").agg(first["doc_id"].alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size"))
        grouped = written(pending.join(groups, "print"))
        other = written(differing(docs, grouped.filter("group_size > 1"), primes))
        if other.isEmpty():
            settled.append(grouped)
            break
        # What matches its leader is settled with it; the rest forms groups of its own.
        equal = grouped.drop("group_size").join(other, ["doc_id", "print"], "left_anti")
        sizes = equal.groupBy("print").agg(F.count(F.lit(1)).alias("group_size"))
        settled.append(equal.join(sizes, "print").select(grouped.columns))
        pending = written(pending.join(other, ["doc_id", "print"], "left_semi"))
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))
