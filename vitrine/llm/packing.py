"""Packing of token streams: concatenate and cut.

All documents form one stream in the order of their partitions. A first pass writes each
document's ids with the tokens before it in its partition; the partitions' totals (one number
each) then give every document its place in the whole stream. The stream is cut into windows
of fixed length, and a document that crosses a boundary leaves one record on either side.
Only the last window can be short.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import rows_of, utf8, written

# The faster encoder cannot split longer runs of white space than about a million characters.
_LONG_GAP = 100_000
_GAP = re.compile(rf"\s{{{_LONG_GAP}}}")

# How byte-level tokenizers split a text before merging.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Token ids of texts as little-endian bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = id_type(definition)
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        plain = (not rules.get("normalizer") and split.get("type") == "ByteLevel"
                 and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.merger = merger(rules["model"]) if plain else None

    def encode(self, text: str) -> bytes:
        if self.merger is None or (len(text) > _LONG_GAP and _GAP.search(text)):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merger.encode_ordinary(text)
        return np.array(ids, self.kind).tobytes()


def merger(model: dict):
    """The same encoding by a faster library, where ids rise with the order of the merges; else None."""
    import tiktoken

    vocabulary, merges = model["vocab"], model["merges"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if made != sorted(made) or model.get("type") != "BPE":
        return None
    # Byte-level files write each byte as a printable character: itself where it is one, else from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    if len(set(made)) + 256 != len({*made, *(ranks.get(bytes([b]), -1) for b in range(256))}):
        return None
    kept = {*made, *(ranks[bytes([b])] for b in range(256))}
    ranks = {token: i for token, i in ranks.items() if i in kept}
    return tiktoken.Encoding("parts", pat_str=_WORD_PATTERN, special_tokens={}, mergeable_ranks=ranks)


def id_type(definition: str) -> str:
    """Two bytes an id where the vocabulary allows it."""
    rules = json.loads(definition)
    top = max([*rules["model"]["vocab"].values(), *(t["id"] for t in rules.get("added_tokens", []))])
    return "<u2" if top < 1 << 16 else "<u4"


def tokenised(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id``, its ids with ``end_id`` at the end, its partition and the tokens before it there."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        encoder, part, before = Encoder(shipped.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.kind).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                ids = [encoder.encode(t.decode("utf-8", "replace")) + end for t, in rows_of([batch], "body")]
                sizes = np.array([len(x) for x in ids], np.int64) // np.dtype(encoder.kind).itemsize
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())], ["doc_id", "part", "before", "doc_tokens", "ids"])

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(
        run, f"doc_id {doc_type}, part int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of ``docs`` (``doc_id, text``; other columns are ignored) in packed sequences.

    ``tokenizer`` is the path of a tokenizer definition, by default the 50k byte-level one in
    ``TOKENIZER_DIR``. Null and empty texts are the end id alone; repeated rows are packed
    each; an empty table gives no rows. Returns per piece ``doc_id, start`` (the document's
    ids before it), ``length, doc_tokens, sequence_id, offset`` (its place there) and ``ids``
    (little-endian unsigned 32-bit).
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    doc_type, kind = docs.schema["doc_id"].dataType.simpleString(), id_type(definition)
    stream = written(tokenised(docs, definition, end_id))
    # One number for each partition of the input, so its size is bounded by the task count.
    totals = dict(stream.groupBy("part").agg(F.sum("doc_tokens")).collect())
    offsets, total = {}, 0
    for part in sorted(totals):
        offsets[part], total = total, total + totals[part]
    shipped = docs.sparkSession.sparkContext.broadcast(offsets)

    def cut(batches):
        for batch in batches:
            rows = {k: [] for k in ("at", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            for i, (part, before, n, ids) in enumerate(rows_of([batch], "part", "before", "doc_tokens", "ids")):
                first = shipped.value[part] + before
                ids = np.frombuffer(ids, kind).astype("<u4").tobytes()
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, window)
                    length = min(window - offset, n - start)
                    for k, v in zip(rows, (i, start, length, n, sequence, offset, ids[4 * start:4 * (start + length)])):
                        rows[k].append(v)
                    start += length
            owner = batch.column("doc_id").take(pa.array(rows.pop("at"), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [owner, *(pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in rows.items())], ["doc_id", *rows])

    return stream.mapInArrow(cut, f"doc_id {doc_type}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``ids`` of each packed sequence, its boundary records joined."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids"))
