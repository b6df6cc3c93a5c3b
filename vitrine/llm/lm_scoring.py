"""Language-model scores by context-tree weighting over the bytes of whole texts.

A text is coded byte by byte, its end included, and each byte as eight binary decisions. At every
decision the Krichevsky-Trofimov estimates of all context lengths, from none to the six bytes
before, are mixed with the weights that their own success on the training texts earns. Contexts
run across words, and the tree holds every context of the corpus: its branches are built apart, and
tables join them. Costs of the most frequent bytes in context are sent to every task; the others are
looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import rows_of, utf8, written

DEPTH = 6
SPLIT = 3  # the tree below each context of so many bytes is built by one task
COMMON_BYTES = 3_000_000  # most bytes in context whose costs are sent to every task
HELD_BYTES = 3_000_000  # most bytes in context whose counts a task holds
COMMON_WORDS = 200_000  # most words whose counts are sent to every task
EDGE = b"\xff"  # stands before and after a text and never occurs in UTF-8
PIECE = 1 << 18  # bytes of a long text that are coded at once
TEXT_BITS = 7  # a byte in context takes 56 bits and leaves these to number the texts looked up together
KEYS = (1 << 8 * (DEPTH + 1)) - 1
SPREAD = 0x9E3779B97F4A7D  # odd, so that multiplying by it gives every byte in context another number below KEYS
GATHER = pow(SPREAD, -1, KEYS + 1)  # undoes it
MARK = 32 << 56  # makes a byte in context a key that no word equals: it starts with a space


def coded(text: bytes) -> Iterator[np.ndarray]:
    """Each byte of the text and its end, with the ``DEPTH`` bytes before it: the byte itself
    lowest, then the nearest one."""
    data = EDGE * 7 + text + EDGE
    for start in range(0, len(text) + 1, PIECE):
        # The eight bytes that end at each place, read as one number.
        yield np.ndarray(min(PIECE, len(text) + 1 - start), ">i8", data, start, (1,)).astype(np.int64) & KEYS


def byte_counts(docs: DataFrame, usable: Column) -> DataFrame:
    """``key, n``: every byte in context of ``docs`` and how often the ``usable`` texts hold it."""
    def run(batches):
        held, size, sums = [], 0, []

        def counted():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return keys >> 1, n * (keys & 1)

        def rows(keys, n):
            for i in range(0, len(keys), 500_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + 500_000]), pa.array(n[i:i + 500_000])], ["key", "n"])

        for text, counts in rows_of(batches, "body", "counts"):
            for keys in coded(text):
                held.append(keys << 1 | int(counts))
                size += len(keys)
                if size > 2_000_000:
                    sums.append(counted())
                    held, size = [], 0
                    if sum(len(keys) for keys, _ in sums) > HELD_BYTES:
                        sums = [summed(sums)]
                        if 4 * len(sums[0][0]) > 3 * HELD_BYTES:
                            yield from rows(*sums.pop())
        if held:
            sums.append(counted())
        if sums:
            yield from rows(*summed(sums))

    # Tasks have summed what they can: rows move before they are grouped, not after a first grouping.
    return (docs.select(utf8().alias("body"), F.coalesce(usable, F.lit(False)).alias("counts"))
            .mapInArrow(run, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n")))


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts, from several sorted lists of both. Empties ``parts``."""
    keys, n = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = keys.argsort(kind="stable")  # merges what is sorted already
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(n[order], first)


def _log_gamma(x, log):
    """Logarithm of gamma(x), by Stirling's series seven steps further up."""
    y, steps = x + 7.0, x
    for k in range(1, 7):
        steps = steps * (x + float(k))
    return (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1.0 / (y * 12.0) - 1.0 / (y * y * y * 360.0) - log(steps)


def estimate(zeros, ones, log=np.log):
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts (arrays, or
    columns with Spark's ``log``)."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0, log)


def branches(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """The tree below contexts of ``SPLIT`` bytes: each key's eight nodes and bits, and from the
    longest contexts up ``nodes, zeros, ones, whole, weight`` and the place of each longer node's parent.

    A node is a context with one of the 255 decisions of a byte in its lowest eight bits.
    """
    level, byte = np.arange(8), (keys & 255)[:, None]
    bit = byte >> 7 - level & 1
    nodes, place = np.unique((keys[:, None] - byte) | 1 << level | byte >> 8 - level, return_inverse=True)
    place = place.reshape(bit.shape)
    ones = np.bincount(place.ravel(), (n[:, None] * bit).ravel(), len(nodes))
    zeros = np.bincount(place.ravel(), (n[:, None] * (1 - bit)).ravel(), len(nodes))
    whole = estimate(zeros, ones)
    levels = [(nodes, zeros, ones, whole, np.ones(len(nodes)), None)]
    for d in range(DEPTH - 1, SPLIT - 1, -1):
        nodes, at = np.unique(nodes & (1 << 8 * (d + 1)) - 1, return_inverse=True)
        zeros, ones, split = (np.bincount(at, x, len(nodes)) for x in (zeros, ones, whole))
        alone = estimate(zeros, ones)
        whole = np.logaddexp(alone, split) - math.log(2)
        levels.append((nodes, zeros, ones, whole, np.exp(alone - math.log(2) - whole), at))
    return place, bit, levels


def by_branch(rows: DataFrame) -> DataFrame:
    """``rows`` with those of one context of ``SPLIT`` bytes side by side in one task."""
    branch = F.expr(f"key & {(1 << 8 * (SPLIT + 1)) - 256}L")
    return rows.repartition(branch).sortWithinPartitions(branch)


def whole_branches(batches: Iterator) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, many rows at once, no branch cut in two."""
    held, size, limit = [], 0, 100_000
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        size += batch.num_rows
        if size >= limit:
            columns = [np.concatenate(c) for c in zip(*held)]
            branch = columns[0] & (1 << 8 * (SPLIT + 1)) - 256
            cut = int(np.searchsorted(branch, branch[-1]))
            if cut:
                yield [c[:cut] for c in columns]
            held, size = [[c[cut:] for c in columns]], size - cut
            limit = max(100_000, 2 * size)
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def byte_costs(counts: DataFrame) -> DataFrame:
    """``key, n, cost``: the log10 probability of every byte in context under the weighted tree."""
    def up(batches):
        for keys, n in whole_branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in branches(keys, n)[2][-1][:5]],
                                             ["node", "zeros", "ones", "whole", "weight"])

    # From the longest contexts up: how well each does alone, and split further.
    levels = [written(by_branch(counts.select("key", "n")).mapInArrow(
        up, "node long, zeros double, ones double, whole double, weight double"))]
    for d in range(SPLIT - 1, -1, -1):
        both = levels[0].groupBy(F.expr(f"node & {(1 << 8 * (d + 1)) - 1}L").alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("whole").alias("split"))
        both = both.withColumn("alone", estimate(F.col("zeros"), F.col("ones"), F.log)).selectExpr(
            "*", f"greatest(alone, split) + log1p(exp(-abs(alone - split))) - {math.log(2)}D AS whole")
        levels.insert(0, written(both.selectExpr("node", "zeros", "ones", "whole", f"exp(alone - whole - {math.log(2)}D) AS weight")))
    # Back down: what all shorter contexts contribute, and the weight left for longer ones.
    one = "(ones + 0.5D) / (zeros + ones + 1D)"
    shorter = levels[0].selectExpr("node AS parent", f"weight * {one} AS mixed", "1 - weight AS left_over")
    for d in range(1, SPLIT + 1):
        here = levels[d].withColumn("parent", F.expr(f"node & {(1 << 8 * d) - 1}L")).join(shorter, "parent")
        shorter = here.selectExpr("node AS parent", f"mixed + left_over * weight * {one} AS mixed", "left_over * (1 - weight) AS left_over")

    def down(batches):
        for keys, n, mixed, left, is_key in whole_branches(batches):
            given = np.flatnonzero(~is_key)
            given = given[np.argsort(keys[given])]
            keys, n, mixed, left = keys[is_key], n[is_key], mixed[given], left[given]
            place, bit, levels = branches(keys, n)
            for (*_, at), (_, zeros, ones, _, weight, _) in zip(levels[:0:-1], levels[-2::-1]):
                mixed, left = mixed[at], left[at]
                mixed, left = mixed + left * weight * (ones + 0.5) / (zeros + ones + 1), left * (1 - weight)
            p = mixed[place]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(np.log10(np.where(bit, p, 1 - p)).sum(axis=1))],
                                             ["key", "n", "cost"])

    rows = counts.selectExpr("key", "n", "0D AS mixed", "0D AS left_over", "true AS is_key").unionByName(
        shorter.selectExpr("parent AS key", "0L AS n", "mixed", "left_over", "false AS is_key"))
    return by_branch(rows).mapInArrow(down, "key long, n long, cost double")


def shelves(names: np.ndarray) -> np.ndarray:
    """Where the sorted ``names`` with each value of their leading bits begin, about one name a value."""
    bits = len(names).bit_length()
    starts = np.zeros((1 << bits) + 1, np.int32)
    np.cumsum(np.bincount(names >> 8 * (DEPTH + 1) - bits, minlength=1 << bits), out=starts[1:])
    return starts


def places(keys: np.ndarray, names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``names`` hold each key, and whether they do. Fast for sorted keys and names
    that are spread evenly."""
    last = len(names) - 1
    at = np.minimum(starts[keys >> 8 * (DEPTH + 1) - len(names).bit_length()], last)
    there = names[at]
    known, behind = there == keys, np.flatnonzero(there < keys)
    for _ in range(8):
        behind = behind[at[behind] < last]
        at[behind] += 1
        there = names[at[behind]]
        known[behind] = there == keys[behind]
        behind = behind[there < keys[behind]]
    at[behind] = np.minimum(np.searchsorted(names, keys[behind]), last)
    known[behind] = names[at[behind]] == keys[behind]
    return at, known


def priced(numbered: list[np.ndarray], names: np.ndarray, costs: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Costs of the bytes of many texts, each distinct byte in context looked up once.

    ``numbered`` holds keys with the number of their text in the lowest ``TEXT_BITS``. Returns the
    sum for each number, and ``key, number, times`` of the keys that are not in the sorted ``names``.
    ``starts`` are the ``shelves`` of ``names``, for callers that look up often.
    """
    both = np.concatenate(numbered)
    both.sort()
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    times = np.diff(first, append=len(both))
    keys, text = both[first] >> TEXT_BITS, both[first] & (1 << TEXT_BITS) - 1
    new = np.append(True, keys[1:] != keys[:-1])
    which, distinct = np.cumsum(new) - 1, keys[new]
    cost, known = np.zeros(len(distinct)), np.zeros(len(distinct), bool)
    if len(names):
        at, known = places(distinct, names, shelves(names) if starts is None else starts)
        cost = np.where(known, costs[at], 0.0)
    other = ~known[which]
    return np.bincount(text, times * cost[which], 1 << TEXT_BITS), keys[other], text[other], times[other]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of UTF-8 texts, with A-Z lower-cased, and the place of each word's text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words, text = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at a text's ends leaves empty ones
    return words.filter(real).view(pa.binary()), text.filter(real).to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; the null word counts the texts."""
    def run(batches):
        held, size, texts = [], 0, 0

        def rows():
            sums = pa.Table.from_batches(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
            return sums.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches(max_chunksize=100_000)

        for batch in batches:
            texts += batch.num_rows
            for start in range(0, batch.num_rows, 256):
                counts = words_of(batch.column("body").slice(start, 256))[0].value_counts()
                held.append(pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"]))
                size += len(counts)
                if size > 500_000:
                    yield from rows()
                    held, size = [], 0
        if held:
            yield from rows()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.binary()), pa.array([texts])], ["word", "n"])

    return docs.select(utf8().alias("body")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, limit: int) -> Column:
    """Which rows of ``counts`` have the largest ``n``: as many as ``limit`` allows, equal ones together."""
    times = counts.filter("n > 0").groupBy("n").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).toArrow()
    fitting = int((np.cumsum(times.column("rows").to_numpy()) <= limit).sum())
    return F.col("n") >= (times.column("n")[fitting - 1].as_py() if fitting else (1 << 62))


def score_texts(docs: DataFrame, usable: Column | None = None) -> DataFrame:
    """Log10 probability of every row of ``docs`` (``doc_id, text``) under a model of the rows
    that ``usable`` admits (all by default).

    Tokens are the words that ASCII white space separates, with A-Z lower-cased, and the
    text's end. Returns ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one word frequencies) and ``score`` (the context tree, over
    all bytes of the text as it stands and its end). Null and empty texts are their end alone;
    repeated rows count each; further columns are ignored; an empty table gives no rows.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    counts = written(word_counts(docs.filter(usable) if usable is not None else docs))
    words = counts.filter("word is not null")
    texts = (counts.filter("word is null").first() or [None, 0])[1]
    n, distinct = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    total, distinct = (n or 0) + texts, distinct + bool(texts)
    floor = math.log10(total + distinct + 1)
    end = math.log10(texts + 1) - floor
    # The most frequent words, as many as may be sent; the rest are looked up by a join.
    usual = frequent(words, COMMON_WORDS)
    common = words.filter(usual).toArrow()
    bases = dict(zip(common.column("word").to_pylist(), (np.log10(common.column("n").to_numpy() + 1.0) - floor).tolist()))
    costs = written(byte_costs(written(byte_counts(docs, usable if usable is not None else F.lit(True)))))
    # The most frequent bytes in context, as many as may be sent.
    often = frequent(costs, COMMON_BYTES)
    known = costs.filter(often).select("key", "cost").toArrow()
    spread = known.column("key").to_numpy() * SPREAD & KEYS
    order = np.argsort(spread)
    shipped = docs.sparkSession.sparkContext.broadcast((bases, spread[order], known.column("cost").to_numpy()[order]))
    rare = words.filter(~usual).select("word", F.col("n").alias("seen"), F.lit(None).cast("double").alias("cost"))
    rare = rare.unionByName(costs.filter(~often).select(
        F.unhex(F.hex(F.col("key") + F.lit(MARK))).alias("word"), F.lit(None).cast("long").alias("seen"), "cost"))

    def run(batches):
        bases, names, costs = shipped.value
        starts = shelves(names)
        row = TaskContext.get().partitionId() << 33

        def record(rows, words, times, text):
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), words, pa.array(times, pa.int64()), text],
                                              ["row", "word", "times", "text"])

        for whole in batches:
            text_type = pa.struct([("doc_id", whole.column("doc_id").type), ("tokens", pa.int64()), ("known", pa.int64()),
                                   ("base", pa.float64()), ("score", pa.float64())])
            for start in range(0, whole.num_rows, 1 << TEXT_BITS):
                batch = whole.slice(start, 1 << TEXT_BITS)
                first, scores, numbered, size = row + 1, np.zeros(1 << TEXT_BITS), [], 0

                def looked_up():
                    found, keys, text, k = priced(numbered, names, costs, starts)
                    scores[:] += found
                    keys = keys * GATHER & KEYS
                    named = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(8), len(keys), [None, pa.py_buffer((keys + MARK).astype(">i8").tobytes())])
                    return record(first + text, named.cast(pa.binary()), k, pa.nulls(len(k), text_type))

                for text, in rows_of([batch], "body"):
                    row += 1
                    for keys in coded(text):
                        numbered.append((keys * SPREAD & KEYS) << TEXT_BITS | row - first)
                        size += len(keys)
                        if size >= PIECE:
                            yield looked_up()
                            numbered, size = [], 0
                if numbered:
                    yield looked_up()
                words, text = words_of(batch.column("body"))
                words = words.dictionary_encode()
                word, words = words.indices.to_numpy(), words.dictionary
                base = np.array([bases.get(w, 1.0) for w in words.to_pylist()])[word] if len(words) else np.empty(0)
                usual = base <= 0  # a logarithm of a probability, unlike the 1 of words to look up
                n = batch.num_rows
                figures = [np.bincount(text, minlength=n) + 1, np.bincount(text[usual], minlength=n) + int(texts > 0),
                           np.bincount(text[usual], base[usual], n) + end, scores[:n]]
                pairs, times = np.unique(text[~usual].astype(np.int64) << 32 | word[~usual], return_counts=True)
                rows_here = range(first, row + 1)
                own = pa.StructArray.from_arrays([batch.column("doc_id"), *map(pa.array, figures)], ["doc_id", "tokens", "known", "base", "score"])
                # A text's own record joins nothing: no other key starts with a tab.
                yield record(rows_here, pa.array([b"\t%d" % r for r in rows_here], pa.binary()), [0] * len(rows_here), own)
                yield record(first + (pairs >> 32), words.take(pa.array(pairs & 0xFFFFFFFF)), times, pa.nulls(len(pairs), own.type))

    parts = docs.select("doc_id", utf8().alias("body")).mapInArrow(
        run, f"row long, word binary, times long, text struct<doc_id: {doc_type}, tokens: long, known: long, base: double, score: double>")
    is_word = F.col("text").isNull() & F.col("cost").isNull()
    seen = F.coalesce("seen", F.lit(0))
    return parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("text.doc_id").alias("doc_id"), F.sum("text.tokens").alias("n_tokens"),
        F.sum(F.coalesce("text.known", F.when(is_word & (seen > 0), F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("text.base", F.when(is_word, F.col("times") * (F.log10(seen + 1) - F.lit(floor))).otherwise(0.0))).alias("base_score"),
        F.sum(F.coalesce("text.score", F.col("times") * F.col("cost"), F.lit(0.0))).alias("score")).drop("row")
