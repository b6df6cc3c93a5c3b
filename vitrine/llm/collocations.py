"""Frequent phrases and how closely their words belong together.

First every run of words is counted roughly: each task hands over what it has counted by hash
range, and a range is summed in a Misra-Gries summary. Its capacity exceeds the count that can
fall out of it divided by the threshold, so no phrase that reaches the threshold is lost. The
survivors mark a filter of fixed size, and a second pass over the texts counts what passes it
exactly, by the words themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import WordHashes, mixed, rows_of, utf8, written

# Where a phrase ends: replaced by a byte that UTF-8 never uses.
_END = b"\xff"
_TABLE = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0a\x0b\x0c\x0d\x09",
                         bytes(range(97, 123)) + _END * 10 + b" ")
COUNTED = 2_000_000  # runs of words that a task counts before it hands them over
CAPACITY = 4_000_000  # counters of a summary
FILTER_BITS = 28


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with the end mark between pieces."""
    return text.translate(_TABLE).replace(_END, b" \xff ").split()


def blocks(batches, length: int):
    """``lang`` (numbered), ``words`` of many texts in turn, each text closed by an end mark."""
    langs, words, sizes = [], [], []
    for lang, text in rows_of(batches, "lang", "body"):
        found = words_of(text)
        found.append(_END)
        langs.append(lang)
        words += found
        sizes.append(len(found))
        if len(words) >= length:
            yield langs, words, np.array(sizes)
            langs, words, sizes = [], [], []
    if words:
        yield langs, words, np.array(sizes)


def run_hashes(langs: list[bytes], words: list[bytes], sizes: np.ndarray, longest: int, hashes: WordHashes):
    """For runs of 1 to ``longest`` words: where they start, and their hashes with the language."""
    h, word = hashes.of(words), np.fromiter(map(_END.__ne__, words), bool, len(words))
    inside = word
    value = np.repeat(mixed(hashes.of(langs)), sizes)
    for n in range(1, longest + 1):
        value = mixed(value[:len(h) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + h[n - 1:])
        inside = inside[:len(value)] & word[n - 1:]
        yield n, np.flatnonzero(inside), value


class Summary:
    """A Misra-Gries summary of one hash range: counts that are too low by at most ``lost``."""

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take counts in; they are merged once there are as many as counters."""
        self.waiting.append((keys, counts))
        self.held += len(keys)
        if self.held > max(len(self.keys), self.capacity // 4):
            self.merge()

    def merge(self) -> None:
        """Merge what waits. Beyond the capacity all counters pay what the first surplus one holds; where
        that would cost a frequent key, the capacity grows instead."""
        both = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        order = np.argsort(both, kind="stable")  # sorted runs merge in linear time
        both, counts = both[order], np.concatenate([self.counts, *(c for _, c in self.waiting)])[order]
        self.waiting, self.held = [], 0
        starts = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.empty(0, np.int64)
        self.keys, self.counts = both[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        while len(self.keys) > self.capacity:
            pay = int(np.partition(self.counts, -self.capacity // 2)[-self.capacity // 2])
            if self.lost + pay >= self.threshold:
                self.capacity *= 2
                continue
            self.lost += pay
            left = self.counts > pay
            self.keys, self.counts = self.keys[left], self.counts[left] - pay

    def frequent(self) -> np.ndarray:
        """Every key whose true count can reach the threshold."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def frequent_filter(texts: DataFrame, longest: int, threshold: int, capacity: int = CAPACITY) -> np.ndarray:
    """Bits of the hashes of all runs of words that occur ``threshold`` times (and few others)."""
    spark = texts.sparkSession
    # A range's share of all runs stays below half a summary times the threshold.
    characters = texts.agg(F.sum(F.length("body"))).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism * 2, longest * characters // 2 // (capacity * threshold // 4))
    power = min(16, max(1, math.ceil(math.log2(ranges))))
    low = np.uint64(32 - power)

    def count(batches):
        hashes = WordHashes()
        for langs, words, sizes in blocks(batches, COUNTED // longest):
            found = [value[at] for _, at, value in run_hashes(langs, words, sizes, longest, hashes)]
            keys, counts = np.unique(np.concatenate(found) >> low, return_counts=True)
            cuts = np.searchsorted(keys >> np.uint64(32), np.arange((1 << power) + 1, dtype=np.uint64))
            keys, counts = keys.astype("<u4"), np.minimum(counts, 2 ** 32 - 1).astype("<u4")
            parts = [i for i in range(1 << power) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), *(pa.array([x[cuts[i]:cuts[i + 1]].tobytes() for i in parts], pa.binary())
                                                for x in (keys, counts))], ["part", "keys", "counts"])

    def merge(batches):
        part, summary = None, None

        def bits():
            # The bit of a hash is given by its first bits, which begin with the range.
            marks = np.zeros(1 << FILTER_BITS - power, bool)
            marks[summary.frequent() >> np.uint32(32 - FILTER_BITS + power)] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()])],
                                              ["part", "bits"])

        for number, keys, counts in rows_of(batches, "part", "keys", "counts"):
            if number != part:
                if summary:
                    yield bits()
                part, summary = number, Summary(threshold, capacity)
            summary.add(np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64))
        if summary:
            yield bits()

    marks = (texts.mapInArrow(count, "part int, keys binary, counts binary").repartition(1 << power, "part")
             .sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary"))
    whole = np.zeros((1 << power, 1 << FILTER_BITS - power - 3), np.uint8)
    for part, bits in marks.collect():  # 32 MB in all, whatever the input
        whole[part] = np.frombuffer(bits, np.uint8)
    return whole.reshape(-1)


def phrase_counts(texts: DataFrame, longest: int, threshold: int, capacity: int = CAPACITY) -> DataFrame:
    """``lang, phrase, words, n`` of every run of up to ``longest`` words that occurs ``threshold``
    times in a language, counted exactly, and all words of a language under an empty phrase."""
    shipped = texts.sparkSession.sparkContext.broadcast(frequent_filter(texts, longest, threshold, capacity))

    def count(batches):
        hashes, bits = WordHashes(), shipped.value
        for langs, words, sizes in blocks(batches, COUNTED // longest):
            number = {x: i for i, x in enumerate(dict.fromkeys(langs))}
            names = list(number)
            owner = np.repeat(np.fromiter(map(number.__getitem__, langs), np.int64, len(langs)), sizes)
            word_number = {w: i for i, w in enumerate(set(words))}
            ids = np.fromiter(map(word_number.__getitem__, words), np.int64, len(words))
            total = np.bincount(owner[ids != word_number[_END]], minlength=len(names))
            rows = [[names, [b""] * len(names), [0] * len(names), total.tolist()]]
            name = owner  # a number for each run, exact: that of its first words with the last one
            for n, at, value in run_hashes(langs, words, sizes, longest, hashes):
                name = np.unique(name[:len(ids) - n + 1] * len(word_number) + ids[n - 1:], return_inverse=True)[1]
                place = value[at] >> np.uint64(64 - FILTER_BITS)
                at = at[(bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)]
                _, first, often = np.unique(name[at], return_index=True, return_counts=True)
                first = at[first].tolist()
                rows.append([[names[i] for i in owner[first]] if first else [], [b" ".join(words[i:i + n]) for i in first],
                             [n] * len(first), often.tolist()])
            lang, phrase, size, often = ([x for r in rows for x in r[i]] for i in range(4))
            yield pa.RecordBatch.from_arrays([pa.array([x.decode("utf-8", "replace") for x in lang]),
                                              pa.array([x.decode("utf-8", "replace") for x in phrase]),
                                              pa.array(size, pa.int32()), pa.array(often, pa.int64())],
                                             ["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(
        (F.col("words") == 0) | (F.col("n") >= threshold))


def _exact(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def collocations(docs: DataFrame, longest: int = 4, threshold: int = 30, covered: int = 80, best: int = 2000,
                 capacity: int = CAPACITY) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language of ``docs`` (``lang, text``;
    other columns are ignored): ``lang, rank, phrase, a, l, r, n, score``.

    Words are what spaces and tabs separate within the pieces that ``.,;:!?`` and line ends cut,
    with A-Z lower-cased. A phrase occurs ``a`` times, at least ``threshold``. Cut in two, its
    parts occur ``l`` and ``r`` times and it scores ``2000000 a / (l + r)``, rounded down; the
    lowest-scoring cut counts, the first one on a tie. Phrases that stand in a longer phrase
    ``covered`` percent of the time are left out. ``n`` is the number of words of the language.
    Ties are ranked by ``a``, then by the phrase. A null ``lang`` is ``und``; null, empty and
    wordless texts add nothing; repeated rows count each; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary").alias("lang"), utf8().alias("body"))
    counts = written(phrase_counts(texts, longest, threshold, capacity))
    phrases = counts.filter("words > 1").withColumn("w", F.split("phrase", " "))
    known = counts.filter("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))

    def part(start: str | int, length: str) -> str:
        return f"array_join(slice(w, {start}, {length}), ' ')"

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr(
        f"transform(sequence(1, words - 1), k -> struct(k, {part(1, 'k')} as first, {part('k + 1', 'words - k')} as rest))")).alias("cut"))
    cuts = (cuts.select("lang", "phrase", "a", "cut.*")
            .join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(30,0)) as decimal(38,0)) div (cast(l as decimal(38,0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Phrases inside a longer one, with how often the most frequent such one occurs.
    inner = phrases.filter("words > 2").select("lang", F.col("n").alias("longer"), F.explode(F.expr(
        f"""array_distinct(flatten(transform(sequence(2, words - 1), size ->
            transform(sequence(1, words - size + 1), start -> {part('start', 'size')}))))""")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * _exact("longer") < covered * _exact("a")))
    order = F.struct((-F.col("cut.score")).alias("s"), (-F.col("a")).alias("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(order)).cast("long")).filter(
        F.col("rank") <= best)
    total = counts.filter("words = 0").select("lang", F.col("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
