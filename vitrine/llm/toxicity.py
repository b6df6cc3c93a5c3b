"""Toxic passages by maximum-scoring segments.

Each word's score is its log-odds between toxic and other documents under a Dirichlet prior
from the whole sample. One linear scan finds all maximal segments of a text; what a segment
of that score is worth depends on the text's length through the extreme-value law of local
scores: a clean text of n words has no segment above S with probability exp(-K n exp(-L S)).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.decontamination import words_of
from vitrine.llm.shared import keep_rows, rows_of, utf8, written

SAMPLE_ROWS = 10_000  # labelled documents that the scores are learned from
BEGINNINGS = range(8, 3, -1)  # bytes of a word's beginning that count as features


@dataclass
class Segment:
    start: int
    end: int
    score: float


def maximal_segments(places: list[int], scores: list[float], gap: float) -> list[Segment]:
    """All maximal-scoring segments (Ruzzo and Tompa) of a text whose word at ``places[i]``
    scores ``scores[i]`` and every other word ``gap`` (not positive). Linear time: each
    candidate remembers the nearest earlier one that starts lower."""
    starts, ends, low, high, link = [], [], [], [], []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total += gap * (place - last - 1)
        last = place
        before, total = total, total + score
        if score <= 0:
            continue
        start, left = place, before
        while True:
            j = len(starts) - 1
            while j >= 0 and low[j] >= left:
                j = link[j]
            if j < 0 or high[j] >= total:
                break
            start, left = starts[j], low[j]
            for column in (starts, ends, low, high, link):
                del column[j:]
        for column, value in zip((starts, ends, low, high, link), (start, place + 1, left, total, j)):
            column.append(value)
    return [Segment(s, e, h - l) for s, e, l, h in zip(starts, ends, low, high)]


class _WordScores(dict):
    """Scores of words: their own, or else that of their longest known beginning."""

    def __init__(self, known: dict[bytes, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> float | None:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = next((self.known[f] for f in features(word) if f in self.known), None)
        return value


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, longest first; a ``*`` marks a beginning."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if n <= len(word))]


class ToxicityModel:
    """Word scores, the score of all other words, and the extreme-value parameters."""

    def __init__(self, words: dict[bytes, float], gap: float = -1.0, rate: float = 1.0, scale: float = 0.1):
        self.words, self.gap, self.rate, self.scale = words, gap, rate, scale
        self._scores = _WordScores(words)

    def segments(self, text: bytes) -> tuple[int, list[Segment]]:
        """The text's word count and its maximal-scoring segments (word positions)."""
        words = words_of(text)
        hits = [(i, s) for i, s in enumerate(map(self._scores.__getitem__, words)) if s is not None] if self.words else []
        return len(words), maximal_segments([h[0] for h in hits], [h[1] for h in hits], self.gap)

    def surprise(self, n: int, score: float) -> float:
        """Probability that a clean text of ``n`` words has no segment above ``score``."""
        return math.exp(-self.scale * n * math.exp(-self.rate * score))

    def judge(self, text: bytes) -> tuple[float, list[Segment]]:
        """The text's score (that of its best segment; 0 without one, so also for an empty
        text) and its significant passages."""
        n, found = self.segments(text)
        scores = [self.surprise(n, s.score) for s in found]
        return max(scores, default=0.0), [s for s, p in zip(found, scores) if p >= 0.5]


def _rate(shares: list[tuple[float, float]], gap: float) -> float:
    """The positive solution L of sum(share * exp(L * score)) = 1 over a clean text's words."""
    rest = 1 - sum(p for p, _ in shares)

    def excess(x: float) -> float:
        return sum(p * math.exp(x * s) for p, s in shares) + rest * math.exp(x * gap) - 1

    low, high = 0.0, 1e-3
    while excess(high) < 0 and high < 32:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 0.05)


def _scale(judged: list[tuple[int, int, float]], rate: float) -> float:
    """The scale with which a score of 0.5 errs least on ``(toxic, words, best segment)`` rows."""
    points = sorted((math.log(max(n, 1)) - rate * best, toxic) for toxic, n, best in judged if best > 0)
    wrong = least = sum(toxic for _, toxic in points)
    cut = (points[0][0] - 1) if points else 0.0
    for i, (x, toxic) in enumerate(points):
        wrong += -1 if toxic else 1
        if wrong < least:
            least, cut = wrong, (x + points[i + 1][0]) / 2 if i + 1 < len(points) else x + 1
    return math.log(2) * math.exp(-cut)


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = SAMPLE_ROWS,
          prior: float = 20_000.0, significant: float = 4.0,
          strong: float = 2.0) -> ToxicityModel:
    """Word scores from at most ``sample_rows`` labelled documents (a fixed pseudo-random
    choice among the ``labels`` with ``doc_id, toxic`` that ``usable`` admits).

    Words and their beginnings are counted once a document. One keeps its score when its
    log-odds lie ``significant`` standard deviations and at least ``strong`` above 0, since weak signs would
    add up in long clean texts. Every such word is kept; the sample bounds their number.
    Without labelled documents of both kinds the model finds nothing toxic.
    """
    chosen = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = (chosen.filter(usable) if usable is not None else chosen).select("doc_id", F.col("toxic").cast("int"))
    # Bounded by sample_rows, so it may be sent to every task.
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = written(docs.select("doc_id", utf8().alias("body")).join(chosen, "doc_id").select("toxic", "body"))

    def count(batches):
        counts, totals = {}, [0, 0]

        def rows():
            listed = [(None, *totals), *((w, *c) for w, c in counts.items())]
            for i in range(0, len(listed), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*listed[i:i + 10_000]), (pa.binary(), pa.int64(), pa.int64()))], ["word", "clean", "toxic"])

        for toxic, text in rows_of(batches, "toxic", "body"):
            words = set(words_of(text))
            for word in words:
                for f in features(word):
                    counts.setdefault(f, [0, 0])[toxic] += 1
            totals[toxic] += len(words)
            if len(counts) > 300_000:
                yield from rows()
                counts, totals = {}, [0, 0]
        yield from rows()

    counts = written(sample.mapInArrow(count, "word binary, clean long, toxic long")
                     .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    totals = counts.filter("word is null").first()
    if totals is None or not totals.clean or not totals.toxic:
        return ToxicityModel({})
    base = F.lit(prior) * (F.col("clean") + F.col("toxic")) / (totals.clean + totals.toxic)

    def odds(column: str, n: int) -> Column:
        return F.log((F.col(column) + base) / F.greatest(n + F.lit(prior) - F.col(column) - base, F.lit(0.5)))

    delta = odds("toxic", totals.toxic) - odds("clean", totals.clean)
    sure = delta / F.sqrt(1 / (F.col("toxic") + base) + 1 / (F.col("clean") + base))
    kept = (counts.filter("word is not null").withColumns({"delta": delta, "sure": sure})
            .filter((F.col("sure") >= significant) & (F.col("delta") >= strong))
            .orderBy(F.desc("sure"), "word").collect())
    if not kept:
        return ToxicityModel({})
    whole = [r for r in kept if not bytes(r["word"]).endswith(b"*")]
    gap = min(-0.01, math.log((1 - min(0.9, sum(r["toxic"] for r in whole) / totals.toxic))))
    shares = [((r["clean"] + 0.5) / totals.clean / len(BEGINNINGS), r["delta"]) for r in kept]
    model = ToxicityModel({bytes(r["word"]): r["delta"] for r in kept}, gap, _rate(shares, gap))

    def best(batches):
        for toxic, text in rows_of(batches, "toxic", "body"):
            n, found = model.segments(text)
            yield pa.RecordBatch.from_pydict({"toxic": pa.array([toxic], pa.int32()), "n": pa.array([n], pa.int64()),
                                              "best": [max((s.score for s in found), default=0.0)]})

    judged = sample.mapInArrow(best, "toxic int, n long, best double").collect()
    model.scale = _scale([tuple(r) for r in judged], model.rate)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and the toxic
    ``passages`` (word positions and scores) of every row of ``docs`` (``doc_id, text``).

    Null and empty texts score 0; repeated rows are scored each; further columns are ignored;
    an empty table gives no rows.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            scores, found = [], []
            for text, in rows_of([batch], "body"):
                score, passages = model.judge(text)
                scores.append(score)
                found.append([vars(s) for s in passages])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(found, pa.list_(passage))], ["doc_id", "score", "predicted", "passages"])

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(
        run, f"doc_id {doc_type}, score double, predicted int, passages array<struct<start: long, end: long, score: double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with all columns, less the rows that :func:`toxicity` predicts as toxic."""
    return keep_rows(docs, lambda text: model.judge(text)[0] >= 0.5)
