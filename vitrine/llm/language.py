"""Hierarchical language identification with linear support vector machines.

A first set of machines picks the language family; within it, one machine for each pair of
languages votes. The features are hashed letter triples, so no dictionary grows with the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import rows_of, utf8

DIMENSIONS = 1 << 13
TRAINING_ROWS = 300  # documents of each language that the machines are fitted on

# Language codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "indic": "hi bn mr gu pa ne ur",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_NOT_TEXT = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def features(text: bytes) -> np.ndarray:
    """Unit vector of the square roots of hashed byte-triple counts; all zero without letters."""
    letters = b" ".join(text.lower().translate(_NOT_TEXT).split())
    codes = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    if not letters:
        return np.zeros(DIMENSIONS, np.float32)
    triples = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    hashed = (triples * np.uint32(2654435761)) >> np.uint32(32 - 13)
    x = np.sqrt(np.bincount(hashed, minlength=DIMENSIONS)).astype(np.float32)
    return x / np.linalg.norm(x)


def fit_machine(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated gradient."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (weight * sign * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: list[str]):
        codes = np.array(languages)
        families = np.array([_FAMILY_OF.get(c, c) for c in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(codes[families == f])) for f in self.families}
        self.machines, self.pairs = [], []
        if len(self.families) > 1:
            self.machines = [fit_machine(x, np.where(families == f, 1, -1).astype(np.float32)) for f in self.families]
        for f in self.families:
            for a, b in combinations(self.members[f], 2):
                rows = (codes == a) | (codes == b)
                self.machines.append(fit_machine(x[rows], np.where(codes[rows] == a, 1, -1).astype(np.float32)))
                self.pairs.append((a, b))
        self.weights = np.array(self.machines).T if self.machines else np.zeros((DIMENSIONS + 1, 0))

    def predict(self, text: bytes) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for a text without letters."""
        if not self.families or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return "und", 0.0
        margins = features(text) @ self.weights[:-1] + self.weights[-1]
        sure = 1 / (1 + np.exp(-4 * margins))
        first = len(margins) - len(self.pairs)
        best = int(margins[:first].argmax()) if first else 0
        family, score = self.families[best], float(sure[best]) if first else 1.0
        votes = dict.fromkeys(self.members[family], 0.0)
        for (a, b), p in zip(self.pairs, sure[first:]):
            if a in votes:
                votes[a] += float(p)
                votes[b] += 1 - float(p)
        winner = max(votes, key=lambda c: (votes[c], c))
        return winner, score * (votes[winner] / (len(votes) - 1) if len(votes) > 1 else 1.0)


def learn(docs: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` documents of each ``lang`` that ``usable`` admits (a fixed
    pseudo-random choice); rows without a text, id or language are left out."""
    known = docs.filter("lang is not null and text is not null and doc_id is not null")
    known = known.filter(usable) if usable is not None else known
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= rows)

    def run(batches):
        for lang, text in rows_of(batches, "lang", "body"):
            yield pa.RecordBatch.from_pydict({"lang": [lang], "x": [features(text).astype(np.float16).tobytes()]})

    # Bounded by rows for each language, so it may be sent to every task.
    sample = (docs.select("doc_id", utf8().alias("body")).join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
              .select("lang", "body").mapInArrow(run, "lang string, x binary").orderBy("lang", "x").collect())
    x = np.array([np.frombuffer(r["x"], np.float16) for r in sample], np.float32).reshape(len(sample), DIMENSIONS)
    return LanguageModel(x, [r["lang"] for r in sample])


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs`` (``doc_id, text``).

    Texts that are null or without a letter are ``und`` with score 0, as is everything under a
    model without training rows. Repeated rows are judged each; further columns are ignored;
    an empty table gives no rows.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shipped.value.predict(text) for text, in rows_of([batch], "body")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(run, f"doc_id {doc_type}, lang_pred string, score double")
