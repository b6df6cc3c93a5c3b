"""Licence statements found by ordered signature rules.

The rules stand in ``license_rules.txt``. A rule runs only on texts that hold its gate word.
Matches are then taken by level and length; one that lies inside a stronger match is dropped,
so that a full licence name hides the shorter names within it.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.shared import rows_of, utf8

_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Plain names whose every occurrence is reported, whatever else matches there.
NAMES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}


@dataclass
class Match:
    start: int
    end: int
    label: str
    level: int


@lru_cache
def _rules() -> dict[bytes, list[tuple[int, str, re.Pattern]]]:
    rules = defaultdict(list)
    for line in pkgutil.get_data(__package__, "license_rules.txt").decode().splitlines():
        if not line.startswith("#"):
            level, label, gate, pattern = line.split("\t")
            rules[gate.encode()].append((int(level), label, re.compile(pattern.encode())))
    return dict(rules)


def scan(text: bytes) -> tuple[int, list[Match], list[Match]]:
    """The text's word count, its plain licence names and the signature matches that stand,
    with word positions."""
    words = text.lower().translate(_WORDS).split()
    rules, held = _rules(), set(words)
    gates = rules.keys() & held
    if not gates and b"license" not in held:
        return len(words), [], []
    line = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)  # the n-th stands before word n

    def match(begin: int, end: int, label: str, level: int) -> Match:
        first, last = np.searchsorted(spaces, (begin + 1, end - 1), "left")
        return Match(int(first) - 1, int(last), label, level)

    names = []
    for name, label in NAMES.items():
        at = line.find(b" " + name + b" ")
        while at >= 0:
            names.append(match(at, at + len(name) + 2, label, 100))
            at = line.find(b" " + name + b" ", at + 1)
    found = [match(m.start(), m.end(), label, level) for gate in gates for level, label, pattern in rules[gate]
             for m in pattern.finditer(line)]
    found.sort(key=lambda m: (-m.level, m.start - m.end, m.start, m.label))
    return len(words), names, outermost(found)


def outermost(found: list[Match]) -> list[Match]:
    """The matches that lie inside no earlier one. Of the earlier ones only those matter that no
    other covers: their starts and ends both rise, so the nearest one before a match decides."""
    standing, starts, ends = [], [], []
    for m in found:
        at = bisect_right(starts, m.start)
        if at and ends[at - 1] >= m.end:
            continue
        standing.append(m)
        at = bisect_left(starts, m.start)
        covered = at
        while covered < len(ends) and ends[covered] <= m.end:
            covered += 1
        starts[at:covered], ends[at:covered] = [m.start], [m.end]
    return standing


def licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every row of ``docs`` (``doc_id, text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased,
    counted from 0. Returns ``doc_id, n_words, n_base`` (places of the plain names), their
    ``first_word`` and ``last_word`` (null without any), ``base_labels``, ``labels`` (with those
    of the signatures; both distinct, sorted and comma-joined), ``score`` (the strongest match,
    0 to 1) and the signature ``matches``. Null and empty texts have no words; repeated rows are
    scanned each; further columns are ignored; an empty table gives no rows.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    match = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("level", pa.int64())])
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "matches": pa.list_(match)}

    def run(batches):
        for batch in batches:
            rows = []
            for text, in rows_of([batch], "body"):
                n, names, found = scan(text)
                starts, labels = [m.start for m in names], {m.label for m in names}
                rows.append((n, len(names), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                             ",".join(sorted(labels | {m.label for m in found})),
                             max((m.level for m in names + found), default=0) / 100, [vars(m) for m in found]))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds.values()))],
                                             ["doc_id", *kinds])

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(
        run, f"doc_id {doc_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double, matches array<struct<start: long, end: long, label: string, level: long>>")
