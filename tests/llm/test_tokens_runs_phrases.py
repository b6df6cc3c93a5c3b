"""Byte-pair encoding, periodic runs and collocations on small made-up tables, against the
tokenizers library and brute force."""

import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import bpe, collocations, packing, repetition

DOCS = "doc_id long, text string, lang string, ids string, runs string, body string"  # some clash with names used inside


def docs_of(spark, rows):
    return spark.createDataFrame([(i, *(t if isinstance(t, tuple) else (t, "en")), "x", "y", "z") for i, t in rows], DOCS).repartition(3)


def test_tokens_equal_the_library_and_decode(spark):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(packing.default_tokenizer()), random.Random(1)
    texts = [None, "", " \n\t ", "it's  I'LL 12,5 é 日本 \x1c\x85 ", "a <|endoftext|><|endoftext|> b", "ab" * 30_000, " " * 5_000 + "x",
             "same text", "same text", *("".join(rng.choice(" \n\ta'sré1.\x1c½x") for _ in range(40)) for _ in range(300))]
    coded = bpe.encode(docs_of(spark, list(enumerate(texts))))
    found = {r.doc_id: r for r in bpe.decode(coded.withColumn("text", F.lit("old"))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].text == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")


def encoder():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        return bpe.encoder_of(f.read())


def test_zero_bytes_and_words_of_any_length_encode():
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(packing.default_tokenizer()), random.Random(3)
    texts = ["\0", "\0\0", "!", "!\0", "!\0\0!", *("é" * n for n in range(30, 35)), "日本語" * 40,
             *("".join(rng.choice("acgt") for _ in range(n)) for n in range(1, 200))]
    for text, ids in zip(texts, encoder().encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_cost_few_calls_each():
    rng, calls = random.Random(4), Counter()
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]
    first, second = (" ".join({"".join(rng.choices(parts, k=6)) for _ in range(20_000)}) for _ in range(2))
    encoder().encode([first])  # meets the pairs of tokens that such words have
    sys.setprofile(lambda frame, event, what: calls.update([event]))
    try:
        encoder().encode([second])
    finally:
        sys.setprofile(None)
    assert calls["call"] + calls["c_call"] < 10 * len(second.split())


def test_broken_characters_and_missing_ids_decode(spark):
    half = spark.createDataFrame([(1, [158]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert [r.text for r in bpe.decode(half).orderBy("doc_id").collect()] == ["�", "", ""]


def test_empty_tables(spark):
    none = docs_of(spark, [])
    assert bpe.decode(bpe.encode(none)).isEmpty()
    assert repetition.repetitions(none).isEmpty()
    assert collocations.collocations(none).isEmpty()


def runs_by_hand(w):
    found = {}
    for p in range(1, len(w) // 4 + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            if i > start and i + p - start >= max(6, 4 * p):
                found.setdefault((start, i + p - start), p)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng, texts = random.Random(2), [None, "", " \n", "a " * 5, "a " * 6, "a b " * 3_000 + "a", "x y z " * 4, "x y z " * 4]
    for _ in range(300):
        kinds = rng.choice([1, 2, 3, 10])
        some = [rng.randrange(kinds) for _ in range(rng.randint(0, 40))]
        part = [rng.randrange(4) for _ in range(rng.randint(1, 7))]
        texts.append(" ".join(map(str, some + part * rng.randint(1, 8) + part[:2] + some[:5])))
    found = {r.doc_id: r for r in repetition.repetitions(docs_of(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_hand(words)
        assert [tuple(r) for r in found[i].runs] == runs
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)


def phrases_by_hand(rows, threshold, best):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {k: a for k, a in counts.items() if a >= threshold and len(k[1]) > 1}
    longer = defaultdict(int)
    for (lang, w), a in often.items():
        for n in range(2, len(w)):
            for i in range(len(w) - n + 1):
                longer[lang, w[i:i + n]] = max(longer[lang, w[i:i + n]], a)
    ranked = defaultdict(list)
    for (lang, w), a in often.items():
        if 100 * longer[lang, w] < 80 * a:
            score, k = min((2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w)))
            ranked[lang].append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return sorted((lang, i, p.decode(), -a, x, y, total[lang], -s)
                  for lang, found in ranked.items() for i, (s, a, p, x, y) in enumerate(sorted(found)[:best], 1))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(None, "en"), ("", "de"), (" ,.! \n", None), ("New York " * 2_000, "en")]
    for i in range(900):
        words = [rng.choice("ab cd ef gh in The é x\x00y New York City of".split(" ")) for _ in range(30)]
        rows.append((rng.choice([" ", "\t", "  "]).join(words).replace("cd", "cd" + rng.choice(".,\r ")), rng.choice(["en", "de", None])))
    docs = docs_of(spark, list(enumerate(rows)))
    for capacity in (4_000_000, 64):  # a small summary has to drop and to grow, and still loses nothing
        found = collocations.collocations(docs, best=50, capacity=capacity).collect()
        assert sorted(map(tuple, found)) == phrases_by_hand(rows, 30, 50)


def test_summary_keeps_what_is_frequent():
    rng = np.random.default_rng(4)
    keys = np.concatenate([rng.integers(1000, 1 << 31, 60_000), np.repeat(np.arange(50), 30)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = collocations.Summary(30, 8_000)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    assert len(summary.keys) <= 8_000 and 0 < summary.lost < 30
    assert set(range(50)) <= set(summary.frequent().tolist())
