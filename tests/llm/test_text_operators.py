"""The text operators on small made-up tables, against brute force or an exact round trip."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import (decontamination, exact_dedup, html_extraction, language, licenses, lm_scoring, near_dedup,
                         packing, toxicity, url_filter)

DOCS = "doc_id long, text string, score string, body string"  # the last two clash with names used inside
WORDS = [f"w{i}" for i in range(400)]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS).repartition(3)


def odd_rows():
    long = " ".join(WORDS * 30)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "a b c"), (5, "A  b\nc"), (6, long), (7, long + " end"), (8, "abc"), (8, "abc")]


def test_fingerprints_combine_and_separate():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (4096, 1), (10_000, 4096), (7, 9000)):
        a, b = rng.bytes(n), rng.bytes(m)
        joined = exact_dedup.combine(exact_dedup.fingerprint(a), exact_dedup.fingerprint(b), m)
        assert joined == exact_dedup.fingerprint(a + b)
    assert exact_dedup.fingerprint(b"\0") != exact_dedup.fingerprint(b"\0\0")


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3,)])  # 3 makes most texts collide
def test_exact_duplicates(spark, primes):
    rows = odd_rows()[:-1] + [(i, f"t{i % 7}" + " " * (i % 3)) for i in range(20, 60)]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    found = exact_dedup.exact_duplicates(docs_of(spark, rows), primes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = odd_rows()[:-1]
    for g in range(12):
        base = list(rng.choice(WORDS, 60))
        for k in range(6):
            copy = base.copy()
            for at in rng.integers(0, 60, k):
                copy[at] = "x"
            rows.append((100 + 10 * g + k, " ".join(copy)))
    check_near_duplicates(spark, rows)


def test_near_duplicates_within_a_large_template_family(spark):
    rng = np.random.default_rng(4)
    template, rows = list(rng.choice(WORDS, 180)), []
    for g in range(150):  # pairs that share a little more than the template, which alone is not enough
        shared = [f"both{g}-{i}" for i in range(5)] if g < 100 else []
        for k in range(2):
            rows.append((1000 + (g * 2 + k) * 7 % 300, " ".join(template + shared + [f"own{g}-{k}-{i}" for i in range(20 - len(shared))])))
    check_near_duplicates(spark, rows)


def check_near_duplicates(spark, rows):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = near_dedup.near_duplicates(docs_of(spark, rows), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)]
    found = near_dedup.components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert dict(found) == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = odd_rows()[:-1] + [(9, "it's  I'LL 12,5 é 日本 \x1c\x85 "), (10, "\n\n a"), (11, " " * 1_200_000 + "x")]
    found = packing.pack(docs_of(spark, rows), window=64).collect()
    for i, text in rows:
        pieces = sorted((r.start, bytes(r.ids)) for r in found if r.doc_id == i)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    lengths = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert [n for _, n in sorted(lengths.items())][:-1] == [64] * (len(lengths) - 1)
    whole = packing.sequences(packing.pack(docs_of(spark, rows), window=64)).collect()
    assert sum(len(r.ids) // 4 for r in whole) == sum(lengths.values())


def test_benchmark_leaks(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    swapped = "seven eight nine ten eleven twelve and ONE, two three four five six"
    rows = odd_rows() + [(20, f"x y {passage} z"), (21, swapped), (22, "one two three four five and no more of it")]
    items = spark.createDataFrame([(1, passage), (2, "a b"), (3, None)], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id, r.runs) for r in found) == [(20, 1, 1), (21, 1, 2)]
    kept = decontamination.without_benchmark(docs_of(spark, rows), items)
    assert kept.count() == len(rows) - 2 and kept.columns == ["doc_id", "text", "score", "body"]
    assert decontamination.contaminated(docs_of(spark, rows), items.limit(0)).count() == 0


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.integers(-4, 5, 12).tolist()
        found = {(s.start, s.end) for s in toxicity.maximal_segments(list(range(12)), scores, 0.0)}

        def split(a, b):
            sums = [(sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            best = max(sums, default=(0,))
            if best[0] <= 0:
                return set()
            top = [x for x in sums if x[0] == best[0]]
            _, _, i, j = max(top, key=lambda x: x[1])
            return {(i, j)} | split(a, i) | split(j, b)

        total = lambda spans: sorted(sum(scores[i:j]) for i, j in spans)
        assert total(found)[-1:] == total(split(0, 12))[-1:]
        assert sum(total(found)) == sum(total(split(0, 12)))


def test_toxicity_of_made_up_texts(spark):
    # "grumblek" stands for an insult; it is made up for the test.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(WORDS, 50)) + (" grumblek grumblek" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    model = toxicity.learn(docs_of(spark, rows), labels, prior=1000.0, significant=2.0)
    found = {r.doc_id: r.predicted for r in toxicity.toxicity(docs_of(spark, rows + [(900, None)]), model).collect()}
    assert found == {i: int(i % 4 == 0) for i, _ in rows} | {900: 0}
    assert toxicity.learn(docs_of(spark, rows), labels.limit(0)).judge(b"grumblek") == (0.0, [])


def test_licences(spark):
    n, names, found = licenses.scan(b"MIT License. Licensed under the Apache License, Version 2.0 (mit license)")
    assert (n, [(m.start, m.label) for m in names]) == (12, [(0, "mit"), (10, "mit"), (5, "apache")])
    assert {m.label for m in found} == {"apache-2.0"}
    rows = {r.doc_id: r for r in licenses.licenses(docs_of(spark, odd_rows()[:4])).collect()}
    assert rows[1].n_words == 0 and rows[1].first_word is None and rows[4].labels == ""


BSD = """Copyright (c) 2020, The Authors. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
GNU = "under the terms of the GNU %sGeneral Public License as published by the Free Software Foundation, either version %s of the License, or (at your option) any later version."


@pytest.mark.parametrize("label, text", [
    ("bsd-2-clause", BSD % ""),
    ("bsd-3-clause", BSD % "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                           "promote products derived from this software without specific prior written permission.\n"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("wtfpl", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    ("bsl-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("apache-1.1", "The Apache Software License, Version 1.1"),
    ("gpl-3.0-or-later", GNU % ("", "3")), ("gpl-2.0-or-later", GNU % ("", "2")), ("lgpl-2.1-or-later", GNU % ("Lesser ", "2.1")),
    ("lgpl-3.0-or-later", GNU % ("Lesser ", "3")), ("agpl-3.0-or-later", GNU % ("Affero ", "3")),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("epl-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("cddl-1.0", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0"),
    ("artistic-2.0", "The Artistic License 2.0"), ("postgresql", "PostgreSQL is released under the PostgreSQL License"),
    ("openssl", "This product includes software developed by the OpenSSL Project"),
    ("ofl-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("cc0-1.0", "the person has waived all copyright and related or neighboring rights to this work")])
def test_full_text_signatures_match_their_licence(label, text):
    assert {(m.label, m.level) for m in licenses.scan(text.encode())[2] if m.level == 95 or m.label == "proprietary"} == {(label, 95)}


def test_page_text(spark):
    page = ("<title>T</title><nav><a href=x>Menu</a></nav><div class=ad>Buy now, it is cheap.</div><article><h1>Head &amp; tail</h1>"
            "<p>Some <b>bold</b>\n text that runs on.<p>More &eacute;.</article><footer>&copy; us</footer><script>var t='</p>'</script>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_extraction.main_text(pages).collect()}
    assert found[1] == ("Head & tail Some bold text that runs on. More é.", 48)
    assert found[2] == ("", 0)


def test_url_rules(spark):
    cases = {"http://A.example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net/de": ("example.net", "/de", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
             "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), None: ("", "", None, "allow"),
             "https://www.example.com/de/?q": ("www.example.com", "/de/", "example.com/de/", "block"), "x/y": ("", "", None, "allow"),
             "http://casino-win.example.org/fr/": ("casino-win.example.org", "/fr/", "org/fr/", "allow"),
             "http://casino-win.example.org/": ("casino-win.example.org", "/", None, "block")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = url_filter.judge_urls(pages)
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == dict(enumerate(cases.values()))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_base_scores_equal_word_frequencies(spark):
    rows = odd_rows()[:-1] + [(30, "zebra a a")]
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs_of(spark, rows)).collect()}
    counts = Counter(w for _, t in rows for w in [*(t or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].n_known == found[i].n_tokens == len(words)
        assert found[i].score < 0 and found[i].train_tokens == total
    assert lm_scoring.score_texts(docs_of(spark, rows).limit(0)).count() == 0


def test_bytes_of_many_texts_are_priced_together():
    texts = [b"banana", b"", b"ban the banana", b"\xc3\xbc" * 700]
    coded = [np.concatenate(list(lm_scoring.coded(t))) for t in texts]
    seen = np.unique(np.concatenate(coded))
    names, costs = seen[::2], -np.arange(1.0, len(seen[::2]) + 1)
    price = dict(zip(names.tolist(), costs.tolist()))
    for known in (price, {}):
        sums, keys, text, times = lm_scoring.priced([k << lm_scoring.TEXT_BITS | i for i, k in enumerate(coded)],
                                                    names[:len(known)], costs[:len(known)])
        assert sums[:len(texts)].tolist() == [sum(known.get(k, 0) for k in c.tolist()) for c in coded]
        others = Counter((k, i) for i, c in enumerate(coded) for k in c.tolist() if k not in known)
        assert dict(zip(zip(keys.tolist(), text.tolist()), times.tolist())) == others


def test_spread_and_crowded_names_are_found():
    rng = np.random.default_rng(5)
    for high in (lm_scoring.KEYS, 900):
        names = np.unique(rng.integers(0, high, 500))
        keys = np.unique(np.concatenate([names[::3], rng.integers(0, high, 500), [0, lm_scoring.KEYS]]))
        at, known = lm_scoring.places(keys, names, lm_scoring.shelves(names))
        assert known.tolist() == np.isin(keys, names).tolist() and (names[at[known]] == keys[known]).all()
    assert ((keys * lm_scoring.SPREAD & lm_scoring.KEYS) * lm_scoring.GATHER & lm_scoring.KEYS).tolist() == keys.tolist()


def test_words_are_split_and_lower_cased_as_ascii():
    texts = ["  A b\x0b\x0cÄb\r\n\tC ", "", " ", "\x1c\x85a\u00a0b\x00", "one"]
    words, text = lm_scoring.words_of(pa.array([t.encode() for t in texts]))
    assert list(zip(text.tolist(), words.to_pylist())) == [(i, w) for i, t in enumerate(texts) for w in t.encode().lower().split()]


def test_counts_are_summed_and_the_most_frequent_are_sent(spark):
    parts = [(np.array([1, 4]), np.array([2, 0])), (np.array([1, 3]), np.array([5, 1])), (np.array([4]), np.array([6]))]
    assert [x.tolist() for x in lm_scoring.summed(parts)] == [[1, 3, 4], [7, 1, 6]]
    counts = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 1)], "word string, n long")
    for limit, sent in ((0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")):  # as many as the limit allows
        assert "".join(sorted(r.word for r in counts.filter(lm_scoring.frequent(counts, limit)).collect())) == sent


def test_context_tree_is_a_distribution(spark):
    texts = [b"banana", b"bandana", b"cabana"] * 5
    counts = Counter(k for t in texts for keys in lm_scoring.coded(t) for k in keys.tolist())
    contexts = {k >> 8 for k in counts}
    rows = [(c << 8 | b, counts[c << 8 | b]) for c in contexts for b in range(256)]
    costs = {r.key: r.cost for r in lm_scoring.byte_costs(spark.createDataFrame(rows, "key long, n long")).collect()}
    for c in contexts:
        assert math.isclose(sum(10 ** costs[c << 8 | b] for b in range(256)), 1, abs_tol=1e-6)
    a, b = (next(lm_scoring.coded(t))[:3].tolist() for t in (b"banana", b"bnnana"))
    assert sum(costs[k] for k in a) > sum(costs.get(k, -9) for k in b)


def weighted_tree_score(texts, text):
    """The score of ``text`` by a plain recursion over the tree of ``texts``."""
    pad = b"\xff" * lm_scoring.DEPTH
    seen = [(padded[i - lm_scoring.DEPTH:i], padded[i]) for t in texts for padded in [pad + t + b"\xff"]
            for i in range(lm_scoring.DEPTH, len(padded))]

    def decide(level, byte, context):
        def bits(rows):
            ones = sum(b >> 7 - level & 1 for _, b in rows)
            return len(rows) - ones, ones

        def alone(rows):
            z, o = bits(rows)
            return math.lgamma(z + .5) + math.lgamma(o + .5) - math.log(math.pi) - math.lgamma(z + o + 1)

        def whole(rows, d):
            if d == lm_scoring.DEPTH or not rows:
                return alone(rows)
            parts = {}
            for c, b in rows:
                parts.setdefault(c[-d - 1], []).append((c, b))
            return float(np.logaddexp(alone(rows), sum(whole(r, d + 1) for r in parts.values()))) - math.log(2)

        rows = [(c, b) for c, b in seen if b >> 8 - level == byte >> 8 - level]
        return whole(rows + [(context, byte)], 0) - whole(rows, 0)

    padded = pad + text + b"\xff"
    return sum(decide(level, padded[i], padded[i - lm_scoring.DEPTH:i]) for i in range(lm_scoring.DEPTH, len(padded))
               for level in range(8)) / math.log(10)


@pytest.mark.parametrize("common", [1_000_000, 20])  # 20 leaves most contexts to the join
def test_scores_equal_the_whole_weighted_tree(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON_BYTES", common)
    rows = [(1, "the cat sat on the mat"), (2, "the dog sat on the cat"), (3, "a cat and a dog"), (4, "mat the on sat cat the"), (5, None)]
    found = {r.doc_id: r.score for r in lm_scoring.score_texts(docs_of(spark, rows), F.col("doc_id") < 4).collect()}
    for i, text in rows:
        assert math.isclose(found[i], weighted_tree_score([t.encode() for _, t in rows[:3]], (text or "").encode()), abs_tol=1e-4)
    assert found[1] > found[4] + 1  # the same words in another order


def test_languages_held_out(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.languages(docs, language.learn(docs, docs.doc_id % 4 != 2)).join(docs, "doc_id").filter("doc_id % 4 = 2")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r.doc_id: r.lang_pred for r in language.languages(docs_of(spark, [(1, None), (2, "12 !")]), language.learn(docs)).collect()}
    assert odd == {1: "und", 2: "und"}
