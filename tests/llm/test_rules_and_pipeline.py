"""Rules against brute force, odd web pages, and the pipeline on a small made-up corpus."""

import random
import re
import time

import pytest

import corpus_pipeline
from vitrine.llm import html_extraction, language, licenses, url_filter


@pytest.mark.parametrize("page, text", [
    ("<html><body><article><h1>Title here</h1><p>The main text of this page goes on for a while, with words.</p><aside><p>Read more of "
     "our stories about the sea today.</p></aside><form><label>Your name</label><p>Sign up for our letter, it is free.</p></form>"
     "<p title=it's>Another paragraph of text.</p></article></body></html>",
     "Title here The main text of this page goes on for a while, with words. Another paragraph of text."),
    ("<p>Just a plain paragraph of text, nothing else around it.</p><p>And one more.</p>",
     "Just a plain paragraph of text, nothing else around it. And one more."),
    ("<body><h1>A heading</h1><p>Some text that belongs to the heading above, of some length.</p><p>Second one.</p></body>",
     "A heading Some text that belongs to the heading above, of some length. Second one."),
    ("<p>It ends in a tag that never <a href='x", "It ends in a tag that never"),
    ("", ""),
])
def test_main_text_of_odd_pages(page, text):
    found = html_extraction.blocks(page)
    assert " ".join(b.text for b, main in zip(found, html_extraction.trained_field().decode(found)) if main) == text


@pytest.mark.parametrize("page", ["<a " * 350_000, '<a ="' * 200_001 + ">", "<a x='>" * 150_000, "<!--" * 250_000, "<script>" * 130_000])
def test_broken_markup_takes_linear_time(page):
    start = time.process_time()
    html_extraction.blocks(page)
    assert time.process_time() - start < 5


def test_index_of_url_rules_equals_running_every_rule(spark):
    rng, rules = random.Random(1), url_filter.LISTED + url_filter.PATTERNS
    parts = ["ad", "ads", "server", "track", "tracker", "tracking", "pixel", "trackpixel", "trackingpixel", "casino", "payday", "loan", "loans", "wp",
             "login", "cgi", "bin", "example", "com", "net", "org", "online", "pharmacy", "replica", "watch", "watches", "fr", "en", "de", "é", "x_sex"]
    urls = ["http://ad.example.com", "https://trackingpixel.example.com/", None, "", "no scheme", "HTTP://Example.NET/en/x", "://net/a"]
    for _ in range(4_000):
        def some(n, joints):
            return "".join(rng.choice(parts) + rng.choice(joints) for _ in range(rng.randint(0, n)))
        urls.append(f"http://{some(4, '..-_')}{rng.choice(['com', 'net', 'org', 'example.com'])}/{some(3, '//-.')}{rng.choice(['', 'a.exe', 'wp-login.php', '?q=1'])}")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages).collect():
        m = re.search("://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        listed = [x for x in rules if x.name and re.search(x.pattern, host + path)]
        best = max(listed, key=lambda x: (len(x.name), x.name), default=None)
        blocked = best.block if best else any(re.search(x.pattern, host + path.lower(), re.A) for x in rules if not x.name)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best.name, "block" if blocked else "allow"), urls[r.page_id]


def test_number_signs_are_no_letters():
    import numpy as np

    model = language.LanguageModel(np.eye(4, language.DIMENSIONS, dtype=np.float32), ["es", "en", "es", "en"])
    assert model.predict("½ 12 ² _ 。".encode()) == ("und", 0.0)
    assert model.predict("é".encode())[0] in ("es", "en")


def test_licence_matches_inside_stronger_ones_are_dropped():
    rng = random.Random(2)
    for _ in range(300):
        found = [licenses.Match(s, s + rng.randint(1, 9), "x", rng.randint(1, 3)) for s in (rng.randrange(30) for _ in range(40))]
        found.sort(key=lambda m: (-m.level, m.start - m.end, m.start))
        standing = []
        for m in found:
            if not any(s.start <= m.start and m.end <= s.end for s in standing):
                standing.append(m)
        assert licenses.outermost(found) == standing


def test_many_licence_names_take_linear_time():
    start = time.process_time()
    words, names, found = licenses.scan(b"the MIT License, " * 30_000)
    assert (words, len(names), names[-1].start, names[-1].end) == (90_000, 30_000, 89_998, 90_000)
    assert time.process_time() - start < 10 and all(m.end <= words for m in found)


def test_pipeline_keeps_one_of_each_clean_document(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(900)]

    def text(n=80):
        return " ".join(rng.choice(words) for _ in range(n))

    item, clean = text(40), [text() for _ in range(60)]
    rows = list(enumerate(clean)) + [(100, clean[0] + "\n"), (101, clean[1] + " more"), (102, text(30) + " " + item), (103, None), (104, ""), (5, clean[5])]
    rows.append((None, "a row without an id"))
    docs = spark.createDataFrame([(i, t, "en", "made up", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _ in rows if i is not None and i != 5],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {}
    stage_docs = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, str(tmp_path))
        assert stage_docs.columns == docs.columns
        left[name] = sorted((r.doc_id for r in stage_docs.select("doc_id").collect()), key=str)
    one = [i for i in range(60)]
    assert left["toxicity"] == sorted([i for i, _ in rows], key=str)
    assert set(left["exact dedup"]) == {*one[1:], 100, 101, 102, 103, None} and len(left["exact dedup"]) == 64
    assert set(left["near dedup"]) == {*one[1:], 100, 102, 103, None}
    assert set(left["decontamination"]) == {*one[1:], 100, 103, None}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left["decontamination"])
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).isEmpty(), name
