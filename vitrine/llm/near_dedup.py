"""Near duplicates by one-permutation MinHash.

One hash per shingle fills all bins of a signature at once; empty bins are filled by optimal
densification (each draws from bins picked by its own hash sequence, so equal sets agree and
similar sets agree as often as they are similar). Bands of bins are buckets. A bucket gives a
star of candidate edges, and every edge is confirmed on the full shingle sets. A second star
searches the buckets whose members are still apart. What neither centre could join is settled
exactly: similar sets share one of their rarest shingles, so texts that have only a template in
common are told apart without a comparison, and all others are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import WordHashes, mixed, rows_of, shingle_hashes, utf8, written

BANDS = 20
ROWS = 4
SLOTS = 64  # the comparisons with one centre are spread over so many tasks
FREQUENT = 2_000_000  # most shingles whose frequency orders the search for rare ones


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation signature of distinct shingle hashes, densified."""
    h = mixed(shingles)
    place = (h >> np.uint64(40)).astype(np.int64) * bins >> 24
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(out, place, h)
    full = np.zeros(bins, bool)
    full[place] = True
    source, empty, attempt = out.copy(), np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        draw = mixed(empty.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt))
        pick = (draw >> np.uint64(40)).astype(np.int64) * bins >> 24
        hit = full[pick]
        out[empty[hit]] = source[pick[hit]]
        empty = empty[~hit]
    return out


def signatures(docs: DataFrame, words_per_shingle: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, a, b`` (128 bits that name the shingle set) and the band values."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, a, b, buckets = [], [], [], []
            for text, in rows_of([batch], "body"):
                s = shingle_hashes(text.lower().split(), words_per_shingle, hashes)
                sizes.append(len(s))
                a.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
                b.append(int(np.bitwise_xor.reduce(mixed(s ^ np.uint64(0x5851F42D4C957F2D))).astype(np.int64)) if len(s) else 0)
                if len(s):
                    value = np.arange(bands, dtype=np.uint64)
                    for column in signature(s, bands * rows).reshape(bands, rows).T:
                        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + column)
                    buckets.append(value.astype(np.int64))
                else:
                    buckets.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "a", "b", "buckets"])

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, a long, b long, buckets array<long>")


def similar_pairs(docs: DataFrame, edges: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The ``edges`` (``centre, member``) with ``100 * shared >= percent * union`` on full sets.

    The centre's text is sorted before those of its members, which stream past it.
    """
    slot = F.pmod(F.xxhash64("member"), F.lit(SLOTS)).cast("int").alias("slot")
    members = edges.select(F.col("member").alias("doc_id"), "centre", slot, F.lit(1).alias("role"))
    centres = members.select(F.col("centre").alias("doc_id"), "centre", "slot", F.lit(0).alias("role")).distinct()

    def compare(batches):
        hashes, key, ours = WordHashes(), None, None
        found: list[tuple[int, int]] = []
        for doc_id, centre, slot_no, role, text in rows_of(batches, "doc_id", "centre", "slot", "role", "body"):
            s = shingle_hashes(text.lower().split(), words_per_shingle, hashes)
            if role == 0:
                key, ours = (centre, slot_no), s
            elif key == (centre, slot_no) and 100 * min(len(s), len(ours)) >= percent * max(len(s), len(ours)):
                at = np.searchsorted(ours, s)
                at[at == len(ours)] = 0
                shared = int((ours[at] == s).sum())
                if 100 * shared >= percent * (len(s) + len(ours) - shared):
                    found.append((centre, doc_id))
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["centre", "member"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["centre", "member"])

    texts = docs.select("doc_id", utf8().alias("body")).join(members.unionByName(centres).hint("merge"), "doc_id")
    return (texts.repartition("centre", "slot").sortWithinPartitions("centre", "slot", "role")
            .mapInArrow(compare, "centre long, member long"))


def rare_shingle_pairs(texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Pairs (``centre, member``) of ``texts`` (``doc_id, text, component``) from different
    components, among them every pair that is similar enough.

    All sets are sorted alike, rare shingles first. The place of the first shingle that two sets
    share bounds what they can share in all, so only the first places of a set are looked up and
    a pair counts only where enough is left on both sides. The frequencies decide the cost alone:
    any common order finds all pairs.
    """
    source = texts.select("doc_id", "component", utf8().alias("body"))

    def count(batches):
        hashes, held, size = WordHashes(), [], 0

        def rows():
            values, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["shingle", "n"])

        for text, in rows_of(batches, "body"):
            held.append(shingle_hashes(text.lower().split(), words_per_shingle, hashes))
            size += len(held[-1])
            if size > 4_000_000:
                yield rows()
                held, size = [], 0
        if held:
            yield rows()

    counts = written(source.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
                     .filter("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.filter(F.col("n") * FREQUENT >= total).toArrow()
    names = frequent.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(names)
    shipped = texts.sparkSession.sparkContext.broadcast((names[order], frequent.column("n").to_numpy()[order]))

    def first_places(batches):
        hashes, (names, n) = WordHashes(), shipped.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found, sizes, places = [], [], []
                for text, in rows_of([part], "body"):
                    s = shingle_hashes(text.lower().split(), words_per_shingle, hashes)
                    often = np.zeros(len(s), np.int64)
                    if len(names):
                        at = np.minimum(np.searchsorted(names, s), len(names) - 1)
                        often = np.where(names[at] == s, n[at], 0)
                    s = s[np.lexsort((s, often))][:len(s) - -(-percent * len(s) // 100) + 1]
                    found.append(s)
                    sizes.append(len(often))
                    places.append(np.arange(len(s)))
                row = np.repeat(np.arange(len(found)), [len(s) for s in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), part.column("doc_id").take(pa.array(row)),
                     part.column("component").take(pa.array(row)), pa.array(np.array(sizes, np.int32)[row]),
                     pa.array(np.concatenate(places).astype(np.int32))], ["shingle", "node", "component", "size", "place"])

    same = Window.partitionBy("shingle")
    # The smaller set of a pair shares a shingle in a shorter run of first places. What a whole
    # family has in common stands behind that run in all its texts, and so pairs none of them.
    places = source.mapInArrow(first_places, "shingle long, node long, component long, size int, place int").withColumn(
        "early", F.expr(f"{100 + percent}L * (size - place) >= {2 * percent}L * size"))
    places = written(places.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same),
                                         "any_early": F.max("early").over(same)})
                     .filter("low != high and any_early").drop("low", "high", "any_early"))
    # The largest component of a shingle is not paired with itself, however many texts it has.
    largest = places.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"))
    places = written(places.join(largest, "shingle").withColumn("others", F.col("component") != F.col("largest")).drop("largest"))
    enough = F.expr(f"a.size <= b.size and a.component != b.component and "
                    f"{100 + percent}L * least(a.size - a.place, b.size - b.place) >= {percent}L * (a.size + b.size)")

    def pairs(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        return smaller.filter("early").alias("a").join(larger.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & enough).select(
            F.least("a.node", "b.node").alias("centre"), F.greatest("a.node", "b.node").alias("member"))

    return pairs(places.filter("others"), places).unionByName(
        pairs(places.filter("not others"), places.filter("others"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for the nodes of undirected ``edges (u, v)``.

    Large-star and small-star steps in turn: every node hands its neighbours to the smallest
    one, until the edges are stars around the smallest nodes. Minima are combined before the
    shuffle, so a node with very many neighbours stays cheap.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = written(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        near = both_ways(edges)
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = near.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u")
        edges = written(small.filter("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                        .unionByName(least.select("u", F.col("least").alias("v"))).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; other columns are ignored).

    Words are what ASCII white space separates, with A-Z lower-cased. Two texts are linked when
    their distinct ``words_per_shingle``-word shingles have a Jaccard similarity of at least
    ``percent``; a shorter text is one shingle. Null, empty and wordless texts, and rows with a
    null id, are linked with nothing. Returns ``doc_id, n_shingles, component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that document); repeated rows share
    their fate; an empty table gives no rows.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = written(signatures(docs, words_per_shingle, bands, rows))
    # Equal sets are one node: thousands of copies cost no more than one.
    nodes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("a", "b", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.min("buckets").alias("buckets"))
    nodes = written(nodes)
    entries = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    centres = entries.groupBy("band", "bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min_by(
        "node", F.xxhash64("node", "band")).alias("drawn"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = written(entries.join(centres, ["band", "bucket"])
                     .select("node", "low", F.when(F.col("band") % 2 == 0, F.col("high")).otherwise(F.col("drawn")).alias("other"))
                     .distinct())
    # Only texts that share a bucket with another are compared; they are gathered once.
    involved = shared.select(F.explode(F.array("node", "low", "other")).alias("doc_id")).distinct()
    # Texts meet ids in merge joins at every size: the ids grow with the documents.
    texts = written(docs.select("doc_id", "text").join(involved.hint("merge"), "doc_id", "left_semi"))
    edges = shared.filter("node != low").select(F.col("low").alias("centre"), F.col("node").alias("member")).distinct()
    links = written(similar_pairs(texts, edges, words_per_shingle, percent))
    groups = components(links.toDF("u", "v"))
    # Members still apart meet a second centre: the last one of the bucket, or one drawn by hash.
    apart = (shared.filter("node != other").select("node", "other").distinct()
             .join(groups.toDF("node", "g"), "node", "left").join(groups.toDF("other", "h"), "other", "left")
             .filter(F.coalesce("g", "node") != F.coalesce("h", "other"))
             .select(F.least("node", "other").alias("centre"), F.greatest("node", "other").alias("member")).distinct()
             .join(edges, ["centre", "member"], "left_anti"))
    more = written(similar_pairs(texts, written(apart), words_per_shingle, percent))
    links = links.unionByName(more)
    groups = components(links.toDF("u", "v"))
    # Members that are neither centre have not met each other: those still apart are settled exactly.
    rest = (shared.filter("node != low and node != other").join(groups, "node", "left")
            .select("node", "low", "other", F.coalesce("component", "node").alias("component")))
    split = rest.groupBy("low", "other").agg(F.min("component").alias("first"), F.max("component").alias("last")).filter("first != last")
    unsettled = written(rest.join(split, ["low", "other"], "left_semi").select(F.col("node").alias("doc_id"), "component").distinct())
    last = written(rare_shingle_pairs(texts.join(unsettled.hint("merge"), "doc_id"), words_per_shingle, percent))
    groups = components(links.unionByName(similar_pairs(texts, last, words_per_shingle, percent)).toDF("u", "v"))
    named = nodes.join(groups, "node", "left").select("a", "b", "n_shingles", F.coalesce("component", "node").alias("component"))
    return signed.join(named, ["a", "b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").eqNullSafe(F.col("doc_id")) | F.col("component").isNull(), F.lit(True)).alias("kept"))
