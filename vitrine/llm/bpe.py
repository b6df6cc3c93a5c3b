"""Byte-pair encoding over a trie of the distinct words, and decoding.

A prefix of a word encodes to the encoding of a shorter prefix and one last token, so the last
token of every prefix is all there is to know. The distinct words of a block of texts form a
trie; a walk from depth to depth finds the last token at all nodes of a depth at once from those of
the nodes above them, which encodes what words have in common once. A token may follow another where
no merge across their border would have come before the merges that built them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.llm.packing import default_tokenizer
from vitrine.llm.shared import rows_of, utf8

# How byte-level tokenizers split a text before merging.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for texts of ASCII characters alone, in a third of the time.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
BLOCK = 1_000_000  # characters whose distinct words are looked up together
LONG = 64  # bytes of a word; the few longer ones are encoded each alone
TOGETHER = 32_768  # words in one trie
REMEMBERED = 2_000_000  # characters of encoded words that a task remembers


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself
    where it is one, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level definition (``tokenizers`` JSON)."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, split = rules["model"], rules.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or rules.get("normalizer") or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE definitions are supported")
        self.special = {t["content"]: t["id"] for t in rules.get("added_tokens", [])}
        if any(t.get(k) for t in rules.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.model = model
        byte = byte_characters()
        self.bytes_of = {i: bytes(byte[c] for c in t) for t, i in model["vocab"].items() if all(c in byte for c in t)}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Place in the order of merges of each pair of token ids."""
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in self.model["merges"]]
        if len({"".join(p) for p in pairs}) != len(pairs):
            raise ValueError("two merges make the same token")
        vocabulary = self.model["vocab"]
        self.made = [vocabulary["".join(p)] for p in pairs]
        return {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)}


class Answers:
    """Answers of a function of one whole number, for many numbers at once; each number has one
    place for its answer, which the next number of that place takes over."""

    def __init__(self, function: Callable[[int], int], bits: int = 20):
        self.function, self.shift = function, np.uint64(64 - bits)
        self.asked, self.answers = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        place = (asked.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
        answers = self.answers[place]
        new = np.flatnonzero(self.asked[place] != asked)
        if len(new):
            answers[new] = [*map(self.function, asked[new].tolist())]
            self.asked[place[new]], self.answers[place[new]] = asked[new], answers[new]
        return answers


class TrieEncoder:
    """Encodes words and texts; remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.special = vocabulary.special
        self.borders = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.merges, never = vocabulary.merges, len(vocabulary.merges)
        # The tokens at the left and right edge of each token while it is built, and the merge that ends each.
        byte_ids = {i for i, b in vocabulary.bytes_of.items() if len(b) == 1}
        self.left, self.right = ({i: [(i, never)] for i in byte_ids} for _ in range(2))
        size = {i: 1 for i in byte_ids}
        for (a, b), place in self.merges.items():
            if a in size and b in size and self._apart(a, b, place):
                made = vocabulary.made[place]
                self.left[made] = [(made, never), (a, place), *self.left[a][1:]]
                self.right[made] = [(made, never), (b, place), *self.right[b][1:]]
                size[made] = size[a] + size[b]
        token = {vocabulary.bytes_of[i]: i for i in size}
        # What a text ends with: its longest end that starts a token.
        self.endings = sorted({t[:n] for t in token for n in range(len(t) + 1)})
        self.number = {e: i for i, e in enumerate(self.endings)}

        def longest(text: bytes) -> int:
            return next((token[text[i:]] for i in range(len(text)) if text[i:] in token), -1)

        self.longest = np.array([longest(e) for e in self.endings])  # token at the end of each ending
        self.size, self.shorter = np.zeros((2, max(size) + 1), np.int64)
        for text, i in token.items():
            self.size[i], self.shorter[i] = len(text), longest(text[1:])  # the next token to try
        self.further, self.fits = Answers(self._further), Answers(self._fits, 21)
        self.lists = self.size.tolist(), self.shorter.tolist(), self.longest.tolist()
        self.further_one, self.fits_one = lru_cache(1 << 16)(self._further), lru_cache(1 << 16)(self._fits)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _apart(self, a: int, b: int, until: int | None = None) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before those that build
        them (or before ``until``). Of equal merges the left one comes first."""
        merges, until = self.merges, len(self.merges) if until is None else until
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                place = merges.get((x, y))
                if place is not None and place < min(x_ends, until) and place <= y_ends:
                    return False
        return True

    def _further(self, step: int) -> int:
        """The ending that follows an ending (``step >> 8``) with one more byte (``step & 255``)."""
        text = self.endings[step >> 8] + bytes([step & 255])
        while text not in self.number:
            text = text[1:]
        if not text:
            raise ValueError("a byte stands for no token")
        return self.number[text]

    def _fits(self, pair: int) -> bool:
        """Whether a token (``pair & 0xFFFFFFFF``) may follow another (one less than
        ``pair >> 32``) or start a word (0)."""
        return pair >> 32 == 0 or self._apart((pair >> 32) - 1, pair & 0xFFFFFFFF)

    def encode_long(self, word: bytes) -> bytes:
        """Little-endian ids of one word, found byte by byte."""
        (size, shorter, longest), further, fits = self.lists, self.further_one, self.fits_one
        last, ending = [-1], self.number[b""]
        for end, byte in enumerate(word, 1):
            ending = further(ending << 8 | byte)
            t = longest[ending]
            while shorter[t] >= 0 and not fits(last[end - size[t]] + 1 << 32 | t):
                t = shorter[t]
            last.append(t)
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= size[last[end]]
        return np.array(ids[::-1], "<i4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Little-endian ids of each of the sorted, distinct ``words``. Their trie is walked one
        depth after the other, all nodes of a depth at once: ``last`` holds the last token of
        every word's start of each length."""
        lengths = np.array([*map(len, words)])
        width = lengths.max()
        text = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width).T.copy()
        # A word starts a node where it leaves the word before it.
        starts = np.ones(text.shape, bool)
        starts[:, 1:] = (text[:, 1:] != text[:, :-1]) | (np.arange(width)[:, None] >= lengths[:-1])
        np.logical_or.accumulate(starts, out=starts)
        last, endings = np.full((width + 1, len(words)), -1, np.int32), np.full(len(words), self.number[b""])
        for depth in range(width):
            inside = np.flatnonzero(lengths > depth)
            first = starts[depth, inside]
            nodes = inside[first]
            ending = self.further(endings[nodes] << 8 | text[depth, nodes])
            tokens, left = self.longest[ending], np.arange(len(nodes))
            while len(left):
                t = tokens[left]
                before = last[depth + 1 - self.size[t], nodes[left]].astype(np.int64)
                left = left[(self.fits(before + 1 << 32 | t) == 0) & (self.shorter[t] >= 0)]
                tokens[left] = self.shorter[tokens[left]]
            node = np.cumsum(first) - 1
            last[depth + 1, inside], endings[inside] = tokens[node], ending[node]
        ids, word, end = np.full((len(words), width + 1), -1, "<i4"), np.arange(len(words)), lengths
        while len(word):
            ids[word, end] = t = last[end, word]
            end = end - self.size[t]
            word, end = word[end > 0], end[end > 0]
        found = ids >= 0
        ends, body = np.cumsum([0, *found.sum(1) * 4]).tolist(), ids[found].tobytes()
        return [body[a:b] for a, b in zip(ends, ends[1:])]

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        if any(s in text for s in self.special):
            return [w for i, part in enumerate(self.borders.split(text)) for w in ([part] if i % 2 else self.words(part))]
        return (ASCII_WORD if text.isascii() else WORD).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        known = self.known = self.known or {s: np.array([i], "<i4").tobytes() for s, i in self.special.items()}
        words = [self.words(t) for t in texts]
        new = sorted(set().union(*words).difference(known))  # in the order of their bytes, too
        for at in range(0, len(new), TOGETHER):
            coded = {w: w.encode() for w in new[at:at + TOGETHER]}
            known |= {w: self.encode_long(b) for w, b in coded.items() if len(b) > LONG}
            if short := {w: b for w, b in coded.items() if len(b) <= LONG}:
                known |= zip(short, self.encode_words([*short.values()]))
        self.held += sum(map(len, new))
        return [b"".join(map(known.__getitem__, w)) for w in words]


@lru_cache(1)  # for all tasks of a worker
def encoder_of(definition: str) -> TrieEncoder:
    return TrieEncoder(Vocabulary(definition))


def _definition(tokenizer: str | None) -> str:
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text of ``docs`` (``doc_id, text``; other columns
    are ignored), as the ``tokenizers`` library gives them without special tokens added; special
    tokens that stand in a text are kept whole.

    ``tokenizer`` is the path of a byte-level definition, by default the 50k one in
    ``TOKENIZER_DIR``. Null and empty texts have no ids; repeated rows are encoded each; an empty
    table gives no rows. Texts are read in blocks of bounded length, and nothing is shuffled.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def run(batches):
        encoder = encoder_of(shipped.value)

        def coded(batch, texts):
            ids = encoder.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

        for batch in batches:
            first, texts, size = 0, [], 0
            for text, in rows_of([batch], "body"):
                texts.append(text.decode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK:
                    yield coded(batch.slice(first, len(texts)), texts)
                    first, texts, size = first + len(texts), [], 0
            if texts:
                yield coded(batch.slice(first), texts)

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(run, f"doc_id {doc_type}, ids array<int>")


@lru_cache(1)
def _token_bytes(definition: str) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    known = Vocabulary(definition).bytes_of
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())


def decode(tokens: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``tokens`` (with a column ``ids``) with the ``text`` that the ids stand for, special tokens
    included. Bytes that are no UTF-8 become replacement characters; null or no ids give an
    empty text; an id that the vocabulary lacks is an error."""
    shipped = tokens.sparkSession.sparkContext.broadcast(_definition(tokenizer))
    tokens = tokens.drop("text")

    def run(batches):
        table = _token_bytes(shipped.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                ids = batch.column("ids")
                found = table.take(ids.flatten())
                if found.null_count:
                    raise ValueError("an id stands for no token")
                # Taken tokens lie one after another in memory, so a text is a slice of them.
                starts = np.frombuffer(found.buffers()[1], np.int64)[found.offset:found.offset + len(found) + 1]
                sizes = np.array(ids.value_lengths().fill_null(0), np.int64)
                ends = starts[np.cumsum([0, *sizes])] if len(found) else np.zeros(len(ids) + 1, np.int64)
                body = found.buffers()[2].to_pybytes() if len(found) else b""
                texts = [body[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield batch.append_column("text", pa.array(texts, pa.string()))

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("text", StringType())]))
