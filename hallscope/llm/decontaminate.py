"""Benchmark decontamination: test passages found in training texts.

The benchmark's windows of words are hashed into one sorted table, which goes
to every task.  A task slides the same window over each document, looks the
hashes up, and compares the words of each hit, so a clash of hashes marks
nothing.  Texts are read once, where they lie, and never shuffled.

A benchmark of more words than one table may hold is cut into several, and
the documents pass them one after the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.llm.batches import text_steps

WINDOW = 13
#: Benchmark words in one broadcast table: some 100 bytes each in a task's memory.
TABLE_WORDS = 2_000_000

#: Bytes that belong to no word become blanks, A-Z become a-z.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_BASE = 0x9E3779B97F4A7C15


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters, digits and all characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(_PLAIN).split()


def _rolled(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word numbers."""
    n = len(ids) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * np.uint64(_BASE) + ids[k:k + n]
    return out ^ (out >> np.uint64(29))


@dataclass
class WindowTable:
    """The windows of some benchmark items: by length, sorted hashes, their words and their items."""

    vocabulary: dict[bytes, int]
    tables: dict[int, tuple[np.ndarray, np.ndarray, list[list[str]]]]

    @classmethod
    def build(cls, items: list[tuple[str, bytes]], window: int = WINDOW) -> WindowTable:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in normal_words(text)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                found[length][tuple(ids[i:i + length])].add(item)
        tables = {}
        for length, windows in found.items():
            words = np.array(list(windows), np.uint64).reshape(-1, length)
            hashes = np.concatenate([_rolled(w, length) for w in words])
            order = np.argsort(hashes, kind="stable")
            owners = [sorted(x) for x in windows.values()]
            tables[length] = hashes[order], words[order], [owners[i] for i in order]
        return cls(vocabulary, tables)

    def search(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int, list[str]]]:
        """``(document, first word, length, items)`` of each window found in the documents' words."""
        ends = np.cumsum([len(d) + 1 for d in docs])
        known = self.vocabulary.get
        ids = np.zeros(int(ends[-1]) if docs else 0, np.uint64)  # a zero after each document, and for unknown words
        for words, end in zip(docs, ends):
            ids[end - 1 - len(words):end - 1] = np.fromiter(map(known, words, repeat(0)), np.uint64, len(words))
        blanks = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, (hashes, words, items) in self.tables.items():
            at = np.flatnonzero(blanks[length:] == blanks[:-length]) if len(ids) >= length else np.zeros(0, int)
            rolled = _rolled(ids, length)[at]
            place = np.searchsorted(hashes, rolled)
            while len(at):  # equal hashes lie side by side
                same = (place < len(hashes)) & (hashes[np.minimum(place, len(hashes) - 1)] == rolled)
                at, rolled, place = at[same], rolled[same], place[same]
                equal = (ids[at[:, None] + np.arange(length)] == words[place]).all(axis=1)
                for start, k in zip(at[equal].tolist(), place[equal].tolist()):
                    doc = int(np.searchsorted(ends, start, "right"))
                    yield doc, start - int(ends[doc]) + len(docs[doc]) + 1, length, items[k]
                at, rolled, place = at[~equal], rolled[~equal], place[~equal] + 1


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans made one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    words = list(_WORD.finditer(text))
    out, last = [], 0
    for start, end in spans:
        out.append(text[last:words[start].start()])
        last = words[end - 1].end()
    return b"".join([*out, text[last:]])


def _tables(benchmark: DataFrame, item_id: str, text: str, window: int, most: int) -> Iterator[WindowTable]:
    """Tables of at most about ``most`` words each that hold every item."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    octets = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + octets // (2 * most)  # a word and the gap after it take two bytes at least
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield WindowTable.build([(r["item"], bytes(r["text"])) for r in own], window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, at_least_percent: int = 5,
                       cut_text: bool = False, table_words: int = TABLE_WORDS, name: str = "hits") -> DataFrame:
    """``docs`` with a struct column ``name``: what of the benchmark each text holds.

    Fields: ``n_words``; ``n_hit``, the words inside any window found;
    ``items``, the ids of the items found, sorted as strings; ``spans``, the
    word ranges hit; ``contaminated``, if at least ``at_least_percent`` percent
    of the words are hit.  An item shorter than a window is one window; items
    without words, null texts and null item ids are never found.  With
    ``cut_text`` the spans are also removed from the text.
    """
    sc = docs.sparkSession.sparkContext
    out = docs.withColumn(name, F.lit(None).cast(
        "struct<n_words: bigint, items: array<string>, spans: array<struct<s: bigint, e: bigint>>>"))
    schema = out.schema

    def scan(table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = table.value.search
            for batch in batches:
                before, found = batch.column(name).to_pylist(), []
                texts = batch.column(text).cast(pa.binary())
                for first, step in text_steps(texts):
                    docs_words = [normal_words(t) for t in step]
                    spans, items = defaultdict(list), defaultdict(set)
                    for doc, start, length, own in search(docs_words):
                        spans[doc].append((start, start + length))
                        items[doc].update(own)
                    for k, words in enumerate(docs_words):
                        old = before[first + k] or {"items": [], "spans": []}
                        spans[k] += [(s["s"], s["e"]) for s in old["spans"]]
                        found.append({"n_words": len(words), "items": sorted(items[k].union(old["items"])),
                                      "spans": [{"s": s, "e": e} for s, e in _joined(spans[k])]})
                place = batch.schema.get_field_index(name)
                yield batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))
        return run

    for table in _tables(benchmark, item_id, item_text, window, table_words):
        out = out.mapInArrow(scan(sc.broadcast(table)), schema)
    if cut_text:
        @F.pandas_udf("string")
        def without(texts, spans):
            return texts.combine(spans, lambda t, s: t if t is None or not len(s) else _cut(
                t.encode(), [(x["s"], x["e"]) for x in s]).decode())
        out = out.withColumn(text, without(F.col(text), F.col(name)["spans"]))
    hit = F.aggregate(F.col(name)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["e"] - s["s"])
    out = out.withColumn(name, F.col(name).withField("n_hit", hit))
    return out.withColumn(name, F.col(name).withField("contaminated", (F.col(name)["n_hit"] > 0) & (
        F.col(name)["n_hit"] * 100 >= F.col(name)["n_words"] * at_least_percent)))
