"""Removal of long byte strings that occur more than once in a corpus.

1. *Anchors.*  In every window of ``length`` bytes the smallest hash of a short
   run is the window's anchor.  Equal windows have equal anchors, so a window
   needs to be compared only under its own anchor.  The windows that follow
   each other under one anchor are a stretch: one row with the anchor, a hash
   of the stretch and its place.
2. *Equal stretches* repeat as a whole.  They are found by counting hashes;
   exact copies and the inside of shared passages end here, without their text.
3. *Edges.*  Where an anchor has different stretches, a shared passage begins
   or ends.  One text of each such stretch is fetched, cut down to windows that
   can repeat, and the suffixes of what is left are sorted (:mod:`.suffixes`);
   equal windows are then neighbours.
   Texts are compressed before they are shuffled.
4. An anchor with very many different stretches would crowd one task.  Its
   windows are dealt out by their own hashes and counted instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hallscope.llm.suffixes import suffix_array

RUN = 32  # bytes hashed for an anchor; a power of two
#: Windows in a stretch at most; longer ones occur in periodic text and are split.
STRETCH = 512
#: Different stretches of one anchor that are sorted in one task.
GROUP = 1000

_ODD = 0x9E3779B97F4A7C15


def _rolled(text: np.ndarray, run: int) -> np.ndarray:
    """Hash of each run of bytes whose length is a power of two."""
    hashes, base, k = text.astype(np.uint64) + np.uint64(1), _ODD, 1
    while k < run and len(hashes) > k:
        hashes = hashes[:-k] * np.uint64(base) + hashes[k:]
        base, k = base * base % (1 << 64), 2 * k
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, best: np.ufunc, rest: int) -> np.ndarray:
    """The best value of each ``width`` neighbours, from the bests of blocks to either side."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, rest, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n - width + 1], ahead[width - 1:n])


def stretches(text: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """``(anchor, hash, first window, windows, folded)`` for each stretch of a text.

    ``folded`` tells that the anchor occurs twice within reach, so that
    windows of the stretch may repeat inside it.
    """
    if len(text) < length:
        return []
    hashes = _rolled(np.frombuffer(text, np.uint8), RUN)
    reach = length - RUN + 1
    anchors = _sliding(hashes, reach, np.minimum, (1 << 64) - 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    ends = np.append(starts[1:], len(anchors))
    # A run is an anchor if it equals the largest anchor among the windows around it.
    around = np.concatenate([np.zeros(reach - 1, np.uint64), anchors, np.zeros(reach - 1, np.uint64)])
    places = np.flatnonzero(_sliding(around, reach, np.maximum, 0) == hashes)
    again = set()
    if len(places) != len(starts):
        values, times = np.unique(hashes[places], return_counts=True)
        again = set(values[times > 1].tolist())
    out = []
    for anchor, start, end in zip(anchors[starts].tolist(), starts.tolist(), ends.tolist()):
        for first in range(start, end, STRETCH):
            last = min(first + STRETCH, end)
            out.append((anchor, xxhash.xxh3_64_intdigest(text[first:last - 1 + length]), first, last - first, anchor in again))
    return out


def _window_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash of each window of ``length`` bytes, from the hashes of two overlapping runs."""
    run = 1 << (length.bit_length() - 1)
    hashes = _rolled(np.frombuffer(text, np.uint8), run)
    n = len(text) - length + 1
    return hashes[:n] * np.uint64(_ODD) + hashes[length - run:length - run + n]


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_windows(texts: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each ``(text, times it occurs)``, the runs of windows that occur more than once among all."""
    hashes = [_window_hashes(t, length) for t, _ in texts]
    _, at, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    may = times[at] > 1
    # What may repeat, each different piece once, with where it stands.
    pieces: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    offset = 0
    for k, (text, _) in enumerate(texts):
        own = may[offset:offset + len(hashes[k])]
        offset += len(own)
        for start, end in _runs(own):
            pieces[text[start:end - 1 + length]].append((k, start))
    # A piece that stands in two texts repeats as a whole; of the others, the suffixes tell.
    whole = {p: sum(texts[k][1] for k, _ in places) > 1 for p, places in pieces.items()}
    marked = np.zeros(0, bool)
    if not all(whole.values()):
        joined = b"".join(pieces)
        is_window, offset = np.zeros(len(joined), bool), 0
        for piece in pieces:
            is_window[offset:offset + len(piece) - length + 1] = True
            offset += len(piece)
        marked, last, last_text = np.zeros(len(joined), bool), -1, b""
        for start in suffix_array(joined):
            if is_window[start]:
                text = joined[start:start + length]
                if text == last_text:
                    marked[last] = marked[start] = True
                last, last_text = start, text
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    offset = 0
    for piece, places in pieces.items():
        windows = len(piece) - length + 1
        runs = [(0, windows)] if whole[piece] else _runs(marked[offset:offset + windows])
        offset += len(piece)
        for k, start in places:
            found[k] += [(start + a, start + b) for a, b in runs]
    return found


def _signed(values: list[int]) -> list[int]:
    return [v - (1 << 64) if v >> 63 else v for v in values]


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    press = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: press(t or b""))


def _with_packed_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_version``, a hash of the text, and the text compressed (null as empty)."""
    return docs.withColumn("_version", F.xxhash64(text)).withColumn(text, _packed(F.col(text).cast("binary")))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``(id, version, first, windows)``: windows of each text that occur elsewhere too.

    Windows are counted by their first byte in UTF-8.  ``version`` is a hash
    of the text; rows that repeat both id and text are copies of each other.
    """
    whole = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).cast("binary").alias("text"))
    kind = whole.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners = [], []
            for k, value in enumerate(batch.column("text")):
                own = stretches(value.as_py() or b"", length)
                rows += own
                owners += [k] * len(own)
                if len(rows) >= 100_000 or k == len(batch) - 1:
                    anchors, hashes, firsts, windows, folded = map(list, zip(*rows)) if rows else ([],) * 5
                    of = batch.select(["id", "version"]).take(pa.array(owners, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*of.columns, pa.array(_signed(anchors), pa.int64()), pa.array(_signed(hashes), pa.int64()),
                         pa.array(firsts, pa.int64()), pa.array(windows, pa.int64()), pa.array(folded, pa.bool_())],
                        ["id", "version", "anchor", "hash", "first", "windows", "folded"])
                    rows, owners = [], []

    placed = whole.mapInArrow(scan, f"id {kind}, version bigint, anchor bigint, hash bigint, first bigint, windows bigint, folded boolean").checkpoint()
    # Most anchors occur once and end here.
    again = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.bool_or("folded").alias("folded")).where("n > 1 OR folded")
    placed = placed.join(again.select("anchor"), "anchor", "left_semi").checkpoint()
    one = F.min(F.struct("id", "version", "first", "windows", "folded")).alias("one")
    different = placed.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("copies"), one)
    mixed = (different.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches"), F.bool_or("one.folded").alias("folded"))
             .where("stretches > 1 OR folded").select("anchor", "stretches"))
    equal = (placed.join(different.where("copies > 1").select("anchor", "hash"), ["anchor", "hash"])
             .select("id", "version", "first", "windows"))

    # One text of each different stretch that has to be looked into.
    wanted = (different.join(mixed, "anchor").select("anchor", "stretches", "copies", "one.*")
              .groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "stretches", "copies", "first", "windows")).alias("wanted")))
    packed = _with_packed_text(docs, text)
    fetched = (packed.join(wanted, packed[doc_id].eqNullSafe(wanted["id"]) & (packed["_version"] == wanted["version"]))
               .select("id", "version", F.col(text).alias("text"), "wanted"))

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row, (packed_text, own) in enumerate(zip(batch.column("text"), batch.column("wanted").to_pylist())):
                whole_text = unpack(packed_text.as_py())
                of = batch.select(["id", "version"]).take(pa.array([row] * len(own)))
                parts = [pa.array([w[c] for w in own], pa.int64()) for c in ("anchor", "stretches", "copies", "first")]
                texts = [whole_text[w["first"]:w["first"] + w["windows"] - 1 + length] for w in own]
                yield pa.RecordBatch.from_arrays([*of.columns, *parts, pa.array(texts, pa.binary())],
                                                 ["id", "version", "anchor", "stretches", "copies", "first", "text"])

    texts = fetched.mapInArrow(slice_texts, f"id {kind}, version bigint, anchor bigint, stretches bigint, copies bigint, first bigint, text binary").checkpoint()

    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = repeated_windows([(r["text"], r["copies"]) for r in group], length)
            spans = [(r["id"], r["version"], r["first"] + a, b - a) for r, own in zip(group, found) if r["copies"] == 1 for a, b in own]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, s)) for s in spans], schema)

        group: list[dict] = []
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("id"), ("version", pa.int64()), ("first", pa.int64()), ("windows", pa.int64())])
            for row in batch.to_pylist():
                if group and row["anchor"] != group[0]["anchor"]:
                    yield flush()
                    group = []
                group.append(row)
        if group:
            yield flush()

    spans = f"id {kind}, version bigint, first bigint, windows bigint"
    edges = (texts.where(F.col("stretches") <= GROUP).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(sort_groups, spans))

    def deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in enumerate(batch.column("text")):
                hashes = _window_hashes(value.as_py(), length).view(np.int64)
                of = batch.select(["id", "version", "copies"]).take(pa.array(np.full(len(hashes), row)))
                first = batch.column("first")[row].as_py() + np.arange(len(hashes))
                yield pa.RecordBatch.from_arrays([*of.columns, pa.array(first), pa.array(hashes)], ["id", "version", "copies", "first", "window"])

    dealt = texts.where(F.col("stretches") > GROUP).mapInArrow(deal_out, f"id {kind}, version bigint, copies bigint, first bigint, window bigint")
    often = dealt.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    crowded = dealt.where("copies = 1").join(often, "window").select("id", "version", "first", F.lit(1).cast("bigint").alias("windows"))
    return equal.union(edges).union(crowded)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, name: str = "repeats") -> DataFrame:
    """``docs`` without any byte of a ``length``-byte string that starts anywhere else too.

    All occurrences go, the first included; strings never cross documents and
    are judged on the texts as given.  ``text`` becomes binary, since a cut may
    fall inside a character; null counts as empty.  The struct column ``name``
    has ``n_bytes`` before, ``n_removed`` and ``n_spans``.
    """
    marks = (repeated_spans(docs, doc_id, text, length).groupBy("id", "version")
             .agg(F.collect_set(F.struct("first", "windows")).alias("spans"))
             .select(F.col("id").alias("_id"), F.col("version").alias("_of"), F.col("spans").alias("_spans")))
    rest = [c for c in docs.columns if c not in (text, name)]
    packed = _with_packed_text(docs, text)
    joined = (packed.join(marks, packed[doc_id].eqNullSafe(marks["_id"]) & (packed["_version"] == marks["_of"]), "left")
              .select(*[packed[c] for c in rest], packed[text], "_spans"))
    kind = pa.struct([(c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")])
    schema = joined.drop("_spans").withColumn(name, F.lit(None).cast("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint>")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts, counts = [], []
            for value, spans in zip(batch.column(text), batch.column("_spans")):
                old, kept, last, removed, n = unpack(value.as_py()), [], 0, 0, 0
                for first, end in sorted((s["first"], s["first"] + s["windows"] - 1 + length) for s in spans.as_py() or ()):
                    if first > last or not n:
                        kept.append(old[last:first])
                        n += 1
                        last = first
                    removed += max(end - last, 0)
                    last = max(end, last)
                texts.append(b"".join([*kept, old[last:]]))
                counts.append({"n_bytes": len(old), "n_removed": removed, "n_spans": n})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.binary()), pa.array(counts, kind)], [*rest, text, name])

    return joined.mapInArrow(cut, schema)
