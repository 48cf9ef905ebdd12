"""Periodic runs of words: stretches in which the same words come round again and again.

A run has a smallest period ``q``: words ``q`` apart are equal, over two
periods at least.  Periods are searched by octave (1 to 7, 8 to 15, 16 to 31
and so on), as a run of a long period needs only few places to be looked at:

1. *Tiles.*  Each text is cut into overlapping tiles per octave, with boundaries
   closer together than the shortest repeat of the octave.  Only boundaries
   whose next words return within the octave make a tile.
2. *Boundaries.*  Two Z-functions per boundary tell for every period of the
   octave how far the words before and after it agree with those one period
   later.  Each tile is solved by itself, so a long text spreads over tasks.
   Texts without a tile have no runs and are not moved.
3. *Stitching.*  The pieces meet by document and period; those that touch are
   one run.  A multiple of a run's period gives the same stretch again, of which
   the smallest period stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hallscope.llm.batches import text_steps
from hallscope.llm.columns import unused

#: Words a run has at least.
SHORTEST = 12
#: Boundaries of one tile.
TILE = 16


def octaves(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``(lowest period, end of periods, distance of boundaries, words compared there)`` for texts of ``n`` words.

    Equal words one period apart follow each other for a whole period, and for
    six words at least.  So every run has a boundary with that many of them ahead.
    """
    yield 1, 8, SHORTEST // 2 - 2, 3
    low = 8
    while 2 * low <= n:
        yield low, 2 * low, low - 4, 5
        low *= 2


def agreement(pattern: list[int], text: list[int]) -> list[int]:
    """How many words each suffix of ``text`` shares with the beginning of ``pattern`` (Z-function)."""
    s = [*pattern, None, *text]
    z, left, right = [0] * len(s), 0, 0
    for i in range(1, len(s)):
        k = min(z[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < len(s) and s[k] == s[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z[len(pattern) + 1:]


def boundary_pieces(tile: list[int], at: int, low: int, high: int, step: int, ahead: int) -> Iterator[tuple[int, int, int]]:
    """``(period, first, end)``: stretches around a boundary whose words equal those one period later.

    Pieces look ``step`` words back and ``step + ahead`` forward.  One that ends
    before that and is too short for a run is left out.
    """
    reach = step + ahead
    after = agreement(tile[at:at + reach], tile[at + low:at + high - 1 + reach])
    before = agreement(tile[max(at - step, 0):at][::-1], tile[max(at + low - step, 0):at + high - 1][::-1])
    shift = max(at + high - 1 - len(tile), 0)  # periods that reach beyond the end have no words to compare
    for period in range(low, min(high, low + len(after))):
        forward, place = after[period - low], high - 1 - period - shift
        back = before[place] if 0 <= place < len(before) else 0
        if forward + back >= max(period, SHORTEST - period) or forward == reach or back == step and back:
            yield period, at - back, at + forward


def tiles(split: list[list[bytes]]) -> Iterator[tuple[int, int, int, list[int], np.ndarray]]:
    """``(text, lowest period, first word, boundaries, words as numbers)`` for each tile of split texts that may hold a run."""
    number = defaultdict(count().__next__)
    ends = np.cumsum([len(w) + 1 for w in split])
    codes = np.empty(ends[-1], np.int64)
    for k, (own, end) in enumerate(zip(split, ends.tolist())):
        codes[end - 1 - len(own):end - 1] = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
        codes[end - 1] = -1 - k  # equals no other word
    n, grams = len(codes), {}
    for ahead in (3, 5):
        rolled = np.zeros(max(n - ahead + 1, 0), np.uint64)
        for k in range(ahead if len(rolled) else 0):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(rolled)].astype(np.uint64)
        _, group, times = np.unique(rolled, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[group] > 1)
        grams[ahead] = group, again, np.sort(group[again] * n + again)
    for low, high, step, ahead in octaves(max(map(len, split))):
        group, again, places = grams[ahead]
        at = again[again % step == 0]
        key = group[at] * n
        next_place = np.searchsorted(places, key + at + low)
        found = next_place < len(places)
        found[found] = places[next_place[found]] < (key + np.minimum(at + high, n))[found]
        at = at[found]
        owner = np.searchsorted(ends, at, "right")
        tile = np.stack([owner, at // (step * TILE)])
        cuts = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1
        for own in np.split(at, cuts) if len(at) else ():
            doc = int(np.searchsorted(ends, own[0], "right"))
            start = int(ends[doc]) - 1 - len(split[doc])
            first = max(start, int(own[0]) - step)
            last = min(int(ends[doc]) - 1, int(own[-1]) + high + step + ahead)
            yield doc, low, first - start, (own - first).tolist(), codes[first:last]


#: A tile as it travels: lowest period, first word, boundaries from there, and its words as 32-bit numbers.
_TILE = "struct<low: bigint, first: bigint, at: array<int>, words: binary>"
_TILE_TYPE = pa.struct([("low", pa.int64()), ("first", pa.int64()), ("at", pa.list_(pa.int32())), ("words", pa.binary())])


def _with_tiles(docs: DataFrame, text: str, row: str, tile: str) -> DataFrame:
    """``docs`` with words joined by blanks, and more rows for the tiles.

    A text that has tiles gets a number in ``row``; its tiles follow as rows of
    that number and nothing else.
    """
    fields = [StructField(f.name, f.dataType) for f in docs.schema]
    schema = StructType([*fields, *docs.select(F.lit(None).cast("bigint").alias(row), F.lit(None).cast(_TILE).alias(tile)).schema])
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, step in text_steps(batch.column(text).cast(pa.binary())):
                split = [(t or b"").split() for t in step]
                found = list(tiles(split))
                busy = {own[0] for own in found}
                columns = batch.slice(first, len(step)).columns
                columns[place] = pa.array([b" ".join(w) for w in split], pa.binary()).cast(pa.string())
                numbers = [done + k if k in busy else None for k in range(len(step))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int64()), pa.nulls(len(step), _TILE_TYPE)], schema.fieldNames())
                own_tiles = [{"low": low, "first": start, "at": at, "words": codes.astype(np.int32).tobytes()} for _, low, start, at, codes in found]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(len(found), c.type) for c in columns), pa.array([done + own[0] for own in found], pa.int64()),
                                                  pa.array(own_tiles, _TILE_TYPE)], schema.fieldNames())
                done += len(step)

    return docs.mapInArrow(run, schema)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, period, first, end)``: the pieces of each tile."""
    for batch in batches:
        found: list[tuple[int, int, int, int]] = []
        for own in batch.to_pylist():
            words = np.frombuffer(own["words"], np.int32).tolist()
            plan = next(o for o in octaves(4 * own["low"] + 16) if o[0] == own["low"])
            for at in own["at"]:
                found += [(own["row"], period, own["first"] + a, own["first"] + b) for period, a, b in boundary_pieces(words, at, *plan)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.array(found, np.int64).reshape(-1, 4).T)), ["row", "period", "first", "end"])


def _stitched(pieces: DataFrame) -> DataFrame:
    """``(row, runs)`` from pieces of equal words."""
    behind = Window.partitionBy("row", "period").orderBy("first", "end")
    reached = F.max("end").over(behind.rowsBetween(Window.unboundedPreceding, -1))
    runs = (pieces.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("new").over(behind.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "period", "stretch").agg(F.min("first").alias("start"), F.max("end").alias("end"))
            .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
            .where((F.col("length") >= 2 * F.col("period")) & (F.col("length") >= SHORTEST))
            .groupBy("row", "start", "length").agg(F.min("period").alias("period")))
    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return runs.groupBy("row").agg(F.transform(ordered, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts without the words of runs after their first period."""
    def one(text, own):
        words = text.split(" ")
        edge = np.zeros(len(words) + 1, np.int64)
        for run in own:
            edge[run["start"] + run["period"]] += 1
            edge[run["start"] + run["length"]] -= 1
        return " ".join([w for w, n in zip(words, np.cumsum(edge).tolist()) if not n])

    return texts.combine(runs, one)


def collapse_runs(docs: DataFrame, text: str = "text", name: str = "runs") -> DataFrame:
    """``docs`` with only the first period of every run of words, and the runs in the column ``name``.

    ``name`` is an array of ``(start, length, period)`` in words of the text as
    given, by start and period; it replaces a column of that name.  A run has
    :data:`SHORTEST` words and two periods at least, and is as long as it can
    be.  Words are parted by ASCII white space and joined by one blank; null
    becomes the empty text.  Rows are judged each by itself, so repeated ids
    or rows make no difference.
    """
    columns = [c for c in docs.columns if c != name]
    row, tile = unused(docs, "row", "tile")
    marked = _with_tiles(docs.select(*columns), text, row, tile)
    busy = marked.where(F.col(row).isNotNull()).checkpoint()
    pieces = (busy.where(F.col(tile).isNotNull()).select(F.col(row).alias("row"), f"{tile}.*")
              .repartition("row", "low", "first").mapInArrow(_solve, "row bigint, period bigint, first bigint, end bigint"))
    runs = _stitched(pieces).toDF("of", "found").select(F.struct("of", "found").alias(tile))
    own = busy.where(F.col(tile).isNull()).drop(tile).join(runs, F.col(row) == F.col(f"{tile}.of"), "left")
    found = F.coalesce(F.col(f"{tile}.found"), F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>"))
    own = own.withColumn(name, found).withColumn(text, F.when(F.size(name) > 0, _collapsed(text, name)).otherwise(F.col(text)))
    still = marked.where(F.col(row).isNull()).withColumn(name, F.array().cast(own.schema[name].dataType))
    return still.select(*columns, name).union(own.select(*columns, name))
