"""Drawing the documents that are most like a target, by importance weights.

Every run of words is a feature and falls into one of a fixed number of
buckets.  A bucket's gain tells how much more often the target has it than the
documents do; a document's weight is the sum over its features.  With a random
number of the Gumbel kind added to each weight, the highest scores are a draw
without replacement in which better documents are likelier.

The lowest score drawn is found without sorting all documents.  Each task
returns the median of its scores; their median, each counting for as many rows
as it stands for, has at least a quarter of all rows on either side, so each
round settles at least that many.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallscope.llm.batches import text_steps
from hallscope.llm.columns import matched
from hallscope.llm.decontaminate import normal_words
from hallscope.operators.ids import consecutive_ids

#: Scores of which a task takes one median, and tasks at most: both bound what reaches the driver.
CHUNK, TASKS = 1 << 20, 4096
#: So few scores left are read as they are.
LAST = 10_000


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to ``longest`` words, repeats included."""
    hashes = list(map(crc32, words))
    runs = [hashes]
    for n in range(1, longest):
        hashes = [crc32(b" " + word, h) for word, h in zip(words[n:], hashes)]
        runs.append(hashes)
    return np.fromiter(chain.from_iterable(runs), np.int64) % buckets


def count_features(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, step in text_steps(batch.column("text")):
                for value in step:
                    counts += np.bincount(feature_buckets(normal_words(value), longest, buckets), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    found = (docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
                      longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(id, version, n_words, n_features, weight, score)`` of each row of ``docs``.

    The random part of the score depends on ``seed`` and the id alone, so
    another run draws the same documents.  Words are runs of ASCII letters,
    digits and all characters beyond ASCII, with A-Z lower-cased.  Null and
    empty texts have no features and weight 0; a null id counts as the empty
    text.  ``version`` is a hash of the text.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(count_features(docs, text, longest, buckets), count_features(target, target_text, longest, buckets)))
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).cast("binary").alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, step in text_steps(batch.column("text")):
                for value in step:
                    words = normal_words(value)
                    held = feature_buckets(words, longest, buckets)
                    found.append((len(words), len(held), int(gains.value[held].sum())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, np.array(found, np.int64).reshape(-1, 3).T)],
                                             ["id", "version", "n_words", "n_features", "weight"])

    kind = rows.schema["id"].dataType.simpleString()
    weights = rows.mapInArrow(weigh, f"id {kind}, version bigint, n_words bigint, n_features bigint, weight bigint")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    u = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(u))))


def _place(row: dict) -> tuple:
    """Where a key stands in the order: null ids come last among equal scores."""
    return -row["score"], row["id"] is None, row["id"] if row["id"] is not None else 0, row["row"]


def _at_most(row: dict, kind: str) -> Column:
    """Whether a row of keys stands at or before ``row``."""
    def key(score, own, number):
        return F.struct((-score).alias("a"), own.isNull().alias("b"), own.alias("c"), number.alias("d"))
    return key(F.col("score"), F.col("id"), F.col("row")) <= key(
        F.lit(row["score"]).cast("bigint"), F.lit(row["id"]).cast(kind), F.lit(row["row"]).cast("bigint"))


def nth_key(keys: DataFrame, n: int) -> dict:
    """The ``n``-th row of ``keys`` by score descending, id and row, found by medians of medians."""
    kind = keys.schema["id"].dataType.simpleString()
    order = [("score", "descending"), ("id", "ascending"), ("row", "ascending")]

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def median() -> pa.RecordBatch:
            own = pa.Table.from_batches(held)
            middle = pc.sort_indices(own, order)[(len(own) - 1) // 2].as_py()
            return own.slice(middle, 1).append_column("n", pa.array([len(own)], pa.int64())).combine_chunks().to_batches()[0]

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                yield median()
                held, size = [], 0
        if size:
            yield median()

    left = keys.select("score", "id", "row")
    size = written = left.count()
    while size > LAST:
        found = sorted((r.asDict() for r in left.mapInArrow(medians, f"score bigint, id {kind}, row bigint, n bigint").collect()), key=_place)
        below = np.cumsum([r["n"] for r in found])
        pivot = found[int(np.searchsorted(below, (size + 1) // 2))]
        before = left.where(_at_most(pivot, kind)).count()
        if n <= before:
            left, size = left.where(_at_most(pivot, kind)), before
        else:
            left, size, n = left.where(~_at_most(pivot, kind)), size - before, n - before
        if size < written / 8:  # later rounds then read only what is left
            left, written = left.checkpoint(), size
    return sorted((r.asDict() for r in left.collect()), key=_place)[n - 1]


def draw_best(scores: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scores`` with ``rank``: 1 for the highest score, and so on for ``percent`` of the rows with enough words.

    Rows that are not drawn have a null rank.  Equal scores go to the smaller
    id, a null id last; rows that repeat an id are drawn each on its own.
    """
    keys = scores.withColumn("row", F.monotonically_increasing_id()).checkpoint().coalesce(TASKS)
    fit = keys.where(F.col("n_words") >= least_words)
    n = fit.count() * percent // 100
    rest = keys.withColumn("rank", F.lit(None).cast("bigint"))
    if not n:
        return rest.drop("row")
    drawn = (F.col("n_words") >= least_words) & _at_most(nth_key(fit, n), keys.schema["id"].dataType.simpleString())
    best = keys.where(drawn).withColumn("down", -F.col("score")).withColumn("none", F.col("id").isNull())
    ranked = consecutive_ids(best, ["down", "none", "id", "row"], 0, "rank")
    return rest.where(~drawn).unionByName(ranked.drop("down", "none")).drop("row")


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 10,
             least_words: int = 20, name: str = "rank", **options) -> DataFrame:
    """The documents drawn, with their rank in the column ``name`` (replacing one of that name).

    Rows that repeat both id and text are drawn together, with the best rank
    among them.  ``options`` are those of :func:`importance_scores`.
    """
    ranks = draw_best(importance_scores(docs, target, doc_id, text, **options), percent, least_words)
    best = ranks.where("rank IS NOT NULL").groupBy("id", "version").agg(F.min("rank").alias("rank"))
    return matched(docs.drop(name), best, doc_id, text, "inner").select("row.*", F.col("found.rank").alias(name))
