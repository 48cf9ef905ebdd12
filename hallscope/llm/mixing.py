"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots.  Slot k takes the point k * golden ratio (mod 1),
which falls into one source's part of the cumulative weights, so every
stretch of the mix holds each source in proportion.  Each source's documents
are shuffled, laid end to end and cut into blocks of equally many words; the
j-th slot of a source gets its j-th block, starting again after the last.
Where the points give a source a slot too many, it goes to one that lacks it.

Only ids and word counts are sorted and joined, never texts.  A source that
holds a third of all documents is dealt over :data:`BUCKETS` pieces of its
shuffled order, whose sums are then added up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallscope.llm.columns import matched, word_count

WEIGHTS = (3, 1, 2)
GOLDEN = (math.sqrt(5) - 1) / 2
#: Pieces of each source's shuffled order that are summed on their own.
BUCKETS = 4096
#: Blocks of a source at least, as far as it has words, so that whole blocks can meet its target.
LEAST_BLOCKS = 100
#: Slots that are ranked together.
CHUNK = 1 << 16
#: Cells of the unit interval, to look a point's source up by equality.
CELLS = 4096

_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """``(source_no, source, source_size, target)`` from rows of ``source`` and ``size``.

    Sources in order of their names (null last) get the weights in turn and
    share ``share`` times all words.  A target stops at ``max_repeats`` times
    its source's size; what is above is shared again by weight.  The windows
    here see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * max_repeats
    w = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("source_no", F.row_number().over(by_name) - 1)
         .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)).cast("double")))
    filling = Window.orderBy(cap / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    # The sources that fill up first are full; what is left, over the weights still open, is the common level.
    left = total - F.coalesce(F.sum(cap).over(filling.rowsBetween(*_BEFORE)), F.lit(0))
    open_weights = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (w.withColumn("level", left / open_weights)
            .withColumn("level", F.max("level").over(everything))
            .select("source_no", "source", "source_size",
                    F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _schedule(targets: DataFrame) -> DataFrame:
    """``(slot, source_no, block)``: which block each slot of the mix takes."""
    by_no = Window.orderBy("source_no")
    parts = (targets.where("source_size > 0")
             .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
             .withColumn("due", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint"))
             .where("due > 0")
             .withColumn("all", F.sum("due").over(Window.partitionBy()))
             .withColumn("low", F.coalesce(F.sum("due").over(by_no.rowsBetween(*_BEFORE)), F.lit(0)) / F.col("all"))
             .withColumn("high", F.coalesce(F.lead("low").over(by_no), F.lit(1.0))))
    n_slots = parts.agg(F.sum("due")).first()[0] or 0
    cells = parts.select("source_no", "blocks", "due", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    point = (F.col("slot") + 0.5) * GOLDEN
    slots = (targets.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("point", point - F.floor(point))
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(cells, "cell").where("low <= point AND point < high")
             .select("slot", "source_no", "blocks", "due", F.expr(f"slot div {CHUNK}").alias("chunk")))
    earlier = (slots.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("earlier", F.coalesce(F.sum("n").over(
                   Window.partitionBy("source_no").orderBy("chunk").rowsBetween(*_BEFORE)), F.lit(0)))
               .drop("n"))
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = slots.join(earlier, ["source_no", "chunk"]).withColumn("rank", rank).checkpoint()
    # The points miss a source's number of slots by a few at most, so these windows see a few rows per source.
    spare = ranked.where("rank >= due").select("slot", F.row_number().over(Window.orderBy("slot")).alias("k"))
    given = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    lacking = (parts.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < due")
               .select("source_no", "blocks", F.explode(F.sequence("given", F.col("due") - 1)).alias("rank"))
               .withColumn("k", F.row_number().over(Window.orderBy("rank", "source_no"))))
    columns = ["slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block")]
    return ranked.where("rank < due").select(*columns).union(spare.join(lacking, "k").select(*columns))


def _pieces(sized: DataFrame) -> DataFrame:
    """Each document's part in the blocks of its source's shuffled word stream."""
    bucket = F.pmod(F.col("order"), F.lit(BUCKETS))
    rows = sized.where("size > 0").withColumn("order", F.xxhash64("id", F.lit("mix"))).withColumn("bucket", bucket)
    starts = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(
                  Window.partitionBy("source_no").orderBy("bucket").rowsBetween(*_BEFORE)), F.lit(0)))
              .drop("n"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "id", "size", "row").rowsBetween(*_BEFORE)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["source_no", "bucket"])
            .withColumn("start", F.col("start") + F.col("inside"))
            .withColumn("block", F.explode(F.sequence(F.expr("start div length"), F.expr("(start + size - 1) div length"))))
            .withColumn("first_word", F.greatest(F.col("block") * F.col("length") - F.col("start"), F.lit(0)))
            .withColumn("n_words", F.least((F.col("block") + 1) * F.col("length") - F.col("start"), F.col("size")) - F.col("first_word"))
            .select("row", "source_no", "block", "first_word", "n_words"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                max_repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs``; returns ``(documents, schedule)``.

    * ``documents``: one line per row of ``docs``: ``row``, ``id``, ``version``
      (a hash of the text), ``source``, ``size`` in words, ``source_size`` and
      the source's ``target`` in words.
    * ``schedule``: one line per piece of the mix: ``slot``, ``row``,
      ``first_word`` and ``n_words`` of the document that the slot takes.

    Blocks lengthen as the square root of the corpus, so a larger mix has both
    more slots and more words in each; a small source has shorter ones.  Null or empty texts have no words and
    are never taken; a null source is a source.  Rows that repeat an id are
    mixed each on its own.  The same rows give the same mix again.
    """
    sized = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                        F.xxhash64(text).alias("version"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size")).checkpoint()
    block = round(math.sqrt(sized.agg(F.sum("size")).first()[0] or 0) / 8)
    length = F.greatest(F.lit(1), F.least(F.lit(block), F.expr(f"source_size div {LEAST_BLOCKS}")))
    targets = source_targets(sized, weights, share, max_repeats).withColumn("length", length).checkpoint()
    known = sized.withColumnRenamed("source", "s").join(
        F.broadcast(targets), F.col("s").eqNullSafe(F.col("source"))).drop("s")
    schedule = (_pieces(known).join(_schedule(targets), ["source_no", "block"])
                .select("slot", "row", "first_word", "n_words"))
    return known.drop("source_no", "length"), schedule


def taken_words(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words the mix takes of each, repeats counted."""
    taken = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents that the mix takes, each once, with where it goes.

    ``taken`` counts the words taken, repeats included; ``pieces`` lists
    ``(slot, first_word, n_words)`` in the order of the mix.  Documents that
    no slot takes are left out.  Rows that repeat both id and text share the
    pieces of one of them.  ``options`` are those of :func:`mix_sources`.
    """
    documents, schedule = mix_sources(docs, doc_id, text, source, **options)
    pieces = (schedule.groupBy("row").agg(F.sum("n_words").alias("taken"), F.array_sort(
        F.collect_list(F.struct("slot", "first_word", "n_words"))).alias("pieces")))
    plan = documents.join(pieces, "row").groupBy("id", "version").agg(F.max(F.struct("taken", "pieces")).alias("mix"))
    return matched(docs.drop("taken", "pieces"), plan, doc_id, text, "inner").select("row.*", "found.mix.taken", "found.mix.pieces")
