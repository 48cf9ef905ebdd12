"""Line deduplication across documents.

Only line hashes travel: they are range-partitioned by hash and sorted by
document and position, so the first document that holds a line is the first
row of its run.  The result per document is a bitmap of the lines to keep,
one bit a line, which is then applied to the text.

A line may occur in a third of all documents.  Its rows are therefore dealt
over :data:`SLICES` slices by document; each slice finds its own first
document, and only the rows of those few documents meet in the second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallscope.llm.columns import SPACE_CHARS, ascii_lower, matched, unused

#: Slices that the rows of one line are dealt over in the first pass.
SLICES = 64


def text_lines(text: Column) -> Column:
    """The lines of a text; null and the empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """``(id, version, keep)`` for each document that loses a line.

    ``keep`` is an array of 64-bit words, lowest bit first; lines beyond its
    end are kept.  ``version`` is a hash of the text, which tells rows with a
    repeated id apart; such rows count as one document.  A null id comes after
    all others.
    """
    key = F.transform(text_lines(F.col(text)), line_key)
    rows = (docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.posexplode(key).alias("pos", "key"))
            .where(F.length("key") >= min_chars)
            .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                    F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("int").alias("slice")))
    order = [F.col("id").asc_nulls_last(), F.col("version"), F.col("pos")]
    streamed = (rows.repartitionByRange("h1", "h2", "slice")
                .sortWithinPartitions("h1", "h2", "slice", *order))

    def later(window) -> Column:
        first = F.first("id").over(window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        return ~F.col("id").eqNullSafe(first)

    # Rows already known to go are dealt out by document; the others of a line meet.
    dropped = (streamed.withColumn("later", later(Window.partitionBy("h1", "h2", "slice")))
               .withColumn("apart", F.when(F.col("later"), F.xxhash64("id")))
               .withColumn("later", F.col("later") | later(Window.partitionBy("h1", "h2", "apart")))
               .where("later"))
    bits = (dropped.groupBy("id", "version", F.expr("pos div 64").cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    found = F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits"))))
    return (bits.groupBy("id", "version").agg(found.alias("found"), F.max("word").alias("last"))
            .select("id", "version", F.transform(F.sequence(F.lit(0), "last"),
                    lambda w: F.coalesce(F.try_element_at("found", w), F.lit(-1).cast("bigint"))).alias("keep")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` with each line kept only in the first document that holds it.

    Lines are compared without surrounding white space and with A-Z lower-cased;
    those under ``min_chars`` characters always stay, and so do repeats inside
    the first document.  ``n_lines`` and ``n_dropped`` are added (replacing
    columns of that name).  A null text counts as one empty line and stays
    null unless lines go.
    """
    bits, left = unused(docs, "bits", "left")
    joined = (matched(docs, keep_bitmaps(docs, doc_id, text, min_chars), doc_id, text)
              .select("row.*", F.col("found.keep").alias(bits)))
    kept = F.filter(text_lines(F.col(text)), lambda _, i: F.coalesce(
        F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True)))
    return (joined.withColumn(left, F.when(F.col(bits).isNotNull(), kept))
            .withColumn("n_lines", F.size(text_lines(F.col(text))).cast("bigint"))
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size(left), F.lit(0)).cast("bigint"))
            .withColumn(text, F.when(F.col(left).isNotNull(), F.array_join(left, "\n")).otherwise(F.col(text)))
            .drop(bits, left))
