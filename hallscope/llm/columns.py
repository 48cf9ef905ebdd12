"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: the blank and the control characters from tab to carriage return.
SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The white-space separated words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


def matched(docs: DataFrame, found: DataFrame, doc_id: str, text: str, how: str = "left") -> DataFrame:
    """``docs`` as the struct column ``row``, beside the row of ``found`` for the same document as ``found``.

    ``found`` names documents by ``id`` and ``version``, a hash of the text,
    each pair once.  As the columns of ``docs`` stay inside their struct, no
    name can clash.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("of"), F.xxhash64(text).alias("version"))
    marks = found.select(F.struct("*").alias("found"))
    same = F.col("of").eqNullSafe(F.col("found.id")) & (F.col("version") == F.col("found.version"))
    return rows.join(marks, same, how).select("row", "found")
