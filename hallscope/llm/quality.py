"""Quality rules: a threshold table compiled into one projection.

Every measure of a text is a native expression, so the rules run where the
text is read: no shuffle, no function outside the JVM.  The limits are loose
on purpose; they catch texts that are mostly symbols, tables of tokens or the
same lines again and again, and leave ordinary prose alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallscope.llm.columns import SPACE_CLASS, let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "be", "on", "by", "this", "are",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "des", "ein", "eine", "zu", "nicht", "auf", "für", "sich",
    "le", "la", "les", "et", "un", "une", "du", "en", "que", "qui", "dans", "pour", "par", "sur", "au", "avec", "pas",
    "el", "los", "las", "de", "y", "se", "por", "con", "para", "no", "su", "al", "lo", "como", "del",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``share`` (a ratio of :func:`ratios`) is within the limits."""

    share: str
    at_least: float | None = None
    at_most: float | None = None


#: Limits every text must pass beside the base check.
RULES = (
    Rule("chars_per_word", at_least=2.0, at_most=20.0),
    Rule("symbols_per_word", at_most=0.5),
    Rule("stop_word_share", at_least=0.02),
    Rule("duplicate_line_share", at_most=0.5),
)


def _repeat_words(word_hashes: Column) -> Column:
    """Words inside windows of :data:`WINDOW` words found twice or more."""
    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        def union_length(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

        repeats = let(let(ranked, starts), union_length)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(repeats)

    n = F.size(word_hashes)
    windows = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(word_hashes, i, WINDOW)))
    return F.when(n <= WINDOW, F.lit(0).cast("bigint")).otherwise(let(windows, covered))


def measures(text: Column) -> Column:
    """Struct of counts over one text; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    stop = F.array(*[F.xxhash64(F.lit(w)) for w in STOP_WORDS])

    def count(hashes: Column) -> Column:
        return F.struct(
            F.size(hashes).cast("bigint").alias("n_words"),
            F.length(F.regexp_replace(whole, SPACE_CLASS + "+", "")).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
            _repeat_words(hashes).alias("n_repeat_words"),
            F.size(F.filter(hashes, lambda h: F.array_contains(stop, h))).cast("bigint").alias("n_stop_words"),
        )

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), count)


def ratios(m: Column) -> dict[str, Column]:
    """The shares that rules can limit, from :func:`measures`."""
    n_words = F.greatest(m["n_words"], F.lit(1))
    return {
        "chars_per_word": m["word_chars"] / n_words,
        "symbols_per_word": m["n_symbols"] / n_words,
        "stop_word_share": m["n_stop_words"] / n_words,
        "duplicate_line_share": m["lines"]["dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
    }


def compile_rules(rules: tuple[Rule, ...], m: Column) -> Column:
    """One boolean expression: every limit of the table holds."""
    shares = ratios(m)
    limits = [shares[r.share] >= r.at_least for r in rules if r.at_least is not None]
    limits += [shares[r.share] <= r.at_most for r in rules if r.at_most is not None]
    return reduce(lambda a, b: a & b, limits, F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  min_words: int = 20, max_repeat_percent: int = 30, name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the counts, ``base_failed`` and ``kept``.

    The base check fails texts under ``min_words`` words and texts of which
    over ``max_repeat_percent`` percent of the words lie in repeated windows.
    A null text has no words and fails.  All columns of ``docs`` stay; a
    column already called ``name`` is replaced.
    """
    judged = docs.withColumn(name, measures(F.col(text)))
    m = F.col(name)
    base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return judged.withColumn(name, F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        m["n_stop_words"].alias("n_stop_words"), base_failed.alias("base_failed"),
        (~base_failed & compile_rules(rules, m)).alias("kept")))
