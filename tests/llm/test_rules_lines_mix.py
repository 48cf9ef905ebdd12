"""Quality rules, line deduplication and source mixing against plain-Python versions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hallscope.llm.lines import drop_repeated_lines
from hallscope.llm.mixing import mix_sources, mixed_documents, taken_words
from hallscope.llm.quality import Rule, judge_quality
from hallscope.llm.simhash import drop_near_duplicates

from .rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def test_quality_counts(docs):
    got = {r.doc_id: r.quality for r in judge_quality(docs).collect()}
    for doc_id, text, *_ in odd_documents():
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        own = got[doc_id]
        assert (own.n_words, own.word_chars, own.n_dup_lines, own.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), text
        assert own.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (own.kept and own.base_failed)


def test_quality_rules_are_a_table(docs):
    strict = judge_quality(docs, rules=(Rule("chars_per_word", at_least=1000.0),), min_words=0)
    assert strict.where("quality.kept").count() == 0
    free = judge_quality(docs, rules=(), min_words=0, max_repeat_percent=100)
    assert free.where("NOT quality.kept").count() == 0


def test_lines_stay_in_their_first_document(docs):
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    first, keys = {}, {}
    for doc_id, text, *_ in odd_documents():
        lines = (text or "").split("\n")
        keys[doc_id] = [(x, x.strip(" \t\n\x0b\x0c\r").translate(LOWER)) for x in lines]
        for _, key in keys[doc_id]:
            first.setdefault(key, doc_id)
    dropped = 0
    for doc_id, lines in keys.items():
        kept = [x for x, key in lines if len(key) < 10 or first[key] == doc_id]
        dropped += len(lines) - len(kept)
        assert (got[doc_id].text or "") == "\n".join(kept)
        assert (got[doc_id].n_lines, got[doc_id].n_dropped) == (len(lines), len(lines) - len(kept))
    assert dropped > 0


def test_lines_of_repeated_and_null_ids(spark):
    line = "a line that is long enough"
    rows = [(1, f"{line}\nx"), (1, f"{line}\nx"), (1, f"other text\n{line}"), (2, f"{line}\ny"), (None, f"z\n{line}")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in got) == sorted([f"{line}\nx", f"{line}\nx", f"other text\n{line}", "y", "z"])


def test_lines_beyond_one_bitmap_word(spark):
    lines = [f"numbered line {k}" for k in range(300)]
    rows = [(1, "\n".join(lines[::3])), (2, "\n".join(lines))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[2] == "\n".join(x for k, x in enumerate(lines) if k % 3)


def test_mix_meets_targets(docs):
    plan, schedule = mix_sources(docs)
    rows = taken_words(plan, schedule).collect()
    assert len(rows) == len(odd_documents())
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(dict((d[0], d[1]) for d in odd_documents())[r.id] or ""))
        assert r.taken <= 2 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6
        assert taken[source] == pytest.approx(target[source], rel=0.05, abs=60)
    again = taken_words(*mix_sources(docs)).collect()
    assert sorted((r.id, r.taken) for r in rows) == sorted((r.id, r.taken) for r in again)


def test_small_sources_meet_their_targets(spark):
    rows = [(k, "word " * 3000, "large") for k in range(200)] + [(1000 + k, "word " * (7 + 9 * k), f"small{k}") for k in range(25)]
    plan, schedule = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    for r in taken_words(plan, schedule).where("source != 'large'").collect():
        assert r.taken == pytest.approx(r.target, rel=0.02, abs=1), r
    assert schedule.agg({"slot": "max"}).first()[0] + 1 == schedule.select("slot").distinct().count()


def test_mixed_documents_name_their_pieces(docs):
    for r in mixed_documents(docs).collect():
        assert r.taken == sum(p.n_words for p in r.pieces) > 0
        assert all(p.first_word + p.n_words <= len(WORD.findall(r.text)) for p in r.pieces)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert judge_quality(none).count() == drop_repeated_lines(none).count() == taken_words(*mix_sources(none)).count() == 0


def test_columns_of_any_name_stay(spark):
    """Names that the operators once used themselves are the user's."""
    names = ("_id", "_of", "_version", "_keep", "id", "version", "row", "found", "bits", "left")
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for out in (drop_repeated_lines(docs), drop_near_duplicates(docs), mixed_documents(docs)):
        assert out.columns[:len(docs.columns)] == docs.columns
        rows = out.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
