"""Tokens, periodic runs and importance draws against plain versions of their rules."""

from __future__ import annotations

import json
import math
import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hallscope.llm import importance
from hallscope.llm.bpe import Automaton, decode_tokens, encode_texts, tokenizer_text
from hallscope.llm.importance import draw_best, importance_scores, resample
from hallscope.llm.periods import collapse_runs

from .rows import SCHEMA, odd_documents

#: Pieces of made-up, deliberately untidy text.
PIECES = ["ab", "aeio snt", "    \n\t", "-=_.", "0123", "éüñß", "<|endoftext|>'s're", "漢字かな", "😀🎉\x1c\x85　", "aaaa"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def untidy(n: int, length: int = 60) -> list[str]:
    rng = random.Random(n)
    return ["".join(rng.choice(rng.choice(PIECES)) for _ in range(rng.randrange(length))) + "<|endoftext|>" * (k % 9 == 0) for k in range(n)]


def test_automaton_spells_what_merging_gives(library):
    encode = Automaton(tokenizer_text()).encoder()
    texts = untidy(3000) + ["a" * 5000, " " * 5000, "漢字" * 3000, "-" * 4000]
    assert [np.frombuffer(encode(t), np.int32).tolist() for t in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_merges_in_an_automaton_of_few_tokens():
    """Random merges over three letters, where tokens overlap a lot, against merging step by step."""
    spec = json.loads(tokenizer_text())
    letters = {t: n for t, n in spec["model"]["vocab"].items() if len(t) == 1}
    rng = random.Random(2)
    for _ in range(60):
        tokens, merges, vocabulary = list("abc"), [], dict(letters)
        while len(merges) < 12:
            a, b = rng.choice(tokens), rng.choice(tokens)
            if a + b not in vocabulary:
                vocabulary[a + b] = 1000 + len(merges)
                tokens.append(a + b)
                merges.append([a, b])
        spec["model"] |= {"vocab": vocabulary, "merges": merges}
        automaton, number = Automaton(json.dumps(spec)), vocabulary
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 14)))
            parts = list(word)
            while any([a, b] in merges for a, b in zip(parts, parts[1:])):
                first = min(merges.index([a, b]) for a, b in zip(parts, parts[1:]) if [a, b] in merges)
                k = next(k for k in range(len(parts)) if parts[k:k + 2] == merges[first])
                parts[k:k + 2] = ["".join(merges[first])]
            assert automaton.encode_word(word.encode()) == [number[p] for p in parts], (merges, word)


def test_texts_come_back(spark, library):
    rows = odd_documents() + [(900 + k, t, None, None, 0) for k, t in enumerate(untidy(50))] + [(None, "word", None, None, 0)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("token_ids", F.lit("replaced"))
    out = decode_tokens(encode_texts(docs, tokenizer_text()), tokenizer_text()).collect()
    assert [r.token_ids for r in out] == [library.encode(t or "", add_special_tokens=False).ids for _, t, *_ in rows]
    assert [(r.doc_id, r.decoded, r.source) for r in out] == [(i, t or "", s) for i, t, _, s, _ in rows]
    odd = spark.createDataFrame([([0, 99999, None, 50256],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in decode_tokens(odd, tokenizer_text()).collect()] == ["!<|endoftext|>", ""]
    assert encode_texts(docs.limit(0), tokenizer_text()).count() == 0


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` by comparing the words for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(12, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_words(spark):
    rng = random.Random(6)
    rows = [r for r in odd_documents() if len(r[1] or "") < 20_000]
    for k in range(400):
        words: list[str] = []
        while rng.random() < 0.8:
            part = [rng.choice("abcdefgh"[:rng.randrange(1, 8)]) for _ in range(rng.randrange(1, rng.choice((4, 20, 70))))]
            words += part * rng.randrange(1, 5) + part[:rng.randrange(len(part))]
        rows.append((k % 300, " ".join(words), "en", "b", k))  # some ids repeat
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], SCHEMA + ", row bigint").withColumn("tile", F.lit("kept"))
    got = {r.row: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows) and {r.tile for r in got.values()} == {"kept"}
    for n, (doc_id, text, *_) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[n].doc_id == doc_id and list(map(tuple, got[n].runs)) == runs
        assert got[n].text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_by_importance(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "LAST", 3)
    monkeypatch.setattr(importance, "CHUNK", 7)
    rows = odd_documents(4) * 2 + [(None, odd_documents()[5][1], "en", "a", 1)]
    target = [("a green house under the river", 1), (None, 2), ("ask north of the window", 3)]
    docs, buckets = spark.createDataFrame(rows, SCHEMA), 50

    def held(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    all_held = [b for _, t, *_ in rows for b in held(t)[1]]
    wanted = [b for t, _ in target for b in held(t)[1]]
    gains = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(all_held) + buckets) / ((all_held.count(b) + 1) * (len(wanted) + buckets))))
             for b in range(buckets)]
    want = []
    for doc_id, text, *_ in rows:
        n, own = held(text)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in own)
        want.append((doc_id, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((-s, i is None, i or 0) for i, n, _, _, s in want if n >= 20)
    scores = importance_scores(docs, spark.createDataFrame(target, "text string, item_id int"), longest=longest, buckets=buckets)
    got = draw_best(scores, percent=40).collect()
    assert sorted(((r.id, r.n_words, r.n_features, r.weight, r.score) for r in got), key=str) == sorted(want, key=str)
    drawn = sorted((r.rank, (-r.score, r.id is None, r.id or 0)) for r in got if r["rank"])
    assert drawn == list(enumerate(fit[:len(fit) * 40 // 100], 1))


def test_documents_drawn_keep_their_columns(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumn("_id", F.lit(1)).withColumn("version", F.lit("v"))
    target = spark.createDataFrame([("the river",)], "text string")
    out = resample(docs, target, percent=50)
    assert out.columns == [*docs.columns, "rank"]
    got = {r.doc_id: r for r in out.collect()}
    assert got and all(r.version == "v" and r.text == odd_documents()[i][1] for i, r in got.items())
    assert resample(docs.limit(0), target).count() == draw_best(importance_scores(docs.limit(0), target)).count() == 0
