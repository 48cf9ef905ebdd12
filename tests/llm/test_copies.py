"""SimHash groups, components and repeated strings against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from hallscope.llm import repeats, simhash
from hallscope.llm.components import connected_components
from hallscope.llm.repeats import remove_repeats
from hallscope.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, near_links
from hallscope.llm.suffixes import suffix_array

from .rows import SCHEMA, odd_documents


def roots(nodes, links):
    """Smallest member of each node's component."""
    above = {n: n for n in nodes}

    def top(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(k, k + 1) for k in range(400, 440)]
    links += [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()}
    want = roots({n for x in links[:-1] for n in x}, links[:-1])
    assert got == {n: r for n, r in want.items() if n != r}


def test_fingerprint_bits():
    text = "One two  three\tfour FIVE"
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in (b"one two three", b"two three four", b"three four five")]
    assert fingerprint(text.encode()) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_what_is_near(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(150)}
    crowd = rng.getrandbits(64)  # many near copies of one text: over any bucket's limit for small distances
    prints |= {crowd ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) % (1 << 64) for _ in range(250)}
    prints |= {p ^ 1 << rng.randrange(64) for p in list(prints)[:100]}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"), distance).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in links)
    assert roots(signed, links) == roots(signed, near)


def test_probes_into_a_crowd_find_it(spark, monkeypatch):
    low = list(range(32))
    monkeypatch.setattr(simhash, "plan_search", lambda *_: ([low, [b + 32 for b in low]], [1, 0]))
    rng = random.Random(8)
    crowd = [rng.getrandbits(32) << 32 | 12345 for _ in range(100)]  # one value in the low half
    beside = [p ^ 1 << rng.randrange(32) ^ 1 << rng.randrange(32, 64) for p in crowd[:40]]  # one bit off in either half
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in {*crowd, *beside})
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 2).collect()]
    assert len(near) >= 40 and roots(signed, links) == roots(signed, near)


def test_groups_and_one_of_each(spark):
    rows = odd_documents() + [(None, "word", "en", "a", 4), (7, odd_documents()[7][1], "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    by_text = {t: fingerprint((t or "").encode()) for _, t, *_ in rows}
    prints = sorted(set(by_text.values()))
    of = roots(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])
    smallest = {}
    for doc_id, text, *_ in rows:
        root = of[by_text[text]]
        smallest[root] = min(x for x in (smallest.get(root), doc_id) if x is not None)
    assert {(r.id, r.component) for r in got} == {(i, smallest[of[by_text[t]]]) for i, t, *_ in rows}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(smallest.values())


def test_suffix_array():
    rng = random.Random(5)
    for _ in range(2000):
        text = bytes(rng.choice(b"abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(20)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("group", [1000, 1])
def test_repeated_strings_go(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)  # 1: every anchor counts as crowded
    length, rows = 100, odd_documents(9)
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).collect()}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen, twice = set(), set()
    for text in texts.values():
        for s in range(len(text) - length + 1):
            (twice if text[s:s + length] in seen else seen).add(text[s:s + length])
    assert twice
    for doc_id, text in texts.items():
        hit = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if text[s:s + length] in twice:
                hit[s:s + length] = b"\1" * length
        own = got[doc_id]
        assert bytes(own.text) == bytes(b for b, h in zip(text, hit) if not h)
        spans = len([x for x in bytes(hit).split(b"\0") if x])
        assert tuple(own.repeats) == (len(text), sum(hit), spans)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(none).count() == remove_repeats(none).count() == drop_near_duplicates(none).count() == 0
