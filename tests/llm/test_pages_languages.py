"""Decontamination, languages, page text, URL rules, archives and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import corpus_pipeline
from hallscope.llm.archives import arc_records, convert_arc, read_warc, warc_records, write_warc
from hallscope.llm.decontaminate import find_contamination
from hallscope.llm.language import fit_languages, score_languages
from hallscope.llm.main_text import extract_main_text, main_text
from hallscope.llm.queries import url_verdicts
from hallscope.llm.urls import judge_urls, page_aliases

from .rows import SCHEMA, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_contamination(spark):
    rng = random.Random(2)
    # Made-up test items, some of them planted in the documents below.
    items = [(k, prose(rng, 30)) for k in range(6)] + [(6, "rare short item"), (7, None), (8, "..."), (9, None)]
    rows = odd_documents()[:20] + [(100 + k, f"{prose(rng, 40)}({t})! {prose(rng, 5)}", "en", "a", 0) for k, t in items[:7]]
    docs, tests = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").lower())
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    for table_words in (2_000_000, 100):  # one table, and several
        got = {r.doc_id: r for r in find_contamination(docs, tests, cut_text=True, table_words=table_words).collect()}
        for doc_id, text, *_ in rows:
            words, hit, found = WORD.findall((text or "").lower()), set(), set()
            for length in {len(w) for w in windows}:
                for i in range(len(words) - length + 1):
                    if own := windows.get(tuple(words[i:i + length])):
                        hit.update(range(i, i + length))
                        found |= own
            r = got[doc_id]
            assert (r.hits.n_words, r.hits.n_hit, r.hits["items"]) == (len(words), len(hit), sorted(found))
            assert r.hits.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
            assert WORD.findall((r.text or "").lower()) == [w for i, w in enumerate(words) if i not in hit]


def test_languages_held_out(spark):
    rng = random.Random(4)
    sounds = {"xa": "ka lo mi tan".split(), "xb": "schr ung ber zö".split(), "xc": "ция ово пре на".split()}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))

    known = [(k, text(lang), lang) for k in range(60) for lang in [list(sounds)[k % 3]]] + [(90, None, "xa"), (91, "ka", None)]
    new = [(k, text(lang), lang) for k in range(100, 130) for lang in [list(sounds)[k % 3]]]
    odd = [(200, None, None), (201, "12 -- 3", None), (202, "", None), (203, "qqq wxw " * 30, None)]
    columns = "doc_id bigint, text string, lang string"
    models, limits = fit_languages(spark.createDataFrame(known, columns))
    got = {r.doc_id: r for r in score_languages(spark.createDataFrame(new + odd, columns), models, limits).collect()}
    assert all(got[i].language.lang == lang and got[i].language.score > 0.9 for i, _, lang in new)
    assert [got[i].language.lang for i in (200, 201, 202)] == [None] * 3
    assert got[203].language.rejected and not got[100].language.rejected


def test_rare_languages_are_learned(spark):
    common = [(k, "ka lo mi tan " * 9, "xa") for k in range(30)]
    rare = [(100 + k, f"{chr(0x4E00 + 2 * k)}{chr(0x4E01 + 2 * k)} " * 9, f"r{k:02}") for k in range(30)]  # made-up languages of one document
    models, _ = fit_languages(spark.createDataFrame(common + rare, "doc_id bigint, text string, lang string"))
    assert models.languages == sorted({x for *_, x in common + rare})


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
%s<div id="comments"><p>First!</p></div><form>Search <input></form><footer>&copy; all</footer></body></html>"""
BODY = """<h1>Fish &amp; chips</h1><p>One  <b>bold</b>
 word.<br>Next<p>Short.</p><aside>More</aside><p>""" + "A long closing sentence about the subject. " * 4 + "</p>"
TEXT = "Fish & chips\nOne bold word. Next\nShort.\n" + ("A long closing sentence about the subject. " * 4).strip()


def test_main_text(spark):
    assert main_text(PAGE % f"<article>{BODY}</article>") == TEXT
    assert main_text(PAGE % f"<div class=content>{BODY}</div>") == TEXT
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    rows = [(1, "u", PAGE % f"<article>{BODY}</article>", "old"), (2, None, None, "old")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "u", TEXT), (2, None, "")]


def test_wrapped_articles_stay():
    article, beside = f"<article>{BODY}</article>", '<div class="sidebar"><article>Teaser</article></div>'
    for wrapper in ('<div class="content-sidebar-wrap">%s</div>', '<div id=page class="page has-sidebar">%s</div>', "<form>%s</form>",
                    '<main><div class="widget-area"><form>%s</form></div></main>'):
        assert main_text(PAGE % (wrapper % (article + beside))) == TEXT
    assert main_text(f"<body><form><div>{TEXT[-170:]}</div><div class=promo>Buy</div></form></body>") == TEXT[-170:].strip().replace("\n", " ")
    for closed in ('<div class="comment-list">%s</div>', "<nav>%s</nav>", "<aside>%s</aside>", "<div class=main-menu>%s</div>"):
        assert main_text(closed % article) == ""


def test_unmarked_articles_stay_whole():
    long = "A long sentence about the subject. " * 8
    links = "<ul>" + "<li><a href=/>Other page</a>" * 12 + "</ul>"
    page = f"<div>{links}</div><div><h1>Head</h1><p>Short.</p><p>One.<p>Two.<p>Three.<ul><li>Item</ul><p>{long}</p><h2>End</h2>%s</div><div>{links}</div>"
    assert main_text(page % "<p>a<p>b<p>c<p>d<p>e") == "\n".join(
        ["Head", "Short.", "One.", "Two.", "Three.", "Item", long.strip(), "End", *"abcde"])
    assert main_text(f"<div>{links}</div><div><h1>Head</h1><p>a<p>b<p>c<p>d<div>{long}</div></div>") == f"Head\na\nb\nc\nd\n{long.strip()}"


def test_url_rules_follow_aliases(spark):
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("bad.test", "/ok", "allow"), ("good.test", "/", "allow")],
                                  "host string, path string, verdict string")
    link = '<link href="%s" rel="canonical">'
    pages = [(1, "http://WWW.Bad.test/x?q#f", ""), (2, "http://bad.test/ok/1", ""), (3, "http://notbad.test/", ""),
             (4, "http://alias.test/a", link % "http://bad.test/y"), (5, "http://good.test/b", link % "http://bad.test/y"),
             (6, "http://mixed.test/c", link % "http://good.test/c"), (7, None, None), (8, "no address", ""),
             (9, "http://hop.test/", "<meta http-equiv=refresh content='0; url=http://alias2.test/'>"),
             (10, "http://alias2.test/", link % "http://bad.test/z"), (10, "http://alias2.test/", link % "http://bad.test/z")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules, page_aliases(table)).collect()}
    assert got[1] == ("www.bad.test", "/x", "bad.test/", "block")
    assert got[2] == ("bad.test", "/ok/1", "bad.test/ok", "allow")
    assert got[3][2:] == (None, "allow")
    assert got[5][2:] == ("good.test/", "allow")
    assert got[4][2:] == (None, "allow")  # its group has an explicitly allowed member
    assert got[6][3] == "allow" and got[9][3] == got[10][3] == "block"
    assert got[7] == ("", "", None, "allow") == got[8]


def test_verdict_of_each_rule(spark, tmp_path):
    urls = {"http://a.org/x": ("org/", "allow"), "https://www.Example.org/es/1": ("example.org/es/", "block"),
            "https://example.org/en/12": ("example.org/en/1", "block"), "https://example.org/en/2": ("org/", "allow"),
            "https://shop.com/fr/a": ("com/fr/", "allow"), "https://shop.com/de/a": ("com/de/", "block"),
            "https://shop.com/it/a": (None, "allow")}
    pages = spark.createDataFrame([(k, u, "") for k, u in enumerate(urls)], "page_id bigint, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(urls.values()))


def test_relative_links_are_aliases(spark):
    rules = spark.createDataFrame([("bad.test", "/de/", "block")], "host string, path string, verdict string")
    link = '<link rel="canonical" href="%s">'
    pages = [(1, "http://bad.test/x/1", link % "/de/1"), (2, "http://a.test/2", link % "//bad.test/de/2"),
             (3, "http://bad.test/en/3", "<meta http-equiv=refresh content='0; url=../de/3'>"),
             (4, "http://b.test/4", link % "http&#58;//bad.test/de/4?a=1&amp;b=2"), (5, "http://c.test/5", link % "/de/5"),
             (6, "http://d.test/6", "<base href='//bad.test/de/'>" + link % "6"), (7, "http://e.test/7", link % "http://[x/de/")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    assert ("http://b.test/4", "http://bad.test/de/4?a=1&b=2") in [tuple(r) for r in page_aliases(table).collect()]
    got = {r.page_id for r in judge_urls(table, rules, page_aliases(table)).where("verdict = 'block'").collect()}
    assert got == {1, 2, 3, 4, 6}


def _arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    more = " 200 - - 0 x.arc" if version == 2 else ""
    info = f"{version} 0 test\nURL ...\n".encode()
    out = [f"filedesc://x.arc 0.0.0.0 20010101000000 text/plain{more} {len(info)}\n".encode() + info + b"\n"]
    return b"".join(out + [f"{url} 192.0.2.1 {date} text/html{more} {len(b)}\n".encode() + b + b"\n" for url, date, b in records])


def test_archives_round_trip(spark, tmp_path):
    big, head = bytes(range(256)) * 5, b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    first = [("http://a.test/ 1", "20020101000000", head + big), ("http://b.test/", "20010101000000", head + big)]
    second = [("http://c.test/", "20030101", head + big), ("http://d.test/", "undated", head + b"small"),
              ("http://e.test/", "20030101000000", head + b"small"), ("dns:x", "20030101000000", b"1 line\r\n\r\nmore"),
              ("http://f.test/", "20030101000000", head)]
    files = [("one.arc", _arc(1, first)), ("two.arc", _arc(2, second)), ("none", b"no archive"), ("empty", None)]
    assert [b for _, b in arc_records(_arc(2, second))][1:] == [b for *_, b in second]
    path = str(tmp_path / "warc")
    write_warc(convert_arc(spark.createDataFrame(files, "path string, content binary")), path)
    got = {r.uri: r for r in read_warc(spark, path).collect() if r.type != "warcinfo"}
    payloads = {url: b.removeprefix(head) for url, _, b in first + second}
    assert got.keys() == payloads.keys()
    for url, payload in payloads.items():
        assert (got[url].payload_bytes, got[url].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {u for u, r in got.items() if r.type == "revisit"} == {"http://a.test/ 1", "http://c.test/"}
    assert got["http://c.test/"].refers_to == got["http://b.test/"].record_id
    assert got["dns:x"].type == "resource" and got["http://d.test/"].date is None
    stored = [x for f in os.listdir(path) if f.endswith(".gz") for x in warc_records((tmp_path / "warc" / f).read_bytes())]
    full = next(b for h, b in stored if h["warc-type"] == "response" and h["warc-target-uri"] == "http://b.test/")
    assert full == head + big
    digest = next(h for h, _ in stored if h.get("warc-target-uri") == "dns:x")["warc-payload-digest"]
    assert base64.b32decode(digest.removeprefix("sha1:")) == hashlib.sha1(second[3][2]).digest()


def test_pipeline(spark, tmp_path):
    rows = odd_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, rows[5][1])], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes
    got = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got and got <= {r[0] for r in rows}
    assert 5 not in got  # the benchmark's text


def test_names_about_the_subject_stay():
    page = """<article><h2 id="side-effects">A</h2><section id="related-work">B</section><h2 id="search-results">C</h2>
              <p class="share-price">D</p><div class="share-buttons">no</div><div class="ad">no</div><div id="ad-slot-1">no</div><p>E</p></article>"""
    assert main_text(page).split() == list("ABCDE")


def test_deep_pages_are_read_in_one_pass():
    began = time.monotonic()
    assert main_text("<article>" + "<div>" * 80_000 + "text" + "</b>" * 80_000) == "text"
    assert time.monotonic() - began < 60


def test_items_without_id_are_never_found(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three"), ("b", "two three"), (None, "four")], "item_id string, text string")
    assert find_contamination(docs, items).first().hits["items"] == ["b"]


def test_page_operators_take_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    archives = spark.createDataFrame([], "path string, content binary")
    assert extract_main_text(pages).count() == find_contamination(docs, items).count() == convert_arc(archives).count() == 0
    assert judge_urls(pages.select("page_id", "url"), rules, page_aliases(pages)).count() == 0
