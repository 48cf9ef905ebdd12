"""Listing-based planning queries against plain Python loops over the same
links (the collector's page-by-page walk written out directly)."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest

from hallscope.plans import ingest as I
from tests import page_model as M
from tests.conftest import data_root, rows_equal


def _real(d):
    try:
        return dt.date.fromisoformat(d)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    base = os.path.join(data_root(), request.param)
    pages = duckdb.sql(f"SELECT list_page_id, hall_id, page_no, html FROM '{base}/list_pages.parquet'").fetchall()
    links = []  # (lid, hall, page_no, pos, date, href)
    for lid, hall, page_no, html in pages:
        links += [(lid, hall, page_no, pos, d, href) for pos, d, href in M.listing(html)[0]]
    stored = defaultdict(set)
    for hall, d in duckdb.sql(f"SELECT hall_id, date FROM '{base}/daily_summaries.parquet'").fetchall():
        stored[hall].add(d.isoformat())
    latest = {h: max(ds) for h, ds in stored.items()}
    return base, pages, links, stored, latest


def test_incremental_pages(spark, world):
    base, pages, links, stored, _ = world
    want = []
    by_hall = defaultdict(list)
    for lid, hall, page_no, _ in pages:
        by_hall[hall].append((page_no, lid))
    for hall, ps in by_hall.items():
        found_any = False
        for page_no, lid in sorted(ps):
            new = sum(1 for l in links if l[0] == lid and l[4] not in stored[hall])
            if new == 0 and found_any:
                break
            want.append((hall, page_no, lid, new))
            found_any = found_any or new > 0
    rows_equal(I.incremental_pages(spark, base).collect(), want)


def test_new_and_registered_dates(spark, world):
    base, _, links, stored, _ = world
    first, reg = {}, {}
    for lid, hall, page_no, pos, d, href in sorted(links, key=lambda l: (l[1], l[2], l[3])):
        reg[(hall, d)] = d in stored[hall]
        if _real(d) and d not in stored[hall] and (hall, d) not in first:
            first[(hall, d)] = (hall, _real(d), page_no, pos, href)
    rows_equal(I.new_dates(spark, base).collect(), list(first.values()))
    rows_equal(I.registered_dates(spark, base).collect(), [(h, d, r) for (h, d), r in reg.items()])


def test_backfill_recent(spark, world):
    base, _, links, stored, _ = world
    per = defaultdict(list)
    for l in sorted(links, key=lambda l: (l[1], l[2], l[3])):
        per[l[1]].append(l)
    want = {}
    for hall, ls in per.items():
        for lid, _, page_no, pos, d, href in ls[:60]:
            if _real(d) and d not in stored[hall] and (hall, d) not in want:
                want[(hall, d)] = (hall, _real(d), page_no, pos, href)
    rows_equal(I.backfill_recent(spark, base).collect(), list(want.values()))


def test_refresh_target(spark, world):
    base, _, links, _, latest = world
    want = {}
    for lid, hall, page_no, pos, d, href in sorted(links, key=lambda l: (l[1], l[2], l[3])):
        if page_no == 0 and hall in latest and d == latest[hall] and hall not in want:
            want[hall] = (hall, _real(d), pos, href)
    rows_equal(I.refresh_target(spark, base).collect(), list(want.values()))


def test_predict_detail_url(spark, world):
    base, _, links, _, _ = world
    halls = dict(duckdb.sql(f"SELECT hall_id, list_url FROM '{base}/halls.parquet'").fetchall())
    suffix = "%e3%83%87%e3%83%bc%e3%82%bf%e4%b8%80%e8%a6%a7"
    want = {}
    for _, hall, _, _, d, _ in links:
        if hall not in halls or not _real(d):
            continue
        u = halls[hall].rstrip("/")
        url = None
        if u.endswith(suffix):
            seg = u[:-len(suffix)].split("/")[-1]
            origin = "/".join(halls[hall].split("/")[:3])
            url = f"{origin}/{d}-{seg}-data/"
        want[(hall, d)] = (hall, _real(d), url)
    rows_equal(I.predict_detail_url(spark, base).collect(), list(want.values()))


def test_dedupe_last_listed(spark, world):
    base, _, links, _, _ = world
    pages = duckdb.sql(f"SELECT DISTINCT page_id, hall_id, url, fetched_at, html FROM '{base}/detail_pages.parquet'").fetchall()
    good = []
    for page_id, hall, url, fetched, html in pages:
        p = M.detail(html)
        if p["reason"] is None:
            good.append((page_id, hall, url, fetched, p["page_date"]))
    best = {}
    for lid, hall, page_no, pos, d, href in links:
        if not _real(d):
            continue
        for page_id, phall, url, fetched, day in good:
            if phall == hall and url == href:
                k = (page_no, pos, fetched, page_id)
                if (hall, day) not in best or k > best[(hall, day)]:
                    best[(hall, day)] = k
    want = [(h, d, k[3], k[0], k[1]) for (h, d), k in best.items()]
    rows_equal(I.dedupe_last_listed(spark, base).collect(), want)


def test_early_stop_walk_on_random_listings(spark):
    """Random halls (made up for the test): pages without links, repeated
    dates, stored dates anywhere; the walk must equal the page-by-page loop."""
    import random

    from hallscope.operators import listing as L

    rnd = random.Random(11)
    pages, links, stored = [], [], []
    lid = 0
    for hall in range(300):
        days = [dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in range(40)]
        stored += [(hall, d) for d in days if rnd.random() < 0.5]
        for page_no in range(rnd.randint(0, 6)):
            lid += 1
            pages.append((lid, hall, page_no))
            for pos in range(rnd.choice([0, 0, 1, 3, 5])):
                links.append((lid, hall, page_no, pos, rnd.choice(days).isoformat()))
    stored_set = {(h, d.isoformat()) for h, d in stored}
    want = []
    for hall in range(300):
        found_any = False
        for lid_, h, page_no in sorted((p for p in pages if p[1] == hall), key=lambda p: p[2]):
            new = sum(1 for l in links if l[0] == lid_ and (hall, l[4]) not in stored_set)
            if new == 0 and found_any:
                break
            want.append((hall, page_no, lid_, new))
            found_any = found_any or new > 0
    assert any(p not in {(w[2]) for w in want} for p in (x[0] for x in pages)), "some walks stop early"
    got = L.incremental_pages(
        spark.createDataFrame(pages, "list_page_id long, hall_id long, page_no int"),
        spark.createDataFrame(links, "list_page_id long, hall_id long, page_no int, pos int, date string"),
        spark.createDataFrame(stored, "hall_id long, date date"))
    rows_equal(got.collect(), want)


def test_irregular_listing_markup(spark):
    """Markup that is made up for this test: nested cells, comments, other attributes and quotes."""
    from hallscope.operators import extract as X
    html = """<!-- <a class="next" href="/old">x</a> --><div class="date-table">
    <div class="table-row"><div class="cell">note</div><div class="cell"><a data-href="/no" href="/it's">2026/01/02(金)</a></div></div>
    <div class="table-row"><div>no link</div></div><a href="/between">2026/01/09</a>
    <!-- <div class="table-row"><a href="/gone">2026/01/03</a></div> -->
    <div class='table-row'><a href='/say"so"'>2026/01/01(木)</a></div></div>
    <a class="next" data-href="/bad" href="/page/2">next</a>"""
    pages = spark.createDataFrame([(1, 1, 0, html)], "list_page_id bigint, hall_id bigint, page_no int, html string")
    assert [(r.pos, r.date, r.url) for r in X.date_links(pages).orderBy("pos").collect()] == [
        (0, "2026-01-02", "/it's"), (2, "2026-01-01", '/say"so"')]
    assert X.next_page_links(pages).first().next_url == "/page/2"


def test_numbers_beyond_the_stored_range_reject_a_page(spark):
    """A page made up for this test, once with a unit number of 25 digits."""
    from hallscope.operators import collect as C
    from hallscope.operators import extract as X
    page = """<h1 class="entry-title">2026/01/02</h1><table class="total_get_medals_table"><tr><th>総差枚</th><th>平均差枚</th>
    <th>平均G数</th><th>勝率</th></tr><tr><td>10</td><td>1</td><td>5</td><td>50.0%%(1/2)</td></tr></table>
    <table id="all_data_table"><thead><tr><th>機種名</th><th>台番号</th><th>G数</th><th>差枚</th><th>BB</th><th>RB</th></tr></thead>
    <tbody><tr><td>m</td><td>1</td><td>%s</td><td>1</td><td>1</td><td>1</td></tr></tbody></table>"""
    rows = [(k, 1, "2026/01/02", "u", None, page % n) for k, n in ((1, "100"), (2, "9" * 25))]
    pages = spark.createDataFrame(rows, "page_id bigint, hall_id bigint, listed_date string, url string, fetched_at timestamp_ntz, html string")
    cands = spark.sql("SELECT 1L AS hall_id, date'2026-01-02' AS cand_day, 0 AS page_no, 0 AS pos")
    got = C.candidate_pages(X.parse_detail_pages(pages), cands).collect()
    assert {r.page_id: r.reject_reason for r in got} == {1: None, 2: "number_too_large"}


def test_a_collection_parses_the_listing_once(spark, sf0001):
    """The dates and the walk over the pages both read the links parsed before."""
    from hallscope.operators import collect as C
    from hallscope.sources.tables import Tables
    t = Tables(spark, sf0001)
    plan = C.candidates(t.list_pages, t.daily_summaries)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan and "Generate" not in plan
