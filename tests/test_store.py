"""Store-changing jobs against plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from hallscope.operators import extract as X
from hallscope.operators import listing as L
from hallscope.plans import store_jobs as S
from tests import page_model as M
from tests.conftest import data_root, duck, rows_equal

DAYS = "月火水木金土日"


def _real(d):
    try:
        return dt.date.fromisoformat(d)
    except ValueError:
        return None


def _listed(text):
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d").date() if len(text) == 10 else None
    except ValueError:
        return None


def _summary_row(hall, p):
    s, d = p["summary"], p["page_date"]
    rate, wins, units, _ = p["win"]
    return (hall, d, DAYS[d.weekday()], M.clean_int(s.get("総差枚")), M.clean_int(s.get("平均差枚")),
            M.clean_int(s.get("平均G数")), rate, wins, units)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    base = os.path.join(data_root(), request.param)
    lp = duckdb.sql(f"SELECT list_page_id, hall_id, page_no, html FROM '{base}/list_pages.parquet'").fetchall()
    links = []
    for lid, hall, page_no, html in lp:
        links += [(lid, hall, page_no, pos, d, href) for pos, d, href in M.listing(html)[0]]
    stored = defaultdict(set)
    for hall, d in duckdb.sql(f"SELECT hall_id, date FROM '{base}/daily_summaries.parquet'").fetchall():
        stored[hall].add(d)
    pages = {}
    for pid, hall, listed, fetched, html in duckdb.sql(
            f"SELECT DISTINCT page_id, hall_id, listed_date, fetched_at, html FROM '{base}/detail_pages.parquet'").fetchall():
        p = M.detail(html)
        p.update(page_id=pid, hall_id=hall, listed=_listed(listed), fetched_at=fetched)
        pages[pid] = p
    return base, lp, links, stored, pages


def _expected_collection(lp, links, stored, pages):
    by_hall = defaultdict(list)
    for lid, hall, page_no, _ in lp:
        by_hall[hall].append((page_no, lid))
    cands = {}
    for hall, ps in by_hall.items():
        found = False
        for page_no, lid in sorted(ps):
            new = [l for l in links if l[0] == lid and l[4] not in {d.isoformat() for d in stored[hall]}]
            if not new and found:
                break
            found = found or bool(new)
            for _, _, pno, pos, d, _ in new:
                if _real(d):
                    key = (hall, _real(d))
                    cands[key] = max(cands.get(key, (pno, pos)), (pno, pos))
    chosen = {}
    for (hall, day), lpos in cands.items():
        good = [p for p in pages.values() if p["hall_id"] == hall and p["listed"] == day and not p["reason"]]
        if not good:
            continue
        best = max(good, key=lambda p: (p["fetched_at"], p["page_id"]))
        if best["page_date"] in stored[hall]:
            continue
        key = (hall, best["page_date"])
        if key not in chosen or lpos > chosen[key][0]:
            chosen[key] = (lpos, best)
    return cands, chosen


def test_collect_latest_and_rerun(spark, world):
    base, lp, links, stored, pages = world
    cands, chosen = _expected_collection(lp, links, stored, pages)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    run = S.run_collection(spark, base, store)
    want = [_summary_row(h, p) for (h, _), (_, p) in chosen.items()]
    rows_equal(run["summaries"].collect(), want)
    units = run["units"].count()
    assert units == sum(len(M.units(p)) for _, p in chosen.values())
    report = {r.hall_id: r for r in run["report"].collect()}
    for hall in {h for h, _ in cands}:
        assert report[hall].found == sum(1 for h, _ in cands if h == hall)
        assert report[hall].stored == sum(1 for h, _ in chosen if h == hall)
    again = S.run_collection(spark, base, store)
    assert again["summaries"].count() == 0
    held = spark.read.parquet(f"{store}/quarantine")
    assert again["quarantine"].count() == 0 and held.count() == run["quarantine"].count() > 0


def test_compact_store(spark, world):
    base, lp, links, stored, pages = world
    _, chosen = _expected_collection(lp, links, stored, pages)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    got = S.compact_store(spark, base, store)
    old = duckdb.sql(f"SELECT * FROM '{base}/daily_summaries.parquet'").fetchall()
    old_units = duckdb.sql(f"SELECT * FROM '{base}/unit_details.parquet'").fetchall()
    max_sid, max_uid = max(r[0] for r in old), max(r[0] for r in old_units)
    rows = [tuple(r) for r in got.collect()]
    # stored days are kept as they were, ids included
    assert sorted(r for r in rows if r[0] <= max_sid) == sorted(old)
    new = [r for r in rows if r[0] > max_sid]
    rows_equal([(r[1], *r[2:]) for r in new], [_summary_row(h, p) for (h, _), (_, p) in chosen.items()])
    assert len({r[0] for r in rows}) == len(rows)
    (snapshot,) = os.listdir(f"{store}/compacted")
    units = spark.read.parquet(f"{store}/compacted/{snapshot}/unit_details.parquet").collect()
    assert len(units) == len(old_units) + sum(len(M.units(p)) for _, p in chosen.values())
    assert len({u.unit_id for u in units}) == len(units)
    new_ids = {r[0] for r in new}
    assert all(u.unit_id > max_uid for u in units if u.summary_id in new_ids)
    # new days and units continue the ids without gaps
    assert sorted(new_ids) == list(range(max_sid + 1, max_sid + 1 + len(new)))
    new_uids = sorted(u.unit_id for u in units if u.summary_id in new_ids)
    assert new_uids == list(range(max_uid + 1, max_uid + 1 + len(new_uids)))
    # a second run starts from the snapshot, finds nothing new and keeps every row
    assert sorted(map(tuple, S.compact_store(spark, base, store).collect())) == sorted(rows)
    assert len(os.listdir(f"{store}/compacted")) == 2


def test_stored_after_collect_is_append_only(spark, world):
    base, lp, links, stored, pages = world
    _, chosen = _expected_collection(lp, links, stored, pages)
    got = S.stored_after_collect(spark, base, tempfile.mkdtemp(prefix="store-", dir="/tmp")).collect()
    old = duckdb.sql(f"SELECT hall_id, date, day_of_week, total_difference, avg_difference, avg_games, "
                     f"win_rate, win_units, total_units FROM '{base}/daily_summaries.parquet'").fetchall()
    rows_equal(got, old + [_summary_row(h, p) for (h, _), (_, p) in chosen.items()])


def test_listing_coverage(spark, world):
    from hallscope.plans import ingest as I
    base, _, links, stored, pages = world
    halls = [h for (h,) in duckdb.sql(f"SELECT hall_id FROM '{base}/halls.parquet'").fetchall()]
    listed = {(l[1], _real(l[4])) for l in links if _real(l[4])}
    counts = {h: [0, 0, 0, 0, 0] for h in halls}
    for hall, day in listed:
        if hall not in counts:
            continue
        same = [p for p in pages.values() if p["hall_id"] == hall and p["listed"] == day]
        state = (1 if day in stored[hall] else 2 if any(not p["reason"] for p in same)
                 else 3 if same else 4)
        counts[hall][0] += 1
        counts[hall][state] += 1
    want = [(h, *c) for h, c in counts.items()]
    got = I.listing_coverage(spark, base).collect()
    rows_equal(got, want)
    assert sum(r.landed for r in got) > 0


def test_append_daily(spark, world):
    base, _, _, stored, pages = world
    best = {}
    for p in pages.values():
        if p["reason"]:
            continue
        k = (p["hall_id"], p["page_date"])
        if k not in best or (p["fetched_at"], p["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = p
    want = duck(base, "SELECT hall_id, date, day_of_week, total_difference, avg_difference, avg_games, "
                      "win_rate, win_units, total_units FROM daily_summaries")
    want += [_summary_row(h, p) for (h, d), p in best.items() if d not in stored[h]]
    rows_equal(S.append_daily(spark, base, tempfile.mkdtemp(dir="/tmp")).collect(), want)


def test_refresh_day(spark, world):
    base, _, _, stored, pages = world
    best = {}
    for p in pages.values():
        if p["reason"] or p["page_date"] not in stored[p["hall_id"]]:
            continue
        k = (p["hall_id"], p["page_date"])
        if k not in best or (p["fetched_at"], p["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = p
    got = S.refresh_day(spark, base, tempfile.mkdtemp(dir="/tmp")).collect()
    rows_equal(got, [_summary_row(h, p) for (h, _), p in best.items()])


def _newest(pages):
    return max(pages, key=lambda p: (p["fetched_at"], p["page_id"]), default=None)


def test_refresh_date(spark, world):
    base, lp, links, stored, pages = world
    urls = dict(duck(base, "SELECT DISTINCT page_id, url FROM detail_pages"))
    by_listing = {(r.hall_id, str(r.date)): r.url for r in L.predict_detail_urls(
        X.date_links(S.Tables(spark, base).list_pages), S.Tables(spark, base).halls).collect()}
    seen = set()
    # the second date is a stored one
    for date in ("2026-06-15", str(max(stored[1] & {p["page_date"] for p in pages.values()}))):
        day, store = dt.date.fromisoformat(date), tempfile.mkdtemp(dir="/tmp")
        got = {r.hall_id: r for r in S.refresh_date(spark, base, store, date).collect()}
        assert set(got) == {h for (h,) in duck(base, "SELECT hall_id FROM halls")}
        for hall, r in got.items():
            first = min(((l[3], l[5]) for l in links if l[1] == hall and l[2] == 0 and l[4] == date), default=None)
            if first:
                assert r.url == first[1]
            elif (hall, date) in by_listing:
                assert r.url == by_listing[hall, date]
            landed = [p for p in pages.values() if p["hall_id"] == hall and urls[p["page_id"]] == r.url]
            best = _newest(p for p in landed if not p["reason"] and p["page_date"] == day)
            kept = day in stored[hall]
            assert r.outcome == ("no_url" if r.url is None else "no_page" if not landed else "rejected" if not best
                                 else "replaced" if kept else "added")
            assert r.page_id == (best and best["page_id"])
            if best:
                assert (r.total_difference, r.units) == (_summary_row(hall, best)[3], len(M.units(best)))
            elif not kept:
                assert (r.total_difference, r.units) == (None, 0)
            seen.add(r.outcome)
        # all other days are as before
        after = S._open(spark, base, store, "refresh")[1].summaries().where(f"date <> '{date}'").select(*S.DAY_COLUMNS)
        rows_equal(after.collect(), duck(base, f"SELECT {', '.join(S.DAY_COLUMNS)} FROM daily_summaries WHERE date <> '{date}'"))
    assert "added" in seen
    with pytest.raises(ValueError):
        S.refresh_date(spark, base, store, "2026/06/15")


def test_page_corrections(spark, world):
    base, _, _, stored, pages = world
    identity = ", ".join(S.UNIT_IDENTITY)
    old = defaultdict(Counter)
    for hall, day, *unit in duck(base, f"SELECT hall_id, date, {identity} FROM unit_details JOIN daily_summaries USING (summary_id)"):
        old[hall, day][tuple(unit)] += 1
    figures = {(r[0], r[1]): r for r in duck(base, f"SELECT {', '.join(S.DAY_COLUMNS)} FROM daily_summaries")}
    want = []
    for hall, day in {(p["hall_id"], p["page_date"]) for p in pages.values() if not p["reason"]} & set(figures):
        p = _newest(p for p in pages.values() if (p["hall_id"], p["page_date"]) == (hall, day) and not p["reason"])
        new = Counter(tuple(u[c] for c in S.UNIT_IDENTITY) for u in M.units(p))
        row, was = _summary_row(hall, p), figures[hall, day]
        change = [None if row[i] is None else row[i] - was[i] for i in (3, 4, 5, 7)]
        want.append((hall, day, p["page_id"], *change, (old[hall, day] - new).total(), (new - old[hall, day]).total()))
    assert want
    rows_equal(S.page_corrections(spark, base).collect(), want)


def test_nightly_run(spark, world):
    base, store = world[0], tempfile.mkdtemp(dir="/tmp")
    names = {n for (n,) in duck(base, "SELECT name FROM hall_roster") if n.strip()}
    halls = {n: h for h, n in duck(base, "SELECT hall_id, name FROM halls")}
    report = {r.hall_id: r for r in S.collect_report(spark, base).collect()}
    got = S.nightly_run(spark, base, store).collect()
    assert {r.name for r in got} == names and len(got) == len(names)
    days = defaultdict(list)
    for r in S._open(spark, base, store, "nightly")[1].summaries().collect():
        days[r.hall_id].append(r)
    for r in got:
        hall = halls.get(r.name)
        ds, ran = days[hall], report.get(hall)
        assert r.is_new == (hall is None)
        assert (r.stored, r.rejected) == ((ran.stored, ran.rejected) if ran else (0, 0))
        assert (r.days, r.last_date) == (len(ds), max((d.date for d in ds), default=None))
        if ds:
            assert r.mean_avg_difference == pytest.approx(sum(d.avg_difference for d in ds) / len(ds))
    # the dashboards are those of the updated store
    (run,) = os.listdir(f"{store}/dashboards")
    machines = spark.read.parquet(f"{store}/dashboards/{run}/kpi_machine").agg({"units": "sum"}).first()[0]
    assert machines == S._open(spark, base, store, "nightly")[1].units().count()
    again = S.nightly_run(spark, base, store).collect()
    assert not any(r.stored for r in again) and {(r.name, r.days) for r in again} == {(r.name, r.days) for r in got}


def test_delete_daily_rewrites_both_tables(spark, world):
    base = world[0]
    report, store, (s_path, u_path) = S.delete_days(
        spark, base,
        S.Tables(spark, base).daily_summaries.where("dayofweek(date) = 1 AND date BETWEEN '2026-03-01' AND '2026-03-31'"),
        tempfile.mkdtemp(dir="/tmp"))
    want = duck(base, """
        SELECT d.hall_id, d.date, true, count(u.unit_id) FROM daily_summaries d
        LEFT JOIN unit_details u USING (summary_id)
        WHERE dayofweek(d.date) = 0 AND d.date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
        GROUP BY 1, 2""")
    rows_equal(report.collect(), want)
    left = duck(base, f"""
        SELECT count(*) FROM read_parquet('{s_path}/*.parquet') s
        WHERE dayofweek(s.date) = 0 AND s.date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'""")
    assert left == [(0,)]
    kept_units = duck(base, f"SELECT count(*) FROM read_parquet('{u_path}/*.parquet')")[0][0]
    all_units = duck(base, "SELECT count(*) FROM unit_details")[0][0]
    assert kept_units == all_units - sum(r[3] for r in want)


def test_backfill_collect(spark, world):
    from hallscope.plans import ingest
    base, _, _, stored, pages = world
    store = tempfile.mkdtemp(dir="/tmp")
    want, taken = {}, {}
    for t in sorted(ingest.backfill_recent(spark, base).collect(), key=lambda r: (r.page_no, r.pos)):
        landed = [p for p in pages.values() if p["hall_id"] == t.hall_id and p["listed"] == t.date]
        good = [p for p in landed if not p["reason"]]
        best = max(good, key=lambda p: (p["fetched_at"], p["page_id"]), default=None)
        want[t.hall_id, t.date] = ("missing" if not landed else "rejected" if not good else "duplicate", best)
        if best and best["page_date"] not in stored[t.hall_id]:
            taken[t.hall_id, best["page_date"]] = t.date
    for (hall, _), day in taken.items():
        want[hall, day] = ("stored", want[hall, day][1])
    got = S.backfill_collect(spark, base, store).collect()
    rows_equal(got, [(h, d, o, p and p["page_id"], p and p["page_date"], len(M.units(p)) if o == "stored" else 0)
                     for (h, d), (o, p) in want.items()])
    assert any(r.outcome == "stored" for r in got)
    assert not any(r.outcome == "stored" for r in S.backfill_collect(spark, base, store).collect())
    _, view = S._open(spark, base, store, "backfill")
    first = view.backups().orderBy("backup_id").first().last_batch
    before = S.DayStore(spark, view.base_summaries, view.base_units, store, as_of=first)
    assert before.summaries().count() == sum(map(len, stored.values())) < view.summaries().count()


def test_delete_twice(spark, world):
    store = tempfile.mkdtemp(dir="/tmp")
    first, again = (S.delete_daily(spark, world[0], store).collect() for _ in range(2))
    assert first and {(r.hall_id, r.date) for r in first} == {(r.hall_id, r.date) for r in again}
    assert all(r.existed for r in first) and not any(r.existed or r.units_deleted for r in again)


def test_outputs_can_be_written_twice(spark, world):
    from hallscope.plans import dashboard, ingest, installer
    for job in (dashboard.dashboard_tables, installer.policy_merge, installer.install_apply, ingest.reject_pages):
        out = tempfile.mkdtemp(dir="/tmp")
        first, again = (sorted(map(str, job(spark, world[0], out).collect())) for _ in range(2))
        assert first and first == again


def test_upsert_halls(spark, world):
    base = world[0]
    halls = duck(base, "SELECT hall_id, name, pref, list_url FROM halls")
    roster = duck(base, "SELECT entry_no, name, pref, list_url FROM hall_roster ORDER BY entry_no")
    names = {h[1] for h in halls}
    top = max(h[0] for h in halls)
    want = list(halls)
    for _, name, pref, url in roster:
        if name.strip() == "" or name in names:
            continue
        names.add(name)
        top += 1
        want.append((top, name, pref, url))
    rows_equal(S.upsert_halls(spark, base, tempfile.mkdtemp(dir="/tmp")).collect(), want)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_quality_reports_match_sql(spark, sub):
    base = os.path.join(data_root(), sub)
    rows_equal(S.check_constraints(spark, base).collect(), duck(base, S.CHECK_CONSTRAINTS_SQL))
    rows_equal(S.retain_latest(spark, base).collect(), duck(base, S.RETAIN_LATEST_SQL))


PARSED = "page_id long, hall_id long, page_date date, fetched_at timestamp_ntz, reject_reason string, rows array<string>, units array<string>"


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")


def test_latest_pages_are_chosen_without_moving_their_units(spark):
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [(k, 1, day, dt.datetime(2026, 2, hour), reason, [], ["unit"]) for k, day, hour, reason in (
        (1, first, 1, None), (2, first, 2, None), (3, first, 3, "no_tbody"), (4, second, 1, None), (5, second, 1, None))]
    parsed = spark.createDataFrame(rows, PARSED)
    pages = S.latest_good_pages(parsed)
    assert sorted(r.page_id for r in pages.collect()) == [2, 5] and _shuffles(pages) == 0
    pages = S.latest_good_pages(parsed, spark.createDataFrame([(1, second)], "hall_id long, date date"))
    assert [r.page_id for r in pages.collect()] == [5] and _shuffles(pages) == 0


def test_collected_pages_are_chosen_without_moving_their_units(spark):
    from hallscope.operators import collect as C
    day = dt.date(2026, 1, 1)
    rows = [(k, 1, day, dt.datetime(2026, 2, k), None, [], ["unit"]) for k in (1, 2)]
    pages = (spark.createDataFrame(rows, PARSED).selectExpr("*", "page_date AS cand_day", "0 AS page_no", "0 AS pos"))
    chosen = C.choose_pages(C.rank_pages(pages), spark.createDataFrame([(2, day)], "hall_id long, date date"))
    assert [r.page_id for r in chosen.collect()] == [2] and _shuffles(chosen) == 0
