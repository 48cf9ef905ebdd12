"""Page extraction and listing queries against the tree-walking page model."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from hallscope.operators.extract import next_page_links
from hallscope.plans import ingest as I
from tests import page_model as M
from tests.conftest import data_root, duck, rows_equal

FOLDERS = ["sf0.01", "odd"]


def _pages(base):
    sql = f"SELECT DISTINCT page_id, hall_id, listed_date, url, fetched_at, html FROM '{base}/detail_pages.parquet'"
    return duckdb.sql(sql).fetchall()


def _model(base):
    out = {}
    for page_id, hall_id, listed, url, fetched, html in _pages(base):
        p = M.detail(html)
        p.update(page_id=page_id, hall_id=hall_id, listed_date=listed, url=url, fetched_at=fetched)
        out[page_id] = p
    return out


def _listed(text):
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d").date() if len(text) == 10 else None
    except ValueError:
        return None


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    base = os.path.join(data_root(), request.param)
    return base, _model(base)


def test_page_title(spark, folder):
    base, model = folder
    want = []
    for p in model.values():
        listed = _listed(p["listed_date"])
        mismatch = p["page_date"] is not None and listed is not None and p["page_date"] != listed
        want.append((p["page_id"], p["hall_id"], p["title"], p["page_date"], mismatch))
    rows_equal(I.extract_page_title(spark, base).collect(), want)


def test_reject_pages(spark, folder):
    base, model = folder
    want = [(p["page_id"], p["hall_id"], p["listed_date"], p["reason"])
            for p in model.values() if p["reason"]]
    assert want, "the test tables hold broken pages"
    rows_equal(I.reject_pages(spark, base).collect(), want)


def test_win_rate(spark, folder):
    base, model = folder
    want = [(p["page_id"], p["win_cell"], *p["win"]) for p in model.values() if p["has_summary"]]
    rows_equal(I.parse_win_rate(spark, base).collect(), want)


def test_extract_summary(spark, folder):
    base, model = folder
    days = "月火水木金土日"
    want = []
    for p in model.values():
        if p["reason"]:
            continue
        s, d = p["summary"], p["page_date"]
        rate, wins, units, _ = p["win"]
        want.append((p["page_id"], p["hall_id"], d, days[d.weekday()],
                     M.clean_int(s.get("総差枚")), M.clean_int(s.get("平均差枚")),
                     M.clean_int(s.get("平均G数")), rate, wins, units))
    rows_equal(I.extract_summary(spark, base).collect(), want)


def test_extract_units(spark, folder):
    base, model = folder
    want = []
    for p in model.values():
        if p["reason"]:
            continue
        for u in M.units(p):
            want.append((p["page_id"], u["row_idx"], u["machine_name"], u["unit_number"],
                         u["unit_number_tail"], u["games"], u["difference"], u["bb_count"],
                         u["rb_count"], u["composite_probability"], u["bb_probability"],
                         u["rb_probability"]))
    got = I.extract_units(spark, base).collect()
    assert len(got) > 1000
    rows_equal(got, want)


def test_skipped_unit_rows(spark, folder):
    base, model = folder
    want = [(p["page_id"], p["hall_id"], p["page_date"], *row)
            for p in model.values() if not p["reason"] for row in M.skipped(p)]
    got = I.skipped_unit_rows(spark, base).collect()
    rows_equal(got, want)
    assert {r.reason for r in got} >= {"non_slot_machine"}


def test_clean_int_cells(spark, folder):
    base, model = folder
    want = []
    for p in model.values():
        for r, cells in enumerate(p["rows"]):
            for c, text in enumerate(cells):
                want.append((p["page_id"], r, c, text, M.clean_int(text)))
    rows_equal(I.clean_int(spark, base).collect(), want)


def test_listing_links(spark, folder):
    base, _ = folder
    pages = duckdb.sql(f"SELECT list_page_id, hall_id, page_no, html FROM '{base}/list_pages.parquet'").fetchall()
    want_links, want_next = [], []
    for lid, hall, page_no, html in pages:
        links, nxt = M.listing(html)
        want_links += [(lid, hall, page_no, pos, d, href) for pos, d, href in links]
        want_next.append((lid, hall, page_no, nxt))
    rows_equal(I.extract_date_links(spark, base).collect(), want_links)
    rows_equal(I.extract_next_page(spark, base).collect(), want_next)


@pytest.mark.parametrize("name,fn,sql", [
    ("scan_pages", I.scan_pages, I.SCAN_PAGES_SQL),
    ("valid_date_shape", I.valid_date_shape, I.VALID_DATE_SHAPE_SQL),
    ("late_pages", I.late_pages, I.LATE_PAGES_SQL),
])
@pytest.mark.parametrize("sub", FOLDERS)
def test_page_scans_match_sql(spark, name, fn, sql, sub):
    base = os.path.join(data_root(), sub)
    rows_equal(fn(spark, base).collect(), duck(base, sql))


def test_clean_int_goldens(spark):
    from pyspark.sql import functions as F
    from hallscope.functions.text import clean_int
    cases = {"+1,234": 1234, "−500": -500, "–": 0, "5,000枚": 5000, "43.1": 431, "1-2": 0,
             "--5": 0, "１２": 12, "－５": 5, "": 0, None: 0, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", clean_int(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_unquoted_attributes_read_like_quoted_ones(spark, tmp_path):
    """Pages whose attributes lose their quotes give the same rows."""
    base = os.path.join(data_root(), "sf0.01")
    bare = r"regexp_replace(html, '(class|id|href)=\"([^\s\">]+)\"', '\1=\2', 'g')"
    for name in ("detail_pages", "list_pages", "halls"):
        html = f"REPLACE ({bare} AS html)" if name != "halls" else ""
        duckdb.sql(f"COPY (SELECT * {html} FROM '{base}/{name}.parquet') TO '{tmp_path}/{name}.parquet'")
    assert duckdb.sql(f"SELECT count(*) FROM '{tmp_path}/detail_pages.parquet' WHERE html LIKE '%class=entry-title%'").fetchall()[0][0]
    for query in (I.extract_page_title, I.reject_pages, I.extract_summary, I.extract_units, I.extract_date_links, I.extract_next_page):
        rows_equal(query(spark, str(tmp_path)).collect(), query(spark, base).collect())


def test_attributes_of_other_names_do_not_count(spark):
    rows = [(1, "<a data-class='next' href='/a'>"), (2, "<a class=next href=/b>"), (3, "<a class='x next' data-href='/c'>"), (4, "<a href='' class=next>")]
    pages = spark.createDataFrame([(i, 1, 0, html) for i, html in rows], "list_page_id long, hall_id long, page_no int, html string")
    got = {r.list_page_id: r.next_url for r in next_page_links(pages).collect()}
    assert got == {1: None, 2: "/b", 3: None, 4: ""}


def test_copies_are_dropped_without_moving_pages(spark):
    """Only ids are shuffled: no exchange of the plan holds HTML."""
    plan = I.scan_pages(spark, os.path.join(data_root(), "odd"))._jdf.queryExecution().optimizedPlan().toString()
    aggregate = plan[plan.index("Aggregate"):]
    assert "html" not in aggregate.split("Relation")[0]


def test_unit_rows_are_typed_inside_their_page(spark, sf0001):
    """Headers are looked up and numbers cleaned once a page, not in every row that it is dealt into."""
    plan = I.extract_units(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("Generate inline")[0]
    assert above != plan and "array_position" not in above and "regexp_replace" not in above


def test_cells_are_stripped_wherever_white_space_stands(spark):
    """Table bodies made up for this test; in the first no white space stands beside a tag."""
    from hallscope.operators.extract import table_cells
    bodies = ["<tbody><tr><td>a b</td><td><b>c</b>&nbsp;</td><td></td></tr></tbody>",
              "<tbody><tr><td>　a b</td><td> <b>c </b></td>\n<td>\t</td></tr></tbody>"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(table_cells(df.body)).collect()] == [[["a b", "c", ""]]] * 2


def test_elements_are_found_without_stepping_through_their_text():
    """A lazy match tries the closing tag at every character of a unit table."""
    from hallscope.operators import extract as X
    assert not any(".*?" in p for p in (X.TITLE_RE, X.SUMMARY_TABLE_RE, X.DETAIL_TABLE_RE, X.THEAD_RE, X.TBODY_RE, X.TR_RE))
