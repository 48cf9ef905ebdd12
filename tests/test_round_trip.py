"""Round trip: stored days are written out as detail pages by a Spark job and
read back by the page extraction; what comes back must equal what was stored.

The rendering below is a test helper only.  It writes numbers the way the
results site does (thousands separators, a '+' on positive differences),
escapes markup characters as entities and keeps every unit in unit_id
order, so the expected rows follow from the stored rows by the documented
reading rules (white space stripped, pachinko and blank-number rows skipped,
unit-number tail from the last character).
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hallscope.operators import extract as X
from hallscope.sources.tables import read_table
from tests.conftest import data_root, rows_equal

HEADERS = ("機種名", "台番号", "G数", "差枚", "BB", "RB", "合成確率", "BB確率", "RB確率")


def _esc(c):
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def _num(c):
    return F.format_number(c, 0)


def _signed(c):
    return F.when(c > 0, F.concat(F.lit("+"), _num(c))).otherwise(_num(c))


def _cells(*cols, tag="td"):
    return F.concat(*[F.concat(F.lit(f"<{tag}>"), c, F.lit(f"</{tag}>")) for c in cols])


def render_pages(spark, base):
    """One detail page per stored day (page_id = summary_id)."""
    s = read_table(spark, base, "daily_summaries")
    u = read_table(spark, base, "unit_details")
    tr = F.concat(F.lit("<tr>"), _cells(
        _esc(F.col("machine_name")), _esc(F.col("unit_number")), _num(F.col("games")),
        _signed(F.col("difference")), F.col("bb_count").cast("string"), F.col("rb_count").cast("string"),
        *[_esc(F.coalesce(F.col(c), F.lit(""))) for c in
          ("composite_probability", "bb_probability", "rb_probability")]), F.lit("</tr>"))
    bodies = (u.select("summary_id", F.struct("unit_id", tr.alias("tr")).alias("r"))
              .groupBy("summary_id")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["tr"]), "")
                   .alias("body")))
    head = "".join(f"<th>{h}</th>" for h in HEADERS)
    win = F.format_string("%.6f%%(%d/%d)", F.col("win_rate") * 100, F.col("win_units"), F.col("total_units"))
    html = F.concat(
        F.lit('<html><body><h1 class="entry-title">'), F.date_format("date", "yyyy/MM/dd"),
        F.lit(' ホール データまとめ</h1><table class="total_get_medals_table"><tr>'
              '<th>総差枚</th><th>平均差枚</th><th>平均G数</th><th>勝率</th></tr><tr>'),
        _cells(_signed(F.col("total_difference")), _signed(F.col("avg_difference")),
               _num(F.col("avg_games")), win),
        F.lit(f'</tr></table><table id="all_data_table"><thead><tr>{head}</tr></thead><tbody>'),
        F.coalesce(F.col("body"), F.lit("")), F.lit("</tbody></table></body></html>"))
    return s.join(bodies, "summary_id", "left").select(
        F.col("summary_id").alias("page_id"), "hall_id",
        F.date_format("date", "yyyy/MM/dd").alias("listed_date"), F.lit("u").alias("url"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), html.alias("html"))


def _tail(num):
    last = num[-1:]
    return int(last) if last.isdigit() else 0


def _skipped(name, num):
    return not num or "パチンコ" in name or name[:1] in ("P", "e")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark):
    base = os.path.join(data_root(), request.param)
    days = {r.summary_id: r for r in read_table(spark, base, "daily_summaries").collect()}
    units = {}
    for r in read_table(spark, base, "unit_details").collect():
        units.setdefault(r.summary_id, []).append(r)
    parsed = X.distinct_pages(X.parse_detail_pages(render_pages(spark, base))).cache()
    return days, units, parsed


def _expected(days, units):
    want_days, want_units = [], []
    weekdays = "月火水木金土日"
    for sid, d in days.items():
        rows = sorted(units.get(sid, []), key=lambda r: r.unit_id)
        names = [(r.machine_name.strip(), r.unit_number.strip()) for r in rows]
        if any(num and not name for name, num in names):
            continue  # a unit without a machine name makes the whole page unreadable
        want_days.append((sid, d.hall_id, d.date, weekdays[d.date.weekday()], d.total_difference,
                          d.avg_difference, d.avg_games, d.win_units, d.total_units))
        for i, (r, (name, num)) in enumerate(zip(rows, names)):
            if _skipped(name, num):
                continue
            want_units.append((sid, i, name, num, _tail(num), r.games, r.difference, r.bb_count,
                               r.rb_count, *[(v or "").strip() for v in
                                             (r.composite_probability, r.bb_probability, r.rb_probability)]))
    return want_days, want_units


def test_summaries_come_back(stored):
    days, units, parsed = stored
    want_days, _ = _expected(days, units)
    got = X.summaries_from_pages(parsed).collect()
    rows_equal([(r.page_id, r.hall_id, r.date, r.day_of_week, r.total_difference, r.avg_difference,
                 r.avg_games, r.win_units, r.total_units) for r in got], want_days)
    for r in got:
        assert math.isclose(r.win_rate, days[r.page_id].win_rate, rel_tol=1e-9, abs_tol=1e-9)


def test_units_come_back(stored):
    days, units, parsed = stored
    _, want_units = _expected(days, units)
    got = X.units_from_pages(parsed).drop("hall_id", "date").collect()
    assert len(got) > 10000
    rows_equal(got, want_units)
