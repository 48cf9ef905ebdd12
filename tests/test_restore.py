"""Restoring the store from a backup, and what had changed since."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from hallscope.operators.profiles import DAY_COLUMNS
from hallscope.operators.store import UNIT_IDENTITY, DayStore, live_spans
from hallscope.plans import store_jobs as S
from hallscope.sources.tables import Tables
from tests.conftest import data_root, duck, rows_equal


def test_live_spans_follow_any_history():
    choice = random.Random(5)
    for _ in range(300):
        present, restores, points = [], [], [("", [])]
        for step in range(12):
            name = f"{step:02}"
            if choice.random() < 0.4:
                last, present = choice.choice(points)
                restores.append((name, last))
            else:
                present = [*present, name]
            points.append((present[-1] if present else "", present))
        for until, want in (("~", present), choice.choice(points)):
            spans = live_spans(restores, until)
            written = [f"{k:02}" for k in range(12) if f"{k:02}" not in dict(restores)]
            assert [b for b in written if any(low <= b <= high for low, high in spans)] == want


def _by_day(days, units):
    """Figures and counted unit rows of each hall-day."""
    rows = defaultdict(Counter)
    for r in units:
        rows[r[0], r[1]][tuple(r[2:])] += 1
    return {(r[0], r[1]): (tuple(r), rows[r[0], r[1]]) for r in days}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_restore_backup(spark, sub):
    base, folder = os.path.join(data_root(), sub), tempfile.mkdtemp(dir="/tmp")
    t = Tables(spark, base)
    DayStore(spark, t.daily_summaries, t.unit_details, folder).back_up()
    S.refresh_day(spark, base, folder)
    S.collect_latest(spark, base, folder)
    S.delete_daily(spark, base, folder)  # also rewrites the flat tables

    faulty = DayStore(spark, t.daily_summaries, t.unit_details, folder)
    after = _by_day(faulty.summaries().select(*DAY_COLUMNS).collect(),
                    faulty.units().select("hall_id", "date", *UNIT_IDENTITY).collect())
    before = _by_day(duck(base, f"SELECT {', '.join(DAY_COLUMNS)} FROM daily_summaries"),
                     duck(base, f"SELECT hall_id, date, {', '.join(UNIT_IDENTITY)} FROM unit_details JOIN daily_summaries USING (summary_id)"))
    total, none = DAY_COLUMNS.index("total_difference"), ((None,) * len(DAY_COLUMNS), Counter())
    want = []
    for day in before.keys() | after.keys():
        old, new = before.get(day, none), after.get(day, none)
        if old != new:
            change = "added" if day not in before else "removed" if day not in after else "changed"
            want.append((*day, change, old[0][total], new[0][total], old[1].total(), new[1].total()))
    assert {w[2] for w in want} == {"added", "changed", "removed"}
    rows_equal(S.restore_backup(spark, base, folder).collect(), want)

    restored = DayStore(spark, t.daily_summaries, t.unit_details, folder)
    rows_equal(restored.summaries().select("summary_id", *DAY_COLUMNS).collect(),
               duck(base, f"SELECT summary_id, {', '.join(DAY_COLUMNS)} FROM daily_summaries"))
    rows_equal(restored.units().select("unit_id", "hall_id", "date", "difference").collect(),
               duck(base, "SELECT unit_id, hall_id, date, difference FROM unit_details JOIN daily_summaries USING (summary_id)"))
    assert S.restore_backup(spark, base, folder).isEmpty()
    # the store goes on from there
    assert {(r.hall_id, r.date) for r in S.collect_latest(spark, base, folder).collect()} == {w[:2] for w in want if w[2] == "added"}
    with pytest.raises(ValueError):
        S.restore_backup(spark, base, folder, "none such")
