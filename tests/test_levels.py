"""Level shifts and percentiles against plain versions of their rules."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from functools import lru_cache

import duckdb
import pytest
from hallscope.plans import dashboard as D
from tests.conftest import data_root


def best_cut(days: list[list[int]]) -> tuple[int, ...]:
    """Every way to cut, the cheapest first; ties go to fewer stretches, then earlier starts."""
    rows = [x for day in days for x in day]
    mean = sum(rows) / len(rows)
    price = sum((x - mean) ** 2 for x in rows) / len(rows) * math.log(len(rows))

    def spread(a, b):
        own = [x for day in days[a:b] for x in day]
        return sum((x - sum(own) / len(own)) ** 2 for x in own)

    @lru_cache(None)
    def ways(end):
        if end == 0:
            return [(0.0, ())]
        return [(cost + spread(start, end) + price, (*starts, start)) for start in range(end - 13)
                for cost, starts in ways(start)]

    return min(ways(len(days)), key=lambda w: (round(w[0], 6), len(w[1]), w[1]))[1]


UNITS = """SELECT d.hall_id, d.date, u.machine_name, u.difference
FROM '{0}/unit_details.parquet' u JOIN '{0}/daily_summaries.parquet' d USING (summary_id)"""


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_stretches_hold_all_unit_rows(spark, sub):
    base = os.path.join(data_root(), sub)
    rows = defaultdict(list)
    for hall, date, machine, difference in duckdb.sql(UNITS.format(base)).fetchall():
        rows[hall, machine].append((date, difference))
    stretches = defaultdict(list)
    for r in D.level_shifts(spark, base).collect():
        stretches[r.hall_id, r.machine_name].append(r)
    assert stretches.keys() == rows.keys()
    for key, own in rows.items():
        before = None
        for s in sorted(stretches[key], key=lambda s: s.first_date):
            inside = [(d, x) for d, x in own if s.first_date <= d <= s.last_date]
            assert (s.days, s.units) == (len({d for d, _ in inside}), len(inside))
            assert math.isclose(s.avg_difference, sum(x for _, x in inside) / len(inside), abs_tol=1e-6)
            assert s.shift is None if before is None else math.isclose(s.shift, s.avg_difference - before, abs_tol=1e-6)
            before = s.avg_difference
        assert sum(s.units for s in stretches[key]) == len(own)


def test_percentiles_are_close_and_reuse_sketches(spark, tmp_path, monkeypatch):
    base = os.path.join(data_root(), "sf0.01")
    rows, latest = duckdb.sql(UNITS.format(base)).fetchall(), defaultdict(lambda: None)
    for hall, date in duckdb.sql(f"SELECT hall_id, max(date) FROM '{base}/daily_summaries.parquet' GROUP BY 1").fetchall():
        latest[hall] = date
    want = defaultdict(list)
    for hall, date, machine, difference in rows:
        for period in ("30", "60", "90", "all"):
            if period == "all" or (latest[hall] - date).days <= int(period):
                want[hall, period, machine].append(difference)
                want[hall, period, None].append(difference)
    got = D.difference_percentiles(spark, base, sketch_dir=str(tmp_path)).collect()
    assert {(r.hall_id, r.period, r.machine_name) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        own = want[r.hall_id, r.period, r.machine_name]
        assert r.units == len(own) and r.p10 <= r.median <= r.p90
        for share, value in ((0.1, r.p10), (0.5, r.median), (0.9, r.p90)):
            assert value in own
            assert sum(x < value for x in own) <= (share + 0.01) * len(own)
            assert sum(x <= value for x in own) >= (share - 0.01) * len(own)
    monkeypatch.setattr(D, "difference_sketches", None)  # a custom period reads no unit rows
    custom = D.difference_percentiles(spark, base, "2026-01-01", "2026-03-31", sketch_dir=str(tmp_path))
    assert {r.period for r in custom.collect()} == {"custom"}
