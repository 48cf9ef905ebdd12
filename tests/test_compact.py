"""Compaction numbers new days and units from the days' keys alone."""

from __future__ import annotations

import datetime as dt

from hallscope.operators import store as store_module
from hallscope.operators.store import DAY_SCHEMA, DayStore, compact
from hallscope.sources.tables import SCHEMAS

DAY = dt.date(2026, 1, 1)


def _summary(summary_id, hall):
    return (summary_id, hall, DAY, "木", 10, 1, 100, 0.5, 1, 2)


def _unit(row_idx, number):
    return (row_idx, "machine", number, 1, 5, 6, 7, 8, None, None, None)


def test_units_are_numbered_where_they_lie(spark, tmp_path, monkeypatch):
    summaries = spark.createDataFrame([_summary(4, 1), _summary(9, 2)], SCHEMAS["daily_summaries"])
    units = spark.createDataFrame([(u, s, *_unit(0, number)[1:]) for u, s, number in ((20, 4, "a"), (30, 9, "b"))],
                                  SCHEMAS["unit_details"]).select(*SCHEMAS["unit_details"].fieldNames())
    store = DayStore(spark, summaries, units, str(tmp_path))
    new = {5: [_unit(3, "d"), _unit(1, "c")], 2: [_unit(0, "e")], 3: [], 4: [_unit(2, "f"), _unit(7, "g")]}
    store.replace(spark.createDataFrame(
        [(*_summary(None, hall)[1:], hall, False, rows, None) for hall, rows in new.items()], DAY_SCHEMA).drop("batch_id"))

    numbered, sums = [], store_module.running_sums
    monkeypatch.setattr(store_module, "running_sums", lambda df, *rest: (numbered.append(df.columns), sums(df, *rest))[1])
    days, rows = [spark.read.parquet(path).collect() for path in compact(DayStore(spark, summaries, units, str(tmp_path)))]
    assert {(r.summary_id, r.hall_id) for r in days} == {(4, 1), (10, 2), (11, 3), (12, 4), (13, 5)}
    assert {(r.unit_id, r.summary_id, r.unit_number) for r in rows} == {
        (20, 4, "a"), (31, 10, "e"), (32, 12, "f"), (33, 12, "g"), (34, 13, "c"), (35, 13, "d")}
    assert len(numbered) == 1 and "units" not in numbered[0] and "unit_number" not in numbered[0]
