"""Hand-checked values of the column functions (calendar classes, display
strings, win-rate cells, white space and digit rules)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hallscope.functions.calendar import day_tail, event_class, weekday_label
from hallscope.functions.display import int_text, percent_text, signed_int_text
from hallscope.functions.text import last_digit, unicode_strip
from hallscope.operators.extract import win_rate_parts


def _one(spark, values, typ, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r.o for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_calendar_classes(spark):
    days = [dt.date(2026, 7, 7), dt.date(2026, 11, 11), dt.date(2026, 3, 3), dt.date(2026, 1, 22),
            dt.date(2026, 1, 17), dt.date(2026, 1, 27), dt.date(2026, 1, 5), dt.date(2026, 10, 10),
            dt.date(2026, 1, 30), dt.date(2026, 2, 1)]
    assert _one(spark, days, "date", event_class) == [
        "7のつく日", "ゾロ目の日", "ゾロ目の日", "ゾロ目の日", "7のつく日", "7のつく日", "通常日",
        "ゾロ目の日", "通常日", "通常日"]
    assert _one(spark, days, "date", day_tail) == ["7", "1", "3", "2", "7", "7", "5", "0", "0", "1"]
    # 2026-01-05 is a Monday, 2026-02-01 a Sunday
    assert _one(spark, days, "date", weekday_label)[6] == "月"
    assert _one(spark, days, "date", weekday_label)[9] == "日"


def test_display_strings_round_like_python(spark):
    assert _one(spark, [2000.0, -13.0, 0.0, 0.5, 1.5, 2.5, -0.4, None], "double", signed_int_text) == [
        "+2000", "-13", "+0", "+0", "+2", "+2", "-0", None]
    assert _one(spark, [2930.0, 2.5, 3.5, 0.49], "double", int_text) == ["2930", "2", "4", "0"]
    assert _one(spark, [0.5, 0.0, 0.4425], "double", percent_text) == ["50.0%", "0.0%", "44.2%"]


def test_win_rate_cells(spark):
    cells = ["43.1%(56/130)", " 44.0%(11/25) ", "43.1%", "abc", "", "1.2.3%(1/2)", ".5%"]
    got = [(r.rate, r.wins, r.units, r.ok) for r in _one(spark, cells, "string", win_rate_parts)]
    assert got == [(0.431, 56, 130, True), (0.44, 11, 25, True), (0.431, 0, 0, True), (0.0, 0, 0, True),
                   (0.0, 0, 0, True), (None, None, None, False), (0.005, 0, 0, True)]


def test_strip_and_last_digit(spark):
    assert _one(spark, ["　 a b\xa0\n", "x", "", None], "string", unicode_strip) == ["a b", "x", "", None]
    assert _one(spark, ["1001", "10A", "１２", "", "7 "], "string", last_digit) == [1, 0, 2, 0, 0]
