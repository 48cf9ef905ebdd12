"""The outlook on a hall's coming days, tried on many past windows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from hallscope.operators.forecast import forecast_days
from hallscope.sources.tables import read_table
from tests.conftest import data_root


def test_outlook_beats_the_hall_mean(spark):
    """Every table is cut at successive dates, so that over 1,000 days are forecast."""
    error = plain = n = 0
    for sub in ("sf0.01", "sf0.1"):
        table = read_table(spark, os.path.join(data_root(), sub), "daily_summaries").cache()
        rows = table.select("hall_id", "date", "avg_difference").collect()
        last = max(r.date for r in rows)
        for cut in (last - dt.timedelta(days=31 * k) for k in range(10)):
            got = {(r.hall_id, r.date): r.expected_difference for r in forecast_days(table.where(F.col("date") <= cut)).collect()}
            halls = defaultdict(dict)
            for r in rows:
                if r.date <= cut:
                    halls[r.hall_id][r.date] = r.avg_difference
            for hall, days in halls.items():
                start = max(days) - dt.timedelta(days=30)
                past = [y for d, y in days.items() if d < start]
                window = {d: y for d, y in days.items() if d >= start}
                assert len([1 for h, _ in got if h == hall]) == (31 if past else 0)
                if past:
                    error += sum((got[hall, d] - y) ** 2 for d, y in window.items())
                    plain += sum((sum(past) / len(past) - y) ** 2 for y in window.values())
                    n += len(window)
    assert n > 1000 and error <= 0.97 * plain


def test_outlook_ignores_results_of_the_window(spark, sf001):
    table = read_table(spark, sf001, "daily_summaries")
    first = table.groupBy("hall_id").agg(F.date_sub(F.max("date"), 30).alias("start")).agg(F.min("start")).first()[0]
    changed = table.withColumn("avg_difference", F.when(F.col("date") >= first, 7).otherwise(F.col("avg_difference")))
    earliest = table.groupBy("hall_id").agg(F.max("date").alias("last")).orderBy("last").first().hall_id
    a, b = (sorted(forecast_days(t).where(F.col("hall_id") == earliest).collect()) for t in (table, changed))
    assert a == b and len(a) == 31
    assert [r["rank"] for r in sorted(a, key=lambda r: (-r.expected_difference, r.date))] == list(range(31))
    assert len({r.expected_difference for r in a}) > 1
