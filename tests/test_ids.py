"""Consecutive ids assigned in parallel equal a plain enumeration in order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hallscope.operators.ids import consecutive_ids, running_sums


def test_ids_follow_the_order(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(-5000, 5000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(5)
    got = sorted((r.k, r.id) for r in consecutive_ids(df, ["k"], 100, partitions=7).collect())
    assert got == [(k, 101 + i) for i, k in enumerate(sorted(keys))]


def test_more_partitions_than_rows_and_no_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    assert sorted((r.k, r.id) for r in consecutive_ids(df, ["k"], 0, partitions=16).collect()) == \
        [(1, 1), (2, 2), (3, 3)]
    assert consecutive_ids(df.where("k > 9"), ["k"], 0).count() == 0


def test_sums_of_the_rows_before(spark):
    rnd = random.Random(11)
    rows = [(k, rnd.randrange(5)) for k in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long, size long").repartition(3)
    got = {r.k: (r.first, r.place) for r in
           running_sums(df, ["k"], {"first": F.col("size"), "place": F.lit(1)}, partitions=7).collect()}
    assert got == {k: (sum(n for other, n in rows if other < k), sum(other < k for other, _ in rows)) for k, _ in rows}
