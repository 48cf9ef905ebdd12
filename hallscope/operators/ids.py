"""Consecutive ids in a given order, assigned in parallel.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Here the rows are range-partitioned by the order instead; each
partition counts its rows, a running sum over those counts (one row per
partition) gives every partition its first id, and rows are numbered within
their own partition.  Rows that take several ids each, such as a day with its
units, are summed up in the same way.  The partitioned rows are checkpointed first, so the
counts and the numbering read the same partitioning even when a task is
re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, order: list[str], sums: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """``df`` with, for each name of ``sums``, the sum of that column over all
    rows before this one in ``order`` (the order columns must identify a row).
    Without ``partitions`` the ranges are as large as the session's shuffles make them."""
    parts = (df.withColumns({f"_of_{k}": v for k, v in sums.items()})
             .repartitionByRange(*([partitions] if partitions else []), *order)
             .withColumn("_part", F.spark_partition_id())
             .checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_part").agg(*[F.sum(f"_of_{k}").alias(f"_in_{k}") for k in sums])
               .select("_part", *[F.coalesce(F.sum(f"_in_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in sums]))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = {k: (F.col(f"_off_{k}") + F.coalesce(F.sum(f"_of_{k}").over(within), F.lit(0))).cast("bigint") for k in sums}
    return (parts.join(F.broadcast(offsets), "_part").withColumns(found)
            .drop("_part", *[f"{part}_{k}" for k in sums for part in ("_of", "_off")]))


def consecutive_ids(df: DataFrame, order: list[str], start: int, name: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = start + 1, start + 2, ... in ``order``, as in :func:`running_sums`."""
    return running_sums(df, order, {name: F.lit(1)}, partitions).withColumn(name, F.col(name) + F.lit(start + 1))
