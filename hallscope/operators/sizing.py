"""Size-checked broadcasting.

A side is broadcast only after its size in bytes is checked against a limit;
beyond it the join is left to the planner (sort-merge, or adaptive
broadcast when runtime sizes allow, and adaptive skew splitting when a
join key has few values).  It is used on data that is already
materialised (checkpointed) or on small dimension inputs (manifests,
template catalogue), so the check costs one small job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes up to which a join side may be shipped whole to every task.
BROADCAST_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: its texts, and 16 for every column."""
    size = F.lit(16 * len(df.columns)).cast("bigint")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
        elif kind.startswith(("array", "map", "struct", "variant")):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df``."""
    return F.broadcast(df) if (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_bytes else df
