"""Upgrading installed files to a new release while the user's own edits stay: a merge of three versions, line by line."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType


def matching_lines(base: list[str], other: list[str]) -> dict[int, int]:
    """A longest common subsequence, as line numbers of ``base`` and ``other``.

    Of several, the one with the smallest numbers in ``base`` and then in
    ``other``, compared in order."""
    number = {line: k for k, line in enumerate({*base, *other})}
    lines = np.array([number[x] for x in other], np.int64)
    longest = np.zeros((len(base) + 1, len(other) + 1), np.int32)  # in what is left from each pair of lines on
    for i in range(len(base) - 1, -1, -1):
        with_line = np.where(lines == number[base[i]], longest[i + 1, 1:] + 1, 0)
        longest[i, :-1] = np.maximum.accumulate(np.maximum(longest[i + 1, :-1], with_line)[::-1])[::-1]
    found, j = {}, 0
    for i, line in enumerate(base):
        left = longest[i, j]
        if not left:
            break
        at = np.flatnonzero(lines[j:] == number[line])
        if len(at) and longest[i + 1, j + at[0] + 1] + 1 == left:
            found[i] = j + int(at[0])
            j = found[i] + 1
    return found


def merge_lines(base: list[str], own: list[str], new: list[str]) -> tuple[list[str], int, list[tuple[list[str], list[str]]]]:
    """``(merged lines, updates, conflicts)`` of a user's and a new version of ``base``.

    Between lines that all three have, the new version counts where the user
    changed nothing, else the user's.  An update is a stretch that only the new
    version changes, a conflict one where all three differ; both versions of its
    lines are returned."""
    in_own, in_new = matching_lines(base, own), matching_lines(base, new)
    merged, updates, conflicts = [], 0, []
    b = o = n = 0
    for at in [*sorted(in_own.keys() & in_new.keys()), None]:
        ends = (len(base), len(own), len(new)) if at is None else (at, in_own[at], in_new[at])
        old, mine, theirs = base[b:ends[0]], own[o:ends[1]], new[n:ends[2]]
        merged += theirs if mine == old else mine
        updates += mine == old != theirs
        if mine != old != theirs != mine:
            conflicts.append((mine, theirs))
        if at is not None:
            merged.append(base[at])
            b, o, n = (end + 1 for end in ends)
    return merged, updates, conflicts


_MERGED = StructType([StructField("merged", StringType()), StructField("updates", LongType()), StructField(
    "conflicts", ArrayType(StructType([StructField("own", StringType()), StructField("new", StringType())])))])


@F.pandas_udf(_MERGED)
def _merge(base: pd.Series, own: pd.Series, new: pd.Series) -> pd.DataFrame:
    rows = []
    for versions in zip(base, own, new):
        merged, updates, conflicts = merge_lines(*(v.split("\n") for v in versions))
        rows.append(("\n".join(merged), updates, [{"own": "\n".join(a), "new": "\n".join(b)} for a, b in conflicts]))
    return pd.DataFrame(rows, columns=_MERGED.fieldNames())


def upgrade_files(files: DataFrame) -> DataFrame:
    """``files`` (target_id, rel_path, base, own, new) with the struct column ``result``: merged, updates, conflicts."""
    return files.withColumn("result", _merge("base", "own", "new"))
