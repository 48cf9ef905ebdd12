"""Display strings for dashboard numbers.

Formatting follows Python's ``format`` rules exactly: the exact binary value
is rounded half to even, and a negative value that rounds to zero keeps its
minus sign ('-0').  Java's formatter rounds the shortest decimal text half
up instead (43.15 -> 43.2 where Python gives 43.1), so this is one small
Arrow-batched pandas function; it only ever sees one row per hall.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _fmt(spec: str):
    @pandas_udf(StringType())
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or pd.isna(v) else format(float(v), spec))
    return fmt


_SIGNED_INT = _fmt("+.0f")
_PLAIN_INT = _fmt(".0f")
_ONE_DECIMAL = _fmt(".1f")


def signed_int_text(c: Column) -> Column:
    """'+2000', '-13', '+0', '-0' (sign always shown, no decimals)."""
    return _SIGNED_INT(c)


def int_text(c: Column) -> Column:
    """No decimals, no forced sign."""
    return _PLAIN_INT(c)


def percent_text(fraction: Column) -> Column:
    """100 * fraction with one decimal and a '%' sign: 0.5 -> '50.0%'."""
    return F.concat(_ONE_DECIMAL(fraction * 100), F.lit("%"))
