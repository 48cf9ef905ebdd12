"""Date classifications used by the dashboards: weekday label, day-of-month
tail and event-day class, all as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Japanese weekday labels, Monday first (index = Spark ``weekday()``).
WEEKDAYS = ("月", "火", "水", "木", "金", "土", "日")

#: Event-day classes in display order.
EVENT_NORMAL = "通常日"
EVENT_SEVEN = "7のつく日"
EVENT_DOUBLET = "ゾロ目の日"
EVENT_CLASSES = (EVENT_NORMAL, EVENT_SEVEN, EVENT_DOUBLET)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_label(date: Column | str) -> Column:
    """月..日 for Monday..Sunday of a DATE."""
    labels = F.array(*[F.lit(w) for w in WEEKDAYS])
    return F.element_at(labels, F.weekday(_col(date)) + 1)


def weekday_index(label: Column | str) -> Column:
    """0 for 月 .. 6 for 日; null for any other text."""
    labels = F.array(*[F.lit(w) for w in WEEKDAYS])
    pos = F.array_position(labels, _col(label)).cast("int")
    return F.when(pos > 0, pos - 1)


def day_tail(date: Column | str) -> Column:
    """Last digit of the day of month, as a one-character string."""
    return (F.dayofmonth(_col(date)) % 10).cast("string")


def event_class(date: Column | str) -> Column:
    """7のつく日 on the 7th/17th/27th; else ゾロ目の日 on the 11th, 22nd or when
    the day equals the month; else 通常日.  The 7-test comes first, so 7 July
    is a 7-day."""
    d = F.dayofmonth(_col(date))
    m = F.month(_col(date))
    return (F.when(d.isin(7, 17, 27), F.lit(EVENT_SEVEN))
            .when(d.isin(11, 22) | (d == m), F.lit(EVENT_DOUBLET))
            .otherwise(F.lit(EVENT_NORMAL)))
