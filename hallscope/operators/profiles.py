"""Dashboard operators over stored summaries and unit rows.

Two families of measures, kept apart on purpose:

* **store** profiles average the *daily* figures of ``daily_summaries``,
  each day weighted equally (an average of daily averages);
* **machine** profiles average *unit rows* of ``unit_details``.

Every operator is a plain grouped aggregate, which Spark runs as a partial
(map-side) aggregate followed by a final one, so a hot machine or hall only
ever sends one partial row per task through the shuffle.  Profiles over the
fixed list of seven weekdays aggregate the weekdays side by side in one row
per group (conditional sums) and unpivot it, so every weekday is listed
without a second scan, a cross join or a join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallscope.functions.calendar import WEEKDAYS, day_tail, event_class, weekday_label
from hallscope.functions.text import last_digit

DAY_COLUMNS = ("hall_id", "date", "day_of_week", "total_difference", "avg_difference",
               "avg_games", "win_rate", "win_units", "total_units")


def units_with_day(summaries: DataFrame, units: DataFrame) -> DataFrame:
    """Unit rows with the hall, date and weekday of their stored day.

    Inner join on ``summary_id``: unit rows without a stored day are dropped.
    The day side is projected to four columns first; Catalyst/AQE broadcast
    it when its measured size is under the broadcast threshold and fall back
    to a sort-merge join otherwise, so no unchecked broadcast is forced.
    """
    days = summaries.select("summary_id", "hall_id", "date", "day_of_week")
    return units.join(days, "summary_id", "inner")


def _share(wins: Column, total: Column) -> Column:
    """wins / total as a fraction, 0 when total is 0."""
    return F.coalesce(F.try_divide(wins.cast("double"), total.cast("double")), F.lit(0.0))


#: Additive per-group totals every machine measure is built from.
TOTALS = ("_n", "_sd", "_sg", "_w")


def as_totals(units: DataFrame) -> DataFrame:
    """Unit rows as additive totals (rows, sum of difference, sum of games,
    wins); rows that already carry totals (a pre-aggregate) pass through."""
    if "_n" in units.columns:
        return units
    return units.withColumns({
        "_n": F.lit(1).cast("bigint"), "_sd": F.col("difference"), "_sg": F.col("games"),
        "_w": (F.col("difference") > 0).cast("bigint")})


def _unit_aggs() -> list[Column]:
    return [
        F.sum("_n").alias("units"),
        F.sum("_sd").alias("sum_difference"),
        F.sum("_sg").alias("sum_games"),
        F.sum("_w").alias("wins"),
    ]


def unit_sums_with_day(summaries: DataFrame, units: DataFrame, key: str) -> DataFrame:
    """Unit totals per stored day and ``key``, with the hall, date and weekday of
    the day.  Units are summed where they are read, so the join with the days
    moves one row per day and key, however it is carried out."""
    sums = as_totals(units).groupBy("summary_id", key).agg(*[F.sum(c).alias(c) for c in TOTALS])
    return units_with_day(summaries, sums)


def day_unit_totals(units_by_day: DataFrame) -> DataFrame:
    """Unit totals per (summary_id, machine_name) and per (summary_id,
    unit_number_tail) from **one** scan of unit rows (grouping sets), with
    ``_set`` = 'machine' or 'tail'.  Every machine and tail profile can be
    rebuilt from these rows by summing, so a batch of dashboards reads the
    unit table once and shuffles only these partial sums."""
    t = as_totals(units_by_day)
    g = t.groupingSets([["summary_id", "machine_name"], ["summary_id", "unit_number_tail"]],
                       "summary_id", "machine_name", "unit_number_tail")
    out = g.agg(*[F.sum(c).alias(c) for c in TOTALS],
                F.grouping_id("summary_id", "machine_name", "unit_number_tail").alias("_gid"))
    # grouping_id is 1 when only unit_number_tail is rolled up (the machine set)
    return out.withColumn("_set", F.when(F.col("_gid") == 1, "machine").otherwise("tail")).drop("_gid")


def _unit_measures(grouped: DataFrame) -> DataFrame:
    """Means from exact integer sums (sum / count), so results do not depend
    on the order in which partial sums are combined."""
    return (grouped
            .withColumn("avg_difference", F.col("sum_difference") / F.col("units"))
            .withColumn("avg_games", F.col("sum_games") / F.col("units"))
            .withColumn("win_share", _share(F.col("wins"), F.col("units"))))


def _day_aggs() -> list[Column]:
    return [
        F.avg("avg_difference").alias("avg_difference"),
        F.avg("win_rate").alias("win_rate"),
        F.count(F.lit(1)).alias("days"),
    ]


# ---------------------------------------------------------------- store level

def _kpi_aggs() -> list[Column]:
    return [F.avg("total_difference").alias("mean_total_difference"),
            F.avg("avg_difference").alias("mean_avg_difference"),
            F.avg("avg_games").alias("mean_avg_games"),
            F.avg("win_rate").alias("mean_win_rate"),
            F.count(F.lit(1)).alias("days")]


def kpi_store(summaries: DataFrame) -> DataFrame:
    """Per hall: unweighted means of the daily figures and the day count."""
    return summaries.groupBy("hall_id").agg(*_kpi_aggs())


def _weekday_rows(fields: list[str]) -> Column:
    """The seven weekday rows of one aggregated key: (dow, dow_idx) plus the
    per-weekday columns ``<field><idx>`` renamed back to ``<field>``."""
    return F.inline(F.array(*[
        F.struct(F.lit(w).alias("dow"), F.lit(i).alias("dow_idx"),
                 *[F.col(f"{f}{i}").alias(f) for f in fields])
        for i, w in enumerate(WEEKDAYS)]))


def dow_store(summaries: DataFrame) -> DataFrame:
    """Per hall and each of the seven weekdays (also without data: null
    measures, 0 days): mean daily avg_difference and win_rate by stored label.

    One aggregate per hall computes the seven weekdays side by side
    (conditional sums and counts), then the row is unpivoted: no second scan
    and no join against a weekday list."""
    aggs = []
    for i, w in enumerate(WEEKDAYS):
        hit = F.col("day_of_week") == w
        aggs += [F.sum(F.when(hit, F.col("avg_difference"))).alias(f"sa{i}"),
                 F.count(F.when(hit, F.col("avg_difference"))).alias(f"ca{i}"),
                 F.sum(F.when(hit, F.col("win_rate"))).alias(f"sw{i}"),
                 F.count(F.when(hit, F.col("win_rate"))).alias(f"cw{i}"),
                 F.count(F.when(hit, F.lit(1))).alias(f"days{i}")]
    g = summaries.groupBy("hall_id").agg(*aggs)
    return g.select("hall_id", _weekday_rows(["sa", "ca", "sw", "cw", "days"])).select(
        "hall_id", "dow", F.col("dow_idx").cast("int").alias("dow_idx"),
        (F.col("sa") / F.col("ca")).alias("avg_difference"),
        (F.col("sw") / F.col("cw")).alias("win_rate"), "days")


def daytail_store(summaries: DataFrame) -> DataFrame:
    """Per hall and day-of-month tail present: mean daily figures."""
    return (summaries.withColumn("tail", day_tail("date"))
            .groupBy("hall_id", "tail").agg(*_day_aggs()))


def event_store(summaries: DataFrame) -> DataFrame:
    """Per hall and event class present: mean daily figures."""
    return (summaries.withColumn("event", event_class("date"))
            .groupBy("hall_id", "event").agg(*_day_aggs()))


def chart_sign(dow_profile: DataFrame) -> DataFrame:
    """Colour class of each weekday bar: plus when the mean is positive,
    minus when zero or negative, null without data."""
    return dow_profile.select(
        "hall_id", "dow",
        F.when(F.col("avg_difference") > 0, "plus")
         .when(F.col("avg_difference").isNotNull(), "minus").alias("sign"))


# -------------------------------------------------------------- machine level

def kpi_machine(units: DataFrame) -> DataFrame:
    """Per (hall, machine) over unit rows with their day."""
    g = _unit_measures(as_totals(units).groupBy("hall_id", "machine_name").agg(*_unit_aggs()))
    return g.select("hall_id", "machine_name", "units", "avg_difference", "avg_games",
                    "wins", "win_share")


def dow_machine(units: DataFrame) -> DataFrame:
    """Per (hall, machine) present and each of the seven weekdays, from one
    aggregate of additive totals (seven weekdays side by side, unpivoted)."""
    t = as_totals(units)
    aggs = []
    for i, w in enumerate(WEEKDAYS):
        hit = F.col("day_of_week") == w
        aggs += [F.sum(F.when(hit, F.col(c))).alias(f"{c}{i}") for c in ("_n", "_sd", "_w")]
    g = t.groupBy("hall_id", "machine_name").agg(*aggs)
    r = g.select("hall_id", "machine_name", _weekday_rows(["_n", "_sd", "_w"]))
    return r.select(
        "hall_id", "machine_name", "dow", F.col("dow_idx").cast("int").alias("dow_idx"),
        (F.col("_sd") / F.col("_n")).alias("avg_difference"),
        F.when(F.col("_n") > 0, _share(F.col("_w"), F.col("_n"))).alias("win_share"),
        F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("units"))


def daytail_machine(units: DataFrame) -> DataFrame:
    g = _unit_measures(as_totals(units).withColumn("tail", day_tail("date"))
                       .groupBy("hall_id", "machine_name", "tail").agg(*_unit_aggs()))
    return g.select("hall_id", "machine_name", "tail", "avg_difference", "win_share", "units")


def event_machine(units: DataFrame) -> DataFrame:
    g = _unit_measures(as_totals(units).withColumn("event", event_class("date"))
                       .groupBy("hall_id", "machine_name", "event").agg(*_unit_aggs()))
    return g.select("hall_id", "machine_name", "event", "avg_difference", "win_share", "units")


def unit_tail(units: DataFrame) -> DataFrame:
    """Per hall and unit-number tail: mean difference, win percent, rows."""
    g = _unit_measures(as_totals(units).groupBy("hall_id", "unit_number_tail").agg(*_unit_aggs()))
    return g.select("hall_id", "unit_number_tail", "avg_difference",
                    (F.col("win_share") * 100).alias("win_pct"), "units")


def rank_machines(kpis: DataFrame) -> DataFrame:
    """0-based rank within each hall by avg_difference descending, ties by
    machine name in byte order.  The window holds one row per machine of a
    hall, so its size is bounded by the machine catalogue, not by the data."""
    w = Window.partitionBy("hall_id").orderBy(F.desc("avg_difference"), F.asc("machine_name"))
    return kpis.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def machine_ranking(units: DataFrame) -> DataFrame:
    g = _unit_measures(as_totals(units).groupBy("hall_id", "machine_name").agg(*_unit_aggs()))
    g = g.select("hall_id", "machine_name",
                 F.col("sum_difference").alias("total_difference"), "avg_difference",
                 "avg_games", (F.col("win_share") * 100).alias("win_pct"), "units")
    return rank_machines(g).select("hall_id", "rank", "machine_name", "total_difference",
                                   "avg_difference", "avg_games", "win_pct", "units")


# ------------------------------------------------------- periods and lookups

def date_bounds(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("hall_id").agg(F.min("date").alias("min_date"),
                                            F.max("date").alias("max_date"))


def last_days_window(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Days of each hall within ``days`` days of the hall's own latest date,
    both ends included.  The per-hall maximum is a small aggregate joined
    back (one row per hall), not a window over all days of a hall."""
    bounds = summaries.groupBy("hall_id").agg(F.max("date").alias("_max"))
    return (summaries.join(bounds, "hall_id")
            .where(F.col("date").between(F.date_sub("_max", days), F.col("_max")))
            .drop("_max"))


def custom_period(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Days of each hall in [start, end] clamped to the hall's own bounds."""
    bounds = date_bounds(summaries)
    lo = F.greatest(F.to_date(F.lit(start)), F.col("min_date"))
    hi = F.least(F.to_date(F.lit(end)), F.col("max_date"))
    return (summaries.join(bounds, "hall_id")
            .where((F.col("date") >= lo) & (F.col("date") <= hi))
            .drop("min_date", "max_date"))


def halls_with_both(halls: DataFrame, summaries: DataFrame, units: DataFrame,
                    days: int = 30) -> DataFrame:
    """Halls having at least one day and one unit row in their last-N-days
    window, with both counts."""
    window_days = last_days_window(summaries, days).select("summary_id", "hall_id")
    day_counts = window_days.groupBy("hall_id").agg(F.count(F.lit(1)).alias("days"))
    unit_counts = (units.select("summary_id").join(window_days, "summary_id")
                   .groupBy("hall_id").agg(F.count(F.lit(1)).alias("units")))
    return (halls.select("hall_id", "name")
            .join(day_counts, "hall_id").join(unit_counts, "hall_id")
            .select("hall_id", "name", "days", "units"))


def hall_by_name(roster: DataFrame, halls: DataFrame) -> DataFrame:
    """Each roster entry with the id of the hall of exactly that name."""
    ids = halls.select(F.col("name").alias("_name"), "hall_id")
    return (roster.select("entry_no", "name")
            .join(ids, F.col("name") == F.col("_name"), "left")
            .select("entry_no", "name", "hall_id"))


def distinct_machines(units: DataFrame) -> DataFrame:
    """Distinct machine names per hall with their 0-based byte-order position.

    The window runs over the distinct names of one hall, bounded by the
    machine catalogue."""
    names = units.select("hall_id", "machine_name").distinct()
    w = Window.partitionBy("hall_id").orderBy("machine_name")
    return names.select("hall_id", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                        "machine_name")


def search_machines(units: DataFrame, keyword: str) -> DataFrame:
    """Distinct machine names per hall containing ``keyword`` ignoring case
    (Unicode lower-casing, literal match: '%' and '_' are plain characters).
    A blank keyword matches every name."""
    names = units.select("hall_id", "machine_name").distinct()
    return names.where(F.contains(F.lower("machine_name"), F.lower(F.lit(keyword))))


def machine_detail(units: DataFrame, machine: str) -> DataFrame:
    """Unit rows of one machine with display column names."""
    return (units.where(F.col("machine_name") == machine)
            .select("unit_id", "hall_id", "date",
                    F.col("unit_number").alias("unit_no"), "games", "difference",
                    F.col("bb_count").alias("bb"), F.col("rb_count").alias("rb"),
                    F.col("composite_probability").alias("composite"),
                    F.col("bb_probability").alias("bb_prob"),
                    F.col("rb_probability").alias("rb_prob")))


def weekday_check(summaries: DataFrame) -> DataFrame:
    """Stored days whose weekday label disagrees with the date."""
    return (summaries.select("hall_id", "date", "day_of_week",
                             weekday_label("date").alias("expected"))
            .where(~F.col("day_of_week").eqNullSafe(F.col("expected"))))


def summary_unit_reconcile(summaries: DataFrame, units: DataFrame) -> DataFrame:
    """Each stored day's reported figures against its stored unit rows.

    Unit rows are aggregated per summary_id first (partial aggregation keeps
    the shuffle at one row per day and task), then joined to the days."""
    per_day = units.groupBy("summary_id").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.sum("difference").alias("unit_sum"),
        F.count_if(F.col("difference") > 0).alias("unit_wins"))
    z = F.lit(0).cast("bigint")
    j = summaries.join(per_day, "summary_id", "left")
    return j.select(
        "hall_id", "date",
        F.coalesce("unit_rows", z).alias("unit_rows"),
        F.coalesce("unit_sum", z).alias("unit_sum"),
        F.coalesce("unit_wins", z).alias("unit_wins"),
        (F.col("total_units") - F.coalesce("unit_rows", z)).alias("unit_gap"),
        (F.col("total_difference") - F.coalesce("unit_sum", z)).alias("diff_gap"),
        (F.col("win_units") - F.coalesce("unit_wins", z)).alias("win_gap"))


def day_classes(summaries: DataFrame) -> DataFrame:
    """Each stored day with the calendar classes the profiles group by:
    weekday label recomputed from the date, day-of-month tail, event class."""
    return summaries.select("hall_id", "date", weekday_label("date").alias("weekday"),
                            day_tail("date").alias("tail"), event_class("date").alias("event"))


def unit_tail_check(units: DataFrame) -> DataFrame:
    """Stored unit rows whose ``unit_number_tail`` differs from the last
    character of ``unit_number`` read as a digit (0 when it is not one)."""
    return (units.select("unit_id", "summary_id", "unit_number", "unit_number_tail",
                         last_digit(F.col("unit_number")).alias("expected"))
            .where(~F.col("unit_number_tail").eqNullSafe(F.col("expected"))))


def machine_unit_tail(units: DataFrame, machine: str) -> DataFrame:
    """Unit-number tail profile narrowed to one machine: the dashboard's
    machine filter applies to this table (unlike the machine ranking)."""
    return unit_tail(units.where(F.col("machine_name") == machine))


def kpi_last_days(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Store KPIs over each hall's own last-N-days window (the dashboard's
    default view), with the window's first and last date."""
    return (last_days_window(summaries, days).groupBy("hall_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), *_kpi_aggs()))
