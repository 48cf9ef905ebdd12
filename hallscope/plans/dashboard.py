"""Dashboard queries over the stored tables of one store folder.

Each public function takes ``(spark, base_dir)`` and returns a lazy
DataFrame; the parameters a dashboard user would pick (hall, period,
machine, keyword) are keyword arguments with the defaults used by the
nightly batch.  Values that depend on the data (the smallest hall, the
hall with most rows) are computed by Spark and joined in, never collected
to the driver.

``*_SQL`` constants state the same results in plain SQL over the tables
registered under their own names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.functions.display import int_text, percent_text, signed_int_text
from hallscope.operators import profiles as P
from hallscope.operators.forecast import forecast_days, forecast_wins
from hallscope.operators.levels import difference_percentiles as merge_percentiles
from hallscope.operators.levels import difference_sketches
from hallscope.operators.levels import level_shifts as find_level_shifts
from hallscope.operators.store import new_batch_id, path_exists
from hallscope.session import work_dir
from hallscope.sources.tables import Tables


def _units(t: Tables) -> DataFrame:
    return P.units_with_day(t.daily_summaries, t.unit_details)


def _unit_sums(t: Tables, key: str = "machine_name") -> DataFrame:
    return P.unit_sums_with_day(t.daily_summaries, t.unit_details, key)


# ----------------------------------------------------------------- scans

def scan_halls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored halls: id, name, prefecture."""
    return Tables(spark, base_dir).halls.select("hall_id", "name", "pref")


SCAN_HALLS_SQL = "SELECT hall_id, name, pref FROM halls"


def scan_daily_summaries(spark: SparkSession, base_dir: str, start: str = "2025-06-01",
                         end: str = "2026-06-30") -> DataFrame:
    """Daily summaries of the smallest hall id in [start, end], newest first."""
    s = Tables(spark, base_dir).daily_summaries
    # as a literal, the hall reaches the Parquet scan
    hall = s.agg(F.min("hall_id")).first()[0]
    return (s.where((F.col("hall_id") == F.lit(hall)) & F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .select(*P.DAY_COLUMNS).orderBy(F.desc("date")))


SCAN_DAILY_SUMMARIES_SQL = """
SELECT hall_id, date, day_of_week, total_difference, avg_difference, avg_games, win_rate,
       win_units, total_units
FROM daily_summaries
WHERE hall_id = (SELECT min(hall_id) FROM daily_summaries)
  AND date BETWEEN DATE '2025-06-01' AND DATE '2026-06-30'
ORDER BY date DESC
"""


def scan_unit_details(spark: SparkSession, base_dir: str, start: str = "2025-10-01",
                      end: str = "2026-03-31") -> DataFrame:
    """Unit rows with their day for the hall with the most unit rows (ties to
    the smaller id) in [start, end]."""
    t = Tables(spark, base_dir)
    # rows are counted per day before they meet the days
    per_day = t.unit_details.groupBy("summary_id").agg(F.count(F.lit(1)).alias("n"))
    counts = t.daily_summaries.join(per_day, "summary_id").groupBy("hall_id").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("hall_id")).first()
    days = t.daily_summaries.where((F.col("hall_id") == F.lit(top and top["hall_id"]))
                                   & F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return (P.units_with_day(days, t.unit_details)
            .select("unit_id", "date", "machine_name", "unit_number", "unit_number_tail",
                    "games", "difference", "bb_count", "rb_count", "composite_probability",
                    "bb_probability", "rb_probability"))


SCAN_UNIT_DETAILS_SQL = """
WITH u AS (SELECT u.*, d.hall_id, d.date FROM unit_details u JOIN daily_summaries d USING (summary_id)),
top AS (SELECT hall_id FROM u GROUP BY hall_id ORDER BY count(*) DESC, hall_id LIMIT 1)
SELECT unit_id, date, machine_name, unit_number, unit_number_tail, games, difference, bb_count,
       rb_count, composite_probability, bb_probability, rb_probability
FROM u WHERE hall_id = (SELECT hall_id FROM top)
  AND date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
"""


def distinct_machines(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.distinct_machines(_unit_sums(Tables(spark, base_dir)))


DISTINCT_MACHINES_SQL = """
SELECT hall_id, CAST(row_number() OVER (PARTITION BY hall_id ORDER BY machine_name) - 1 AS INTEGER) AS pos,
       machine_name
FROM (SELECT DISTINCT d.hall_id, u.machine_name FROM unit_details u JOIN daily_summaries d USING (summary_id))
"""


def search_machines(spark: SparkSession, base_dir: str, keyword: str = "s幻影") -> DataFrame:
    return P.search_machines(_units(Tables(spark, base_dir)), keyword)


SEARCH_MACHINES_SQL = """
SELECT DISTINCT d.hall_id, u.machine_name
FROM unit_details u JOIN daily_summaries d USING (summary_id)
WHERE contains(lower(u.machine_name), lower('s幻影'))
"""


def machine_detail(spark: SparkSession, base_dir: str,
                   machine: str = "スマスロ蒼穹の覇者") -> DataFrame:
    return P.machine_detail(_units(Tables(spark, base_dir)), machine)


MACHINE_DETAIL_SQL = """
SELECT u.unit_id, d.hall_id, d.date, u.unit_number AS unit_no, u.games, u.difference,
       u.bb_count AS bb, u.rb_count AS rb, u.composite_probability AS composite,
       u.bb_probability AS bb_prob, u.rb_probability AS rb_prob
FROM unit_details u JOIN daily_summaries d USING (summary_id)
WHERE u.machine_name = 'スマスロ蒼穹の覇者'
"""


# ------------------------------------------------------------ store level

def kpi_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.kpi_store(Tables(spark, base_dir).daily_summaries)


KPI_STORE_SQL = """
SELECT hall_id, avg(total_difference) AS mean_total_difference,
       avg(avg_difference) AS mean_avg_difference, avg(avg_games) AS mean_avg_games,
       avg(win_rate) AS mean_win_rate, count(*) AS days
FROM daily_summaries GROUP BY hall_id
"""


def format_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display strings of the store KPIs (Python rounding rules)."""
    k = P.kpi_store(Tables(spark, base_dir).daily_summaries)
    return k.select("hall_id",
                    signed_int_text(F.col("mean_total_difference")).alias("total_txt"),
                    signed_int_text(F.col("mean_avg_difference")).alias("avg_txt"),
                    int_text(F.col("mean_avg_games")).alias("games_txt"),
                    percent_text(F.col("mean_win_rate")).alias("win_txt"))


_WEEKDAY_VALUES = "VALUES ('月', 0), ('火', 1), ('水', 2), ('木', 3), ('金', 4), ('土', 5), ('日', 6)"


def dow_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.dow_store(Tables(spark, base_dir).daily_summaries)


DOW_STORE_SQL = f"""
WITH w(dow, dow_idx) AS ({_WEEKDAY_VALUES}),
h AS (SELECT DISTINCT hall_id FROM daily_summaries),
a AS (SELECT hall_id, day_of_week AS dow, avg(avg_difference) AS avg_difference,
             avg(win_rate) AS win_rate, count(*) AS days
      FROM daily_summaries GROUP BY hall_id, day_of_week)
SELECT h.hall_id, w.dow, CAST(w.dow_idx AS INTEGER) AS dow_idx, a.avg_difference, a.win_rate,
       coalesce(a.days, 0) AS days
FROM h CROSS JOIN w LEFT JOIN a ON a.hall_id = h.hall_id AND a.dow = w.dow
"""


def chart_sign(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.chart_sign(P.dow_store(Tables(spark, base_dir).daily_summaries))


CHART_SIGN_SQL = f"""
WITH w(dow, dow_idx) AS ({_WEEKDAY_VALUES}),
h AS (SELECT DISTINCT hall_id FROM daily_summaries),
a AS (SELECT hall_id, day_of_week AS dow, avg(avg_difference) AS avg_difference
      FROM daily_summaries GROUP BY hall_id, day_of_week)
SELECT h.hall_id, w.dow,
       CASE WHEN a.avg_difference > 0 THEN 'plus' WHEN a.avg_difference IS NOT NULL THEN 'minus' END AS sign
FROM h CROSS JOIN w LEFT JOIN a ON a.hall_id = h.hall_id AND a.dow = w.dow
"""


def daytail_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.daytail_store(Tables(spark, base_dir).daily_summaries)


DAYTAIL_STORE_SQL = """
SELECT hall_id, CAST(day(date) % 10 AS VARCHAR) AS tail, avg(avg_difference) AS avg_difference,
       avg(win_rate) AS win_rate, count(*) AS days
FROM daily_summaries GROUP BY 1, 2
"""

_EVENT_CASE = """CASE WHEN day(date) IN (7, 17, 27) THEN '7のつく日'
            WHEN day(date) IN (11, 22) OR day(date) = month(date) THEN 'ゾロ目の日'
            ELSE '通常日' END"""


def event_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.event_store(Tables(spark, base_dir).daily_summaries)


EVENT_STORE_SQL = f"""
SELECT hall_id, {_EVENT_CASE} AS event, avg(avg_difference) AS avg_difference,
       avg(win_rate) AS win_rate, count(*) AS days
FROM daily_summaries GROUP BY 1, 2
"""


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.date_bounds(Tables(spark, base_dir).daily_summaries)


DATE_BOUNDS_SQL = """
SELECT hall_id, min(date) AS min_date, max(date) AS max_date FROM daily_summaries GROUP BY hall_id
"""


def period_last_30(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.last_days_window(Tables(spark, base_dir).daily_summaries, 30).select(*P.DAY_COLUMNS)


PERIOD_LAST_30_SQL = """
SELECT d.hall_id, d.date, d.day_of_week, d.total_difference, d.avg_difference, d.avg_games,
       d.win_rate, d.win_units, d.total_units
FROM daily_summaries d JOIN (SELECT hall_id, max(date) AS m FROM daily_summaries GROUP BY hall_id) b
  USING (hall_id)
WHERE d.date BETWEEN b.m - INTERVAL 30 DAY AND b.m
"""


def period_custom(spark: SparkSession, base_dir: str, start: str = "2025-12-01",
                  end: str = "2026-02-28") -> DataFrame:
    return P.custom_period(Tables(spark, base_dir).daily_summaries, start, end).select(*P.DAY_COLUMNS)


PERIOD_CUSTOM_SQL = """
SELECT d.hall_id, d.date, d.day_of_week, d.total_difference, d.avg_difference, d.avg_games,
       d.win_rate, d.win_units, d.total_units
FROM daily_summaries d JOIN (SELECT hall_id, min(date) AS lo, max(date) AS hi
                             FROM daily_summaries GROUP BY hall_id) b USING (hall_id)
WHERE d.date >= greatest(DATE '2025-12-01', b.lo) AND d.date <= least(DATE '2026-02-28', b.hi)
"""


def halls_with_both(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.halls_with_both(t.halls, t.daily_summaries, t.unit_details, 30)


HALLS_WITH_BOTH_SQL = """
WITH w AS (SELECT d.summary_id, d.hall_id FROM daily_summaries d
           JOIN (SELECT hall_id, max(date) AS m FROM daily_summaries GROUP BY hall_id) b USING (hall_id)
           WHERE d.date BETWEEN b.m - INTERVAL 30 DAY AND b.m),
dc AS (SELECT hall_id, count(*) AS days FROM w GROUP BY hall_id),
uc AS (SELECT w.hall_id, count(*) AS units FROM unit_details u JOIN w USING (summary_id) GROUP BY w.hall_id)
SELECT h.hall_id, h.name, dc.days, uc.units FROM halls h JOIN dc USING (hall_id) JOIN uc USING (hall_id)
"""


def hall_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.hall_by_name(t.hall_roster, t.halls)


HALL_BY_NAME_SQL = """
SELECT r.entry_no, r.name, h.hall_id FROM hall_roster r LEFT JOIN halls h ON h.name = r.name
"""


def weekday_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.weekday_check(Tables(spark, base_dir).daily_summaries)


WEEKDAY_CHECK_SQL = """
SELECT hall_id, date, day_of_week, expected FROM (
  SELECT hall_id, date, day_of_week,
         ['月', '火', '水', '木', '金', '土', '日'][isodow(date)] AS expected
  FROM daily_summaries)
WHERE day_of_week IS DISTINCT FROM expected
"""


def summary_unit_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.summary_unit_reconcile(t.daily_summaries, t.unit_details)


SUMMARY_UNIT_RECONCILE_SQL = """
WITH a AS (SELECT summary_id, count(*) AS n, sum(difference) AS s,
                  count(*) FILTER (WHERE difference > 0) AS w
           FROM unit_details GROUP BY summary_id)
SELECT d.hall_id, d.date, coalesce(a.n, 0) AS unit_rows, coalesce(a.s, 0) AS unit_sum,
       coalesce(a.w, 0) AS unit_wins, d.total_units - coalesce(a.n, 0) AS unit_gap,
       d.total_difference - coalesce(a.s, 0) AS diff_gap, d.win_units - coalesce(a.w, 0) AS win_gap
FROM daily_summaries d LEFT JOIN a USING (summary_id)
"""


def day_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored day with its weekday (from the date), day-of-month tail
    and event class: the keys the store profiles group by."""
    return P.day_classes(Tables(spark, base_dir).daily_summaries)


DAY_CLASSES_SQL = f"""
SELECT hall_id, date, ['月', '火', '水', '木', '金', '土', '日'][isodow(date)] AS weekday,
       CAST(day(date) % 10 AS VARCHAR) AS tail, {_EVENT_CASE} AS event
FROM daily_summaries
"""


def kpi_last_30(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store KPIs over each hall's last-30-days window, anchored on the
    hall's own latest stored date."""
    return P.kpi_last_days(Tables(spark, base_dir).daily_summaries, 30)


KPI_LAST_30_SQL = """
WITH w AS (SELECT d.* FROM daily_summaries d
           JOIN (SELECT hall_id, max(date) AS m FROM daily_summaries GROUP BY hall_id) b USING (hall_id)
           WHERE d.date BETWEEN b.m - INTERVAL 30 DAY AND b.m)
SELECT hall_id, min(date) AS first_date, max(date) AS last_date,
       avg(total_difference) AS mean_total_difference, avg(avg_difference) AS mean_avg_difference,
       avg(avg_games) AS mean_avg_games, avg(win_rate) AS mean_win_rate, count(*) AS days
FROM w GROUP BY hall_id
"""


def unit_tail_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored unit rows whose unit-number tail disagrees with their unit number."""
    return P.unit_tail_check(Tables(spark, base_dir).unit_details)


# Full-width digits map to their ASCII value before the last character is read.
UNIT_TAIL_CHECK_SQL = """
SELECT unit_id, summary_id, unit_number, unit_number_tail, expected FROM (
  SELECT unit_id, summary_id, unit_number, unit_number_tail,
         coalesce(CASE WHEN regexp_matches(translate(right(unit_number, 1), '０１２３４５６７８９',
                                                     '0123456789'), '^[0-9]$')
                       THEN CAST(translate(right(unit_number, 1), '０１２３４５６７８９', '0123456789')
                                 AS INTEGER) END, 0) AS expected
  FROM unit_details)
WHERE unit_number_tail IS DISTINCT FROM expected
"""


# ---------------------------------------------------------- machine level

_UNITS_CTE = """u AS (SELECT u.*, d.hall_id, d.date, d.day_of_week
       FROM unit_details u JOIN daily_summaries d USING (summary_id))"""

_UNIT_MEASURES = """count(*) AS units, sum(difference) AS sum_difference,
       sum(difference)::DOUBLE / count(*) AS avg_difference,
       sum(games)::DOUBLE / count(*) AS avg_games,
       count(*) FILTER (WHERE difference > 0) AS wins,
       (count(*) FILTER (WHERE difference > 0))::DOUBLE / count(*) AS win_share"""


def kpi_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.kpi_machine(_unit_sums(Tables(spark, base_dir)))


KPI_MACHINE_SQL = f"""
WITH {_UNITS_CTE}, g AS (SELECT hall_id, machine_name, {_UNIT_MEASURES} FROM u GROUP BY 1, 2)
SELECT hall_id, machine_name, units, avg_difference, avg_games, wins, win_share FROM g
"""


def dow_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.dow_machine(_unit_sums(Tables(spark, base_dir)))


DOW_MACHINE_SQL = f"""
WITH {_UNITS_CTE}, w(dow, dow_idx) AS ({_WEEKDAY_VALUES}),
k AS (SELECT DISTINCT hall_id, machine_name FROM u),
g AS (SELECT hall_id, machine_name, day_of_week AS dow, {_UNIT_MEASURES} FROM u GROUP BY 1, 2, 3)
SELECT k.hall_id, k.machine_name, w.dow, CAST(w.dow_idx AS INTEGER) AS dow_idx, g.avg_difference,
       g.win_share, coalesce(g.units, 0) AS units
FROM k CROSS JOIN w LEFT JOIN g ON g.hall_id = k.hall_id AND g.machine_name = k.machine_name
                              AND g.dow = w.dow
"""


def daytail_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.daytail_machine(_unit_sums(Tables(spark, base_dir)))


DAYTAIL_MACHINE_SQL = f"""
WITH {_UNITS_CTE},
g AS (SELECT hall_id, machine_name, CAST(day(date) % 10 AS VARCHAR) AS tail, {_UNIT_MEASURES}
      FROM u GROUP BY 1, 2, 3)
SELECT hall_id, machine_name, tail, avg_difference, win_share, units FROM g
"""


def event_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.event_machine(_unit_sums(Tables(spark, base_dir)))


EVENT_MACHINE_SQL = f"""
WITH {_UNITS_CTE},
g AS (SELECT hall_id, machine_name, {_EVENT_CASE} AS event, {_UNIT_MEASURES} FROM u GROUP BY 1, 2, 3)
SELECT hall_id, machine_name, event, avg_difference, win_share, units FROM g
"""


def unit_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.unit_tail(_unit_sums(Tables(spark, base_dir), "unit_number_tail"))


UNIT_TAIL_SQL = f"""
WITH {_UNITS_CTE}, g AS (SELECT hall_id, unit_number_tail, {_UNIT_MEASURES} FROM u GROUP BY 1, 2)
SELECT hall_id, unit_number_tail, avg_difference, 100 * win_share AS win_pct, units FROM g
"""


def machine_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.machine_ranking(_unit_sums(Tables(spark, base_dir)))


MACHINE_RANKING_SQL = f"""
WITH {_UNITS_CTE}, g AS (SELECT hall_id, machine_name, {_UNIT_MEASURES} FROM u GROUP BY 1, 2)
SELECT hall_id,
       CAST(row_number() OVER (PARTITION BY hall_id ORDER BY avg_difference DESC, machine_name) - 1
            AS INTEGER) AS rank,
       machine_name, sum_difference AS total_difference, avg_difference, avg_games,
       100 * win_share AS win_pct, units
FROM g
"""


def machine_unit_tail(spark: SparkSession, base_dir: str,
                      machine: str = "スマスロ蒼穹の覇者") -> DataFrame:
    """Unit-number tail profile per hall for one machine (exact name)."""
    return P.machine_unit_tail(_units(Tables(spark, base_dir)), machine)


MACHINE_UNIT_TAIL_SQL = f"""
WITH {_UNITS_CTE}, g AS (SELECT hall_id, unit_number_tail, {_UNIT_MEASURES} FROM u
                        WHERE machine_name = 'スマスロ蒼穹の覇者' GROUP BY 1, 2)
SELECT hall_id, unit_number_tail, avg_difference, 100 * win_share AS win_pct, units FROM g
"""


def machine_ranking_last_30(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machine ranking per hall over the hall's last-30-days window (the
    dashboard's default period): unit rows of the days in the window only."""
    t = Tables(spark, base_dir)
    days = P.last_days_window(t.daily_summaries, 30)
    return P.machine_ranking(P.unit_sums_with_day(days, t.unit_details, "machine_name"))


MACHINE_RANKING_LAST_30_SQL = f"""
WITH w AS (SELECT d.* FROM daily_summaries d
           JOIN (SELECT hall_id, max(date) AS m FROM daily_summaries GROUP BY hall_id) b USING (hall_id)
           WHERE d.date BETWEEN b.m - INTERVAL 30 DAY AND b.m),
u AS (SELECT u.*, w.hall_id, w.date FROM unit_details u JOIN w USING (summary_id)),
g AS (SELECT hall_id, machine_name, {_UNIT_MEASURES} FROM u GROUP BY 1, 2)
SELECT hall_id,
       CAST(row_number() OVER (PARTITION BY hall_id ORDER BY avg_difference DESC, machine_name) - 1
            AS INTEGER) AS rank,
       machine_name, sum_difference AS total_difference, avg_difference, avg_games,
       100 * win_share AS win_pct, units
FROM g
"""


# ------------------------------------------------------------ nightly batch

DASHBOARD_TABLES = ("kpi_store", "kpi_machine", "dow_store", "dow_machine", "daytail_store",
                    "daytail_machine", "event_store", "event_machine", "unit_tail", "machine_ranking")


def dashboard_outputs(summaries: DataFrame, units: DataFrame) -> dict[str, DataFrame]:
    """All dashboard tables from one snapshot of the store.

    The stored days are checkpointed once, and the unit rows are scanned
    **once**: a grouping-sets aggregate gives additive totals per (day,
    machine) and per (day, unit tail), joined to their day and checkpointed.
    Every machine and tail table is then a re-aggregation of those totals,
    so the largest table is neither re-read nor re-shuffled per output."""
    days = summaries.select("summary_id", *P.DAY_COLUMNS).checkpoint()
    totals = (P.day_unit_totals(units)
              .join(days.select("summary_id", "hall_id", "date", "day_of_week"), "summary_id")
              .checkpoint())
    machine = totals.where(F.col("_set") == "machine")
    tail = totals.where(F.col("_set") == "tail")
    return {
        "kpi_store": P.kpi_store(days),
        "kpi_machine": P.kpi_machine(machine),
        "dow_store": P.dow_store(days),
        "dow_machine": P.dow_machine(machine),
        "daytail_store": P.daytail_store(days),
        "daytail_machine": P.daytail_machine(machine),
        "event_store": P.event_store(days),
        "event_machine": P.event_machine(machine),
        "unit_tail": P.unit_tail(tail),
        "machine_ranking": P.machine_ranking(machine),
    }


def write_dashboards(days: DataFrame, units: DataFrame, out_dir: str) -> DataFrame:
    """Write every dashboard table as one set below ``out_dir``, in a folder of
    this run, named by time (the last is current).  Returns one row per table
    with its row count, read back from what was written."""
    read, out = days.sparkSession.read, f"{out_dir.rstrip('/')}/{new_batch_id()}"
    outputs = dashboard_outputs(days, units)
    # the ten writes read the same checkpointed totals and are independent
    # jobs; submitting them together keeps the cluster busy while each
    # small job schedules
    with ThreadPoolExecutor(max_workers=len(DASHBOARD_TABLES)) as pool:
        for f in [pool.submit(outputs[name].write.parquet, f"{out}/{name}") for name in DASHBOARD_TABLES]:
            f.result()
    counts = None
    for name in DASHBOARD_TABLES:
        c = read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def dashboard_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every dashboard table of the stored tables, written as one set."""
    t = Tables(spark, base_dir)
    return write_dashboards(t.daily_summaries, t.unit_details, out_dir or work_dir(spark, "dashboards"))


# ------------------------------------------------------ periods and filters

PERIOD_DAYS = (30, 60, 90)


def preset_periods(days: DataFrame) -> DataFrame:
    """``days`` once for each period they lie in: a hall's last 30, 60 and 90 days, and all."""
    latest = days.groupBy("hall_id").agg(F.max("date").alias("_max"))
    inside = [F.when(F.col("date") >= F.date_sub("_max", n), F.lit(str(n))) for n in PERIOD_DAYS]
    return days.join(latest, "hall_id").withColumn("period", F.explode(F.array_compact(F.array(*inside, F.lit("all")))))


def dashboard_periods(spark: SparkSession, base_dir: str, hall_id: int | None = None, machine: str | None = None,
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """Every profile of every hall, preset period and machine in one table.

    ``hall_id`` and ``machine`` narrow the result to one of each; with
    ``start`` and ``end`` there is one period, ``custom``, instead of the last
    30, 60 and 90 days and all days.  Unit rows are summed per day, machine
    and tail before they meet the days, so only those sums are joined."""
    t = Tables(spark, base_dir)
    days = t.daily_summaries
    if hall_id is not None:
        days = days.where(F.col("hall_id") == hall_id)
    if start and end:
        days = P.custom_period(days, start, end).withColumn("period", F.lit("custom"))
    else:
        days = preset_periods(days)
    # Profiles group by hall_id; here that is a hall in one period.
    days = days.select("summary_id", F.struct("hall_id", "period").alias("hall_id"), *P.DAY_COLUMNS[1:])
    sums = (P.as_totals(t.unit_details).groupBy("summary_id", "machine_name", "unit_number_tail")
            .agg(*[F.sum(c).alias(c) for c in P.TOTALS]))
    units = sums.join(days.select("summary_id", "hall_id", "date", "day_of_week"), "summary_id")
    by_machine = units.withColumn("hall_id", F.struct("hall_id", "machine_name"))

    def part(profile: str, rows: DataFrame, label: str | None, n: str, win, per_machine: bool, **kpi) -> DataFrame:
        nothing = {"avg_games": "double", "total_difference": "double", "rank": "int"}
        return rows.select(
            F.col("hall_id"), (F.col("machine_name") if per_machine else F.lit(None).cast("string")).alias("machine_name"),
            F.lit(profile).alias("profile"), (F.col(label).cast("string") if label else F.lit("")).alias("label"),
            F.col(kpi.pop("avg", "avg_difference")).cast("double").alias("avg_difference"), win.cast("double").alias("win_rate"),
            F.col(n).cast("bigint").alias("n"),
            *[(F.col(kpi[c]) if c in kpi else F.lit(None)).cast(kind).alias(c) for c, kind in nothing.items()])

    rate, share, percent = F.col("win_rate"), F.col("win_share"), F.col("win_pct") / 100
    tails = P.unit_tail(by_machine).select("hall_id.*", "unit_number_tail", "avg_difference", "win_pct", "units")
    whole = [
        part("kpi", P.kpi_store(days), None, "days", F.col("mean_win_rate"), False, avg="mean_avg_difference",
             avg_games="mean_avg_games", total_difference="mean_total_difference"),
        part("dow", P.dow_store(days), "dow", "days", rate, False),
        part("daytail", P.daytail_store(days), "tail", "days", rate, False),
        part("event", P.event_store(days), "event", "days", rate, False),
        part("unit_tail", P.unit_tail(units), "unit_number_tail", "units", percent, False),
    ]
    machines = [
        part("kpi", P.machine_ranking(units), None, "units", percent, True, avg_games="avg_games",
             total_difference="total_difference", rank="rank"),
        part("dow", P.dow_machine(units), "dow", "units", share, True),
        part("daytail", P.daytail_machine(units), "tail", "units", share, True),
        part("event", P.event_machine(units), "event", "units", share, True),
        part("unit_tail", tails, "unit_number_tail", "units", percent, True),
    ]
    rows = reduce(DataFrame.unionByName, machines)
    if machine is not None:
        rows = rows.where(F.col("machine_name") == machine)
    else:
        rows = rows.unionByName(reduce(DataFrame.unionByName, whole).join(units.select("hall_id").distinct(), "hall_id", "left_semi"))
    return rows.select("hall_id.*", *rows.columns[1:])


def win_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each unit of each hall is to win on a day of the hall's last 30,
    learned from the days before them."""
    t = Tables(spark, base_dir)
    return forecast_wins(t.daily_summaries, t.unit_details)


def day_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to expect of each of a hall's last 30 days, best first, learned from the days before them."""
    return forecast_days(Tables(spark, base_dir).daily_summaries)


def _unit_days(t: Tables) -> DataFrame:
    return P.units_with_day(t.daily_summaries, t.unit_details).select("hall_id", "date", "machine_name", "difference")


def level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a machine's results in a hall moved to another level, and by how much."""
    return find_level_shifts(_unit_days(Tables(spark, base_dir)))


def difference_percentiles(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None,
                           sketch_dir: str | None = None) -> DataFrame:
    """What a typical unit wins or loses per hall, period and machine.

    Periods are those of :func:`dashboard_periods`.  Sketches of each day's
    differences are written to ``sketch_dir``; where they lie there already, as
    for another period, no unit row is read."""
    t = Tables(spark, base_dir)
    path = f"{(sketch_dir or work_dir(spark, 'sketches')).rstrip('/')}/difference_sketches.parquet"
    if not path_exists(spark, path):
        difference_sketches(_unit_days(t)).write.parquet(path)
    days = t.daily_summaries
    periods = P.custom_period(days, start, end).withColumn("period", F.lit("custom")) if start and end else preset_periods(days)
    return merge_percentiles(spark.read.parquet(path), periods)
