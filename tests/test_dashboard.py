"""Dashboard queries against their SQL statements run in DuckDB."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from hallscope.plans import dashboard as D
from tests.conftest import data_root, duck, rows_equal

CASES = [
    ("scan_halls", D.scan_halls, D.SCAN_HALLS_SQL),
    ("scan_daily_summaries", D.scan_daily_summaries, D.SCAN_DAILY_SUMMARIES_SQL),
    ("scan_unit_details", D.scan_unit_details, D.SCAN_UNIT_DETAILS_SQL),
    ("distinct_machines", D.distinct_machines, D.DISTINCT_MACHINES_SQL),
    ("search_machines", D.search_machines, D.SEARCH_MACHINES_SQL),
    ("machine_detail", D.machine_detail, D.MACHINE_DETAIL_SQL),
    ("kpi_store", D.kpi_store, D.KPI_STORE_SQL),
    ("dow_store", D.dow_store, D.DOW_STORE_SQL),
    ("chart_sign", D.chart_sign, D.CHART_SIGN_SQL),
    ("daytail_store", D.daytail_store, D.DAYTAIL_STORE_SQL),
    ("event_store", D.event_store, D.EVENT_STORE_SQL),
    ("date_bounds", D.date_bounds, D.DATE_BOUNDS_SQL),
    ("period_last_30", D.period_last_30, D.PERIOD_LAST_30_SQL),
    ("period_custom", D.period_custom, D.PERIOD_CUSTOM_SQL),
    ("halls_with_both", D.halls_with_both, D.HALLS_WITH_BOTH_SQL),
    ("hall_by_name", D.hall_by_name, D.HALL_BY_NAME_SQL),
    ("weekday_check", D.weekday_check, D.WEEKDAY_CHECK_SQL),
    ("summary_unit_reconcile", D.summary_unit_reconcile, D.SUMMARY_UNIT_RECONCILE_SQL),
    ("kpi_machine", D.kpi_machine, D.KPI_MACHINE_SQL),
    ("dow_machine", D.dow_machine, D.DOW_MACHINE_SQL),
    ("daytail_machine", D.daytail_machine, D.DAYTAIL_MACHINE_SQL),
    ("event_machine", D.event_machine, D.EVENT_MACHINE_SQL),
    ("unit_tail", D.unit_tail, D.UNIT_TAIL_SQL),
    ("machine_ranking", D.machine_ranking, D.MACHINE_RANKING_SQL),
    ("day_classes", D.day_classes, D.DAY_CLASSES_SQL),
    ("kpi_last_30", D.kpi_last_30, D.KPI_LAST_30_SQL),
    ("unit_tail_check", D.unit_tail_check, D.UNIT_TAIL_CHECK_SQL),
    ("machine_unit_tail", D.machine_unit_tail, D.MACHINE_UNIT_TAIL_SQL),
    ("machine_ranking_last_30", D.machine_ranking_last_30, D.MACHINE_RANKING_LAST_30_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, fn, sql, folder):
    from tests.conftest import data_root
    import os
    base = os.path.join(data_root(), folder)
    got = fn(spark, base).collect()
    rows_equal(got, duck(base, sql))


def test_scan_daily_summaries_is_newest_first(spark, sf001):
    dates = [r.date for r in D.scan_daily_summaries(spark, sf001).collect()]
    assert dates == sorted(dates, reverse=True) and dates


def test_dashboard_tables_equal_their_queries(spark, sf001, tmp_path):
    out = str(tmp_path / "dash")
    counts = {r.table_name: r.rows for r in D.dashboard_tables(spark, sf001, out).collect()}
    assert set(counts) == set(D.DASHBOARD_TABLES)
    (run,) = os.listdir(out)
    for name in D.DASHBOARD_TABLES:
        written = spark.read.parquet(f"{out}/{run}/{name}")
        direct = getattr(D, name)(spark, sf001)
        assert counts[name] == direct.count()
        rows_equal(written.select(*direct.columns).collect(), direct.collect())


def test_machine_unit_tail_narrows_to_the_machine(spark, sf001):
    rows = D.machine_unit_tail(spark, sf001).collect()
    assert rows, "the chosen machine is stored"
    assert sum(r.units for r in rows) == D.machine_detail(spark, sf001).count()


def test_periods_agree_with_the_single_profiles(spark, sf001):
    rows = D.dashboard_periods(spark, sf001).collect()
    keys = {(r.hall_id, r.period, r.machine_name, r.profile, r.label) for r in rows}
    assert len(keys) == len(rows)

    def of(period, profile, machine):
        return [r for r in rows if (r.period, r.profile) == (period, profile) and (r.machine_name is not None) == machine]

    rows_equal([(r.hall_id, r.machine_name, r.rank, r.total_difference, r.avg_difference, r.n) for r in of("30", "kpi", True)],
               [(r.hall_id, r.machine_name, r.rank, float(r.total_difference), r.avg_difference, r.units)
                for r in D.machine_ranking_last_30(spark, sf001).collect()])
    with_units = {r.hall_id for r in of("30", "kpi", True)}
    rows_equal([(r.hall_id, r.avg_difference, r.win_rate, r.n, r.avg_games, r.total_difference) for r in of("30", "kpi", False)],
               [(r.hall_id, r.mean_avg_difference, r.mean_win_rate, r.days, r.mean_avg_games, r.mean_total_difference)
                for r in D.kpi_last_30(spark, sf001).collect() if r.hall_id in with_units])
    rows_equal([(r.hall_id, r.machine_name, r.label, r.avg_difference, r.win_rate, r.n) for r in of("all", "dow", True)],
               [(r.hall_id, r.machine_name, r.dow, r.avg_difference, r.win_share, r.units) for r in D.dow_machine(spark, sf001).collect()])
    rows_equal([(r.hall_id, r.machine_name, r.label, r.avg_difference, r.win_rate, r.n) for r in of("all", "unit_tail", True)],
               duck(sf001, """SELECT hall_id, machine_name, unit_number_tail::text, avg(difference), avg((difference > 0)::int), count(*)
                              FROM unit_details JOIN daily_summaries USING (summary_id) GROUP BY ALL"""))


def test_one_hall_one_machine_custom_days(spark, sf001):
    hall, machine = duck(sf001, "SELECT hall_id, machine_name FROM unit_details JOIN daily_summaries USING (summary_id) ORDER BY ALL LIMIT 1")[0]
    got = D.dashboard_periods(spark, sf001, hall, machine, "2025-03-01", "2025-12-31").where("profile = 'kpi'").collect()
    rows_equal([(r.hall_id, r.period, r.machine_name, r.n, r.total_difference) for r in got],
               [(hall, "custom", machine, n, float(s)) for n, s in duck(sf001, f"""
                   SELECT count(*), sum(difference) FROM unit_details JOIN daily_summaries USING (summary_id)
                   WHERE hall_id = {hall} AND machine_name = '{machine}' AND date BETWEEN '2025-03-01' AND '2025-12-31' HAVING count(*) > 0""")])


@pytest.mark.parametrize("sub", ["sf0.01", "sf0.1"])
def test_win_forecast_beats_the_hall_share(spark, sub):
    base = os.path.join(data_root(), sub)
    rows = duck(base, """
        WITH b AS (SELECT hall_id, max(date) AS last FROM daily_summaries GROUP BY 1)
        SELECT hall_id, machine_name, unit_number, date >= last - 30 AS recent, (difference > 0)::INT AS win
        FROM unit_details JOIN daily_summaries USING (summary_id) JOIN b USING (hall_id)""")
    past = defaultdict(list)
    for hall, _, _, recent, win in rows:
        if not recent:
            past[hall].append(win)
    share = {hall: sum(w) / len(w) for hall, w in past.items()}
    chance = {tuple(r)[:3]: r.win_chance for r in D.win_forecast(spark, base).collect()}
    tested = [(tuple(unit), win) for *unit, recent, win in rows if recent and unit[0] in share]
    assert set(chance) == {unit for unit, _ in tested} and all(0 <= c <= 1 for c in chance.values())
    error = sum((chance[unit] - win) ** 2 for unit, win in tested)
    assert error <= 0.99 * sum((share[unit[0]] - win) ** 2 for unit, win in tested)
