"""Jobs that change the stored tables: collection, append, refresh, delete,
hall upsert; plus the data-quality and retention reports.

Jobs that write take a ``store_dir`` (or ``out_dir``); when it is omitted a
fresh folder below the cluster's shared ``spark.checkpoint.dir`` is used
(see :func:`hallscope.session.work_dir`).  Intermediate results that two
writes must agree on are cut with ``checkpoint()`` (reliable, in the shared
folder), so a lost executor recomputes from the checkpoint, never from a
store that has changed in between.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallscope.functions.text import is_blank
from hallscope.operators import collect as C
from hallscope.operators import extract as X
from hallscope.operators import listing as L
from hallscope.operators.ids import consecutive_ids
from hallscope.operators.profiles import DAY_COLUMNS
from hallscope.operators.sizing import broadcast_if_small
from hallscope.operators.store import UNIT_IDENTITY, DayStore, compact, day_differences, new_batch_id, path_exists, quarantine
from hallscope.plans.dashboard import write_dashboards
from hallscope.session import work_dir
from hallscope.sources.tables import ADDED_UNIT_COLUMNS, SCHEMAS, Tables


def _open(spark: SparkSession, base_dir: str | Tables, store_dir: str | None, name: str):
    t = base_dir if isinstance(base_dir, Tables) else Tables(spark, base_dir)
    return t, DayStore(spark, t.daily_summaries, t.unit_details, store_dir or work_dir(spark, name))


def _reopen(store: DayStore) -> DayStore:
    """A new view of the same store, listing its files again."""
    return DayStore(store.spark, *store.given, store.store_dir)


# ------------------------------------------------------------------ collect

def run_collection(spark: SparkSession, base_dir: str | Tables, store_dir: str | None = None,
                   halls: DataFrame | None = None) -> dict:
    """One nightly collection over every hall, or over ``halls`` only.

    Writes, below ``store_dir``: the new days with their units as one batch
    of ``hall_days`` (one commit), the rejected candidate pages with their
    reason to ``quarantine/`` (each once), and the per-hall report to ``reports/``.
    Returns the batch id and DataFrames read back from what was written.
    A hall whose pages are broken only adds quarantine rows; a rerun finds
    every candidate stored and appends nothing."""
    t, store = _open(spark, base_dir, store_dir, "collect")
    existing = store.summaries()
    listings = t.list_pages
    if halls is not None:
        listings = listings.join(broadcast_if_small(halls.select("hall_id")), "hall_id", "left_semi")
    plan = C.collect_plan(listings, t.detail_pages, existing)
    cands = plan["candidates"]
    cpages = plan["candidate_pages"]
    batch = store.append_new(X.day_rows(plan["chosen"]))
    store = _reopen(store)
    rejects = (cpages.where(F.col("reject_reason").isNotNull())
               .select("page_id", "hall_id", "listed_date", F.col("reject_reason").alias("reason")))
    new = store.batch(batch).select(*DAY_COLUMNS)
    parts = {"candidates": cands, "candidate_pages": cpages,
             "rejects": rejects}
    report = C.collect_report(t.halls if halls is None else halls, parts, new).withColumn("batch_id", F.lit(batch))
    # quarantine and report are independent writes: run them as concurrent jobs
    with ThreadPoolExecutor(max_workers=2) as pool:
        held = pool.submit(quarantine, spark, rejects, f"{store.store_dir}/quarantine", batch)
        pool.submit(report.write.mode("append").partitionBy("batch_id").parquet, f"{store.store_dir}/reports").result()
    read = spark.read.parquet
    return {
        "batch_id": batch,
        "store": store,
        "summaries": new,
        "units": store.batch(batch).select("hall_id", "date", F.inline("units")),
        "quarantine": held.result().where(F.col("batch_id") == batch).drop("batch_id"),
        "report": read(f"{store.store_dir}/reports").where(F.col("batch_id") == batch).drop("batch_id"),
    }


def collect_latest(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The new summary rows stored by one collection run."""
    return run_collection(spark, base_dir, store_dir)["summaries"]


def collect_report(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-hall report of one collection run."""
    return run_collection(spark, base_dir, store_dir)["report"]


def stored_after_collect(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every stored day after one collection run: the base days unchanged
    plus the collected ones (append-only: nothing stored before is altered)."""
    store = run_collection(spark, base_dir, store_dir)["store"]
    return store.summaries().select(*DAY_COLUMNS)


def backfill_collect(spark: SparkSession, base_dir: str, store_dir: str | None = None, n: int = 60) -> DataFrame:
    """Store the days missing among the first ``n`` listed dates of each hall
    and report every one of them: stored, duplicate (its title date was taken),
    rejected or missing.

    A restore point is kept first.  Stored days never change, rejected pages
    go to quarantine with their reason, and a rerun adds nothing."""
    t, store = _open(spark, base_dir, store_dir, "backfill")
    existing = store.summaries()
    cands = (L.backfill_targets(X.date_links(t.list_pages), existing, n)
             .select("hall_id", F.col("date").alias("cand_day"), "page_no", "pos").checkpoint())
    pages = C.pages_of_candidates(X.spread_small_input(t.detail_pages), cands)
    cpages = C.candidate_pages(X.distinct_pages(X.parse_detail_pages(pages, spread=False)), cands).checkpoint()
    store.back_up()
    ranked = C.rank_pages(cpages)
    batch = store.append_new(X.day_rows(C.choose_pages(ranked, existing)))
    quarantine(spark, cpages.where(F.col("reject_reason").isNotNull()).withColumn("reason", F.col("reject_reason")),
               f"{store.store_dir}/quarantine", batch)
    landed = (cpages.groupBy("hall_id", "cand_day").agg(F.max(F.when(
        F.col("reject_reason").isNull(), F.struct("fetched_at", "page_id", "page_date"))).alias("best")))
    added = store.batch(batch).select("hall_id", "page_id", F.size("units").cast("bigint").alias("_units"))
    outcome = (F.when(F.col("_landed").isNull(), "missing").when(F.col("best").isNull(), "rejected")
               .when(F.col("_units").isNotNull(), "stored").otherwise("duplicate"))
    return (cands.join(landed.withColumn("_landed", F.lit(True)), ["hall_id", "cand_day"], "left")
            .withColumn("page_id", F.col("best.page_id")).join(added, ["hall_id", "page_id"], "left")
            .select("hall_id", F.col("cand_day").alias("date"), outcome.alias("outcome"), "page_id",
                    F.col("best.page_date").alias("stored_date"), F.coalesce("_units", F.lit(0).cast("bigint")).alias("units")))


def compact_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Nightly collection followed by the store's periodic maintenance: the
    stored days (base tables plus appended versions) are rewritten as new
    flat ``daily_summaries`` and ``unit_details`` tables.  Stored rows keep
    their ids; collected days and units get new ids above the base maxima.
    Returns the new flat daily summaries."""
    run = run_collection(spark, base_dir, store_dir)
    store = run["store"]
    s_path, _ = compact(store)
    return spark.read.parquet(s_path)


# ------------------------------------------------------------------ append

def latest_good_pages(parsed: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per (hall_id, title date) the latest non-rejected fetch (ties to the
    larger page_id), only for the hall_id and date of ``days`` if given.

    Parsed pages are checkpointed, so that choosing among them does not parse
    them again; the choice is made on their keys, so their unit rows stay put."""
    good = parsed.where(F.col("reject_reason").isNull()).drop("rows").checkpoint()
    best = good.groupBy("hall_id", "page_date").agg(F.max(F.struct("fetched_at", "page_id")).alias("_b"))
    if days is not None:
        best = best.join(days.select("hall_id", F.col("date").alias("page_date")), ["hall_id", "page_date"], "left_semi")
    return good.join(broadcast_if_small(best.select("_b.page_id").checkpoint()), "page_id", "left_semi")


def append_daily(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append every parsed day not stored yet; return the stored days after.

    A day and its units are one row of one write, so readers see both or
    neither; incoming days already stored are ignored with their units, and
    a day with an empty unit list is still stored."""
    t, store = _open(spark, base_dir, store_dir, "append")
    parsed = X.parse_detail_pages(X.first_copies(t.detail_pages), spread=False)
    store.append_new(X.day_rows(latest_good_pages(parsed)))
    return _reopen(store).summaries().select(*DAY_COLUMNS)


# ------------------------------------------------------------------ delete

def delete_days(spark: SparkSession, base_dir: str, keys: DataFrame, store_dir: str | None = None,
                rewrite: bool = True) -> tuple[DataFrame, DayStore, tuple[str, str] | None]:
    """Delete hall-days and all their units.

    Returns one row per key (existed, units_deleted), computed and
    checkpointed before anything changes; the deletion itself is one batch of
    tombstones, and with ``rewrite`` the flat tables are written again
    without those days."""
    t, store = _open(spark, base_dir, store_dir, "delete")
    wanted = keys.select("hall_id", "date").distinct().checkpoint()
    stored = store.summaries().select("hall_id", "date").withColumn("_e", F.lit(True))
    # only the units of the keys are counted: the semi join (keys broadcast
    # when small) runs before the aggregate, so the shuffle is per key
    counts = (store.units().join(wanted, ["hall_id", "date"], "left_semi")
              .groupBy("hall_id", "date").agg(F.count(F.lit(1)).alias("_n")))
    report = (wanted
              .join(stored, ["hall_id", "date"], "left").join(counts, ["hall_id", "date"], "left")
              .select("hall_id", "date", F.coalesce("_e", F.lit(False)).alias("existed"),
                      F.coalesce("_n", F.lit(0).cast("bigint")).alias("units_deleted"))
              .checkpoint())
    store.delete(report.where("existed").select("hall_id", "date"))
    store = _reopen(store)
    paths = compact(store) if rewrite else None
    return report, store, paths


def delete_daily(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Delete every stored Sunday of March 2026 (the date decides, not the
    stored label) and report the deleted days."""
    s = Tables(spark, base_dir).daily_summaries
    keys = s.where((F.dayofweek("date") == 1)
                   & F.col("date").between(F.lit("2026-03-01").cast("date"), F.lit("2026-03-31").cast("date")))
    return delete_days(spark, base_dir, keys, store_dir)[0]


# ------------------------------------------------------------------ refresh

def refresh_day(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace each stored hall-day that has a parsable landed page of the
    same title date by the latest such page (summary and units in one
    write).  Rejected pages never touch stored data, and days without a
    page stay exactly as they were."""
    t, store = _open(spark, base_dir, store_dir, "refresh")
    parsed = X.parse_detail_pages(X.first_copies(t.detail_pages), spread=False)
    batch = store.replace(X.day_rows(latest_good_pages(parsed, store.summaries())))
    return _reopen(store).batch(batch).select(*DAY_COLUMNS)


def refresh_date(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                 date: str = "2026-06-15") -> DataFrame:
    """Replace what is stored for ``date`` (YYYY-MM-DD) by the landed page of
    every hall, and report what happened in each hall.

    The page is the one the hall's listing links to, or the one at the expected
    URL.  ``outcome`` is ``no_url``, ``no_page`` (none landed there), ``rejected``
    (none can be stored under that date), ``replaced`` or ``added``; in the first
    three the store keeps what it had.  A restore point is kept first."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        raise ValueError(f"not a date written YYYY-MM-DD: {date!r}")
    day = F.lit(dt.date.fromisoformat(date))
    t, store = _open(spark, base_dir, store_dir, "refresh-date")
    urls = L.urls_of_date(X.date_links(t.list_pages), t.halls, date).checkpoint()
    wanted = broadcast_if_small(urls.where(F.col("url").isNotNull()))
    pages = X.spread_small_input(t.detail_pages).join(wanted, ["hall_id", "url"], "left_semi")
    landed = C.reject_large_numbers(X.distinct_pages(X.parse_detail_pages(pages, spread=False))).checkpoint()
    usable = F.when(F.col("reject_reason").isNull() & (F.col("page_date") == day), F.struct("fetched_at", "page_id"))
    best = landed.groupBy("hall_id").agg(F.max(usable)["page_id"].alias("page_id"), F.lit(True).alias("_landed"))
    before = (store.summaries().where(F.col("date") == day).select("hall_id", F.lit(True).alias("_stored"))
              .distinct().checkpoint())
    store.back_up()
    store.replace(X.day_rows(landed.join(best.select("page_id"), "page_id", "left_semi")))
    days, units = [df.where(F.col("date") == day) for df in (_reopen(store).summaries(), _reopen(store).units())]
    counts = units.groupBy("hall_id").agg(F.count(F.lit(1)).alias("_units"))
    outcome = (F.when(F.col("url").isNull(), "no_url").when(F.col("_landed").isNull(), "no_page")
               .when(F.col("page_id").isNull(), "rejected").when(F.col("_stored"), "replaced").otherwise("added"))
    out = urls
    for part in (best, before, days.select("hall_id", "total_difference"), counts):
        out = out.join(part, "hall_id", "left")
    return out.select("hall_id", "url", outcome.alias("outcome"), "page_id", "total_difference",
                      F.coalesce("_units", F.lit(0).cast("bigint")).alias("units"))


def page_corrections(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """What a refresh would change: per stored day with a storable landed page,
    the page's figures minus the stored ones, and how many unit rows only the
    store (``units_removed``) or only the page (``units_added``) has.

    Repeated unit rows count as often as they occur.  Nothing is stored."""
    t, store = _open(spark, base_dir, store_dir, "corrections")
    changes = {"total_change": "total_difference", "avg_change": "avg_difference",
               "games_change": "avg_games", "wins_change": "win_units"}
    parsed = X.parse_detail_pages(X.first_copies(t.detail_pages), spread=False)
    fetched = X.day_rows(latest_good_pages(parsed))
    stored = store.summaries().select("hall_id", "date", *[F.col(c).alias(f"_{c}") for c in changes.values()])
    days = fetched.join(stored, ["hall_id", "date"]).checkpoint()
    keys = broadcast_if_small(days.select("hall_id", "date"))
    # a row of the store counts 1 and one of the page -1: what is left has no match
    rows = (store.units().join(keys, ["hall_id", "date"], "left_semi")
            .select("hall_id", "date", *UNIT_IDENTITY, F.lit(1).alias("_n"))
            .unionByName(days.select("hall_id", "date", F.inline("units"))
                         .select("hall_id", "date", *UNIT_IDENTITY, F.lit(-1).alias("_n"))))
    left = (rows.groupBy("hall_id", "date", *UNIT_IDENTITY).agg(F.sum("_n").alias("_n"))
            .groupBy("hall_id", "date").agg(F.sum(F.greatest("_n", F.lit(0))).alias("units_removed"),
                                            F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("units_added")))
    zero = F.lit(0).cast("bigint")
    return days.join(left, ["hall_id", "date"], "left").select(
        "hall_id", "date", "page_id", *[(F.col(c) - F.col(f"_{c}")).alias(name) for name, c in changes.items()],
        *[F.coalesce(c, zero).alias(c) for c in ("units_removed", "units_added")])


# ----------------------------------------------------------------- restore

def restore_backup(spark: SparkSession, base_dir: str, store_dir: str, backup_id: str | None = None) -> DataFrame:
    """Restore the store from one of its restore points, by default the newest,
    and list every hall-day that was not as it is there.

    Days come back with their units and the ids they had."""
    t, store = _open(spark, base_dir, store_dir, "restore")
    points = store.backups()
    point = (points if backup_id is None else points.where(F.col("backup_id") == backup_id)).first()
    if point is None:
        raise ValueError(f"no such restore point: {backup_id}")
    kept = DayStore(spark, t.daily_summaries, t.unit_details, store_dir, as_of=point["last_batch"])
    undone = day_differences(kept, store).checkpoint()
    store.restore(point["last_batch"])
    return undone


# ------------------------------------------------------------- nightly run

def registered_run(t: Tables, store_dir: str) -> dict:
    """Register the configured halls, keep a restore point and collect the new
    days of those halls.

    The register lasts: it lies in ``store_dir``, each run starts from its
    newest version, and a hall keeps the id of the run that registered it.
    Returns what :func:`run_collection` does, and ``halls``: hall_id, name and
    is_new of each configured hall."""
    names = t.hall_roster.where(~is_blank("name")).select("name").distinct()
    halls = register_halls(t, store_dir).join(names, "name", "left_semi").select("hall_id", "name", "is_new").checkpoint()
    _open(t.spark, t, store_dir, "run")[1].back_up()
    return run_collection(t.spark, t, store_dir, halls.drop("is_new")) | {"halls": halls}


def _run_figures(run: dict, days: DataFrame) -> DataFrame:
    """Per configured hall what a run did, and its stored days after the run."""
    figures = days.groupBy("hall_id").agg(F.count(F.lit(1)).alias("days"), F.max("date").alias("last_date"),
                                          F.avg("avg_difference").alias("mean_avg_difference"))
    zero = F.lit(0).cast("bigint")
    return (run["halls"].join(run["report"], "hall_id", "left").join(figures, "hall_id", "left")
            .select("name", "hall_id", "is_new", *[F.coalesce(c, zero).alias(c) for c in ("stored", "rejected", "days")],
                    "last_date", "mean_avg_difference"))


def nightly_run(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole scheduled run: :func:`registered_run`, then every dashboard
    table from the updated store.

    Returns one row per configured hall: whether it is new, what this run stored
    and rejected, and its stored days after the run.  A rerun stores nothing."""
    store_dir = store_dir or work_dir(spark, "nightly")
    run = registered_run(Tables(spark, base_dir), store_dir)
    days, units = run["store"].flat()
    write_dashboards(days, units, f"{store_dir}/dashboards")
    return _run_figures(run, days).drop("hall_id")


def successive_runs(runs: dict[dt.date, Tables], store_dir: str) -> DataFrame:
    """Scheduled runs one after the other on one store, each on the tables as
    they were at its date: what each did in every hall configured then."""
    done = []
    for date, tables in runs.items():
        run = registered_run(tables, store_dir)
        # read now: the store goes on changing
        figures = _run_figures(run, run["store"].summaries()).checkpoint()
        done.append(figures.select(F.lit(date).alias("run_date"), "name", "hall_id", "is_new", "stored", "rejected", "days"))
    return reduce(DataFrame.unionByName, done)


# ------------------------------------------------------------------- halls

HALL_COLUMNS = ("hall_id", "name", "pref", "list_url")


def with_new_halls(halls: DataFrame, roster: DataFrame) -> DataFrame:
    """``halls`` and the names of the roster that it lacks; ``is_new`` tells them apart.

    Existing halls keep their attributes; a new name takes pref and list_url
    of its first entry and an id above every existing one, in order of first
    appearance, numbered in parallel (range partitions by entry order)."""
    first = (roster.where(~is_blank("name")).groupBy("name").agg(F.min(F.struct("entry_no", "pref", "list_url")).alias("f"))
             .select("name", "f.entry_no", "f.pref", "f.list_url"))
    new = first.join(halls.select("name"), "name", "left_anti")
    top = halls.agg(F.coalesce(F.max("hall_id"), F.lit(0))).first()[0]
    added = consecutive_ids(new, ["entry_no"], top, "hall_id").select(*HALL_COLUMNS, F.lit(True).alias("is_new"))
    return halls.select(*HALL_COLUMNS, F.lit(False).alias("is_new")).unionByName(added)


def register_halls(t: Tables, store_dir: str) -> DataFrame:
    """Add the roster's halls to the register kept in ``store_dir`` and return its new version.

    The first version starts from the stored halls; versions are only ever added."""
    path, version = f"{store_dir.rstrip('/')}/halls", new_batch_id()
    known = t.halls
    if path_exists(t.spark, path):
        versions = t.spark.read.parquet(path)
        known = versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])
    (with_new_halls(known, t.hall_roster).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(path))
    return t.spark.read.parquet(path).where(F.col("version") == version).drop("version")


def upsert_halls(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Get-or-create halls by exact name from the roster, in entry order
    (:func:`with_new_halls`), written as a new halls table."""
    t = Tables(spark, base_dir)
    path = f"{(out_dir or work_dir(spark, 'halls')).rstrip('/')}/halls.parquet"
    with_new_halls(t.halls, t.hall_roster).drop("is_new").write.parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- quality

def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per declared constraint of the stored tables (0 when none)."""
    t = Tables(spark, base_dir)
    halls, days, units = t.halls, t.daily_summaries, t.unit_details

    def nulls(df: DataFrame, cols) -> DataFrame:
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        return df.agg(F.count_if(any_null).alias("violations"))

    def dups(df: DataFrame, keys) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return g.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))

    def orphans(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
        return (df.select(key).join(parent.select(key).distinct(), key, "left_anti")
                .agg(F.count(F.lit(1)).alias("violations")))

    unit_required = [c for c in SCHEMAS["unit_details"].fieldNames()
                     if c not in ("composite_probability",) + ADDED_UNIT_COLUMNS]
    checks = [
        ("halls", "null_required", nulls(halls, SCHEMAS["halls"].fieldNames())),
        ("halls", "duplicate_name", dups(halls, ["name"])),
        ("daily_summaries", "null_required", nulls(days, SCHEMAS["daily_summaries"].fieldNames())),
        ("daily_summaries", "duplicate_hall_date", dups(days, ["hall_id", "date"])),
        ("daily_summaries", "orphan_hall", orphans(days, "hall_id", halls)),
        ("unit_details", "null_required", nulls(units, unit_required)),
        ("unit_details", "orphan_summary", orphans(units, "summary_id", days)),
    ]
    out = None
    for table, check, df in checks:
        row = df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                        F.col("violations").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


CHECK_CONSTRAINTS_SQL = """
SELECT 'halls' AS table_name, 'null_required' AS check_name,
       count(*) FILTER (WHERE hall_id IS NULL OR name IS NULL OR pref IS NULL OR list_url IS NULL
                        OR registered_at IS NULL) AS violations FROM halls
UNION ALL
SELECT 'halls', 'duplicate_name', coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM halls GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT 'daily_summaries', 'null_required',
       count(*) FILTER (WHERE summary_id IS NULL OR hall_id IS NULL OR date IS NULL OR day_of_week IS NULL
                        OR total_difference IS NULL OR avg_difference IS NULL OR avg_games IS NULL
                        OR win_rate IS NULL OR win_units IS NULL OR total_units IS NULL) FROM daily_summaries
UNION ALL
SELECT 'daily_summaries', 'duplicate_hall_date', coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM daily_summaries GROUP BY hall_id, date HAVING count(*) > 1)
UNION ALL
SELECT 'daily_summaries', 'orphan_hall', count(*) FROM daily_summaries d
WHERE NOT EXISTS (SELECT 1 FROM halls h WHERE h.hall_id = d.hall_id)
UNION ALL
SELECT 'unit_details', 'null_required',
       count(*) FILTER (WHERE unit_id IS NULL OR summary_id IS NULL OR machine_name IS NULL
                        OR unit_number IS NULL OR unit_number_tail IS NULL OR games IS NULL
                        OR difference IS NULL OR bb_count IS NULL OR rb_count IS NULL) FROM unit_details
UNION ALL
SELECT 'unit_details', 'orphan_summary', count(*) FROM unit_details u
WHERE NOT EXISTS (SELECT 1 FROM daily_summaries d WHERE d.summary_id = u.summary_id)
"""


def retain_latest(spark: SparkSession, base_dir: str, keep: int = 5) -> DataFrame:
    """Backup retention: the newest ``keep`` snapshot files of each dataset
    (file-name order is time order) are kept, the rest listed for deletion.

    No task ever holds a whole dataset's catalogue: the top ``keep`` names
    per dataset are found with a group limit that runs before the shuffle
    (at most ``keep`` rows per dataset leave each task), their smallest name
    is the dataset's cut, and every file is compared with the cut of its
    dataset (one row per dataset, broadcast after a size check)."""
    b = Tables(spark, base_dir).backup_files
    w = Window.partitionBy("dataset").orderBy(F.desc("file_name"))
    top = b.select("dataset", "file_name").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep)
    cut = top.groupBy("dataset").agg(F.min("file_name").alias("_cut"))
    return (b.join(broadcast_if_small(cut), "dataset", "left")
            .select("backup_id", "dataset", "file_name",
                    F.coalesce(F.col("file_name") >= F.col("_cut"), F.lit(False)).alias("keep")))


RETAIN_LATEST_SQL = """
SELECT backup_id, dataset, file_name,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name DESC) <= 5 AS keep
FROM backup_files
"""


# -------------------------------------------------------- schema and config

def with_added_unit_columns(units: DataFrame) -> DataFrame:
    """Unit rows with the two probability columns added as null text when
    absent; applying it again changes nothing."""
    for c in ADDED_UNIT_COLUMNS:
        if c not in units.columns:
            units = units.withColumn(c, F.lit(None).cast("string"))
    return units.select(*SCHEMAS["unit_details"].fieldNames())


def read_unit_generations(spark: SparkSession, *paths: str) -> DataFrame:
    """Read unit files written before and after the probability columns were
    added as one table, merging the Parquet schemas of all files."""
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    return with_added_unit_columns(merged)


#: Schema of the hall list document: {"halls": [{name, pref, list_url}, ...]}.
HALL_CONFIG_SCHEMA = "halls ARRAY<STRUCT<name: STRING, pref: STRING, list_url: STRING>>"


def read_hall_config(spark: SparkSession, path: str) -> DataFrame:
    """Entries of hall list documents in order (ord = 0-based position).

    A document without a ``halls`` key gives no rows; a missing field of an
    entry gives null."""
    doc = spark.read.schema(HALL_CONFIG_SCHEMA).option("multiLine", "true").json(path)
    return doc.select(F.posexplode("halls").alias("ord", "h")).select(
        F.col("ord").cast("int").alias("ord"), "h.name", "h.pref", "h.list_url")

