"""Queries over landed pages: what the pages say, which are bad, what is new.

Every function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
Detail pages are parsed once per query with
:func:`hallscope.operators.extract.parse_detail_pages` (a narrow projection)
and exact repeat rows are collapsed on the parsed, HTML-free rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.operators import collect as C
from hallscope.operators import extract as X
from hallscope.operators import listing as L
from hallscope.operators.store import new_batch_id, quarantine
from hallscope.session import work_dir
from hallscope.sources.tables import Tables


def parsed_pages(t: Tables) -> DataFrame:
    """Parsed detail pages, one row per distinct page_id."""
    return X.parse_detail_pages(X.first_copies(t.detail_pages), spread=False)


def scan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed detail pages with all columns, exact repeats dropped."""
    return X.first_copies(Tables(spark, base_dir).detail_pages)


SCAN_PAGES_SQL = """
SELECT DISTINCT page_id, hall_id, listed_date, url, fetched_at, html FROM detail_pages
"""


def extract_page_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_pages(Tables(spark, base_dir)).select(
        "page_id", "hall_id", "title", "page_date", "date_mismatch")


def clean_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit-table body cell of every page with its cleaned integer."""
    return X.unit_cells(parsed_pages(Tables(spark, base_dir)))


def parse_win_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    p = parsed_pages(Tables(spark, base_dir)).where(F.col("has_summary"))
    return p.select("page_id", F.col("win_cell").alias("cell"), F.col("win.rate").alias("rate"),
                    F.col("win.wins").alias("wins"), F.col("win.units").alias("units"),
                    F.col("win.ok").alias("ok"))


def reject_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages that cannot be stored, with the first failing reason, kept in the
    quarantine table below ``out_dir``.  A rerun adds only pages not yet there."""
    p = parsed_pages(Tables(spark, base_dir)).where(F.col("reject_reason").isNotNull())
    rejects = p.select("page_id", "hall_id", "listed_date", F.col("reject_reason").alias("reason"))
    path = f"{(out_dir or work_dir(spark, 'rejects')).rstrip('/')}/quarantine"
    return quarantine(spark, rejects, path, new_batch_id()).drop("batch_id")


def extract_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.summaries_from_pages(parsed_pages(Tables(spark, base_dir)))


def extract_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.units_from_pages(parsed_pages(Tables(spark, base_dir))).drop("hall_id", "date")


def skipped_unit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-table body rows of storable pages that give no unit row, with why."""
    return X.skipped_unit_rows(parsed_pages(Tables(spark, base_dir)))


def extract_date_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.date_links(Tables(spark, base_dir).list_pages)


def extract_next_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.next_page_links(Tables(spark, base_dir).list_pages)


def predict_detail_url(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.predict_detail_urls(X.date_links(t.list_pages), t.halls)


def valid_date_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.valid_date_shape(Tables(spark, base_dir).detail_pages.dropDuplicates(["page_id"]))


VALID_DATE_SHAPE_SQL = r"""
SELECT DISTINCT page_id, replace(listed_date, '/', '-') AS arg,
       coalesce(regexp_full_match(replace(listed_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS ok
FROM detail_pages
"""


def late_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.late_pages(Tables(spark, base_dir).detail_pages.dropDuplicates(["page_id"]))


LATE_PAGES_SQL = """
SELECT DISTINCT page_id, hall_id, d AS listed_date, fetched_at,
       CAST(datediff('day', d, CAST(fetched_at AS DATE)) AS INTEGER) AS delay_days
FROM (SELECT *, try_strptime(listed_date, '%Y/%m/%d')::DATE AS d FROM detail_pages)
WHERE d IS NOT NULL AND datediff('day', d, CAST(fetched_at AS DATE)) > 2
"""


def incremental_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.incremental_pages(t.list_pages, X.date_links(t.list_pages), t.daily_summaries)


def new_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.new_dates(X.date_links(t.list_pages), t.daily_summaries)


def registered_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.registered_dates(X.date_links(t.list_pages), t.daily_summaries)


def backfill_recent(spark: SparkSession, base_dir: str, n: int = 60) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.backfill_targets(X.date_links(t.list_pages), t.daily_summaries, n)


def dedupe_last_listed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    # the page's url and fetch time ride along with its summary, so the
    # pages are parsed once and not joined with themselves
    summaries = X.summaries_from_pages(parsed_pages(t), extra=("url", "fetched_at"))
    return L.last_listed_pages(X.date_links(t.list_pages), summaries)


def refresh_target(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.refresh_targets(X.date_links(t.list_pages), t.daily_summaries)


def listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hall: listed real dates that are stored, landed with a storable
    page, landed but rejected, or missing a page."""
    t = Tables(spark, base_dir)
    return C.listing_coverage(t.halls, t.list_pages, t.detail_pages, t.daily_summaries)
