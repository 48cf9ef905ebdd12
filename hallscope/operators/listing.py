"""Set-based planning over listing links: what is new, what to fetch, which
copy of a hall-day wins.

The collector of the original tool walked listing pages one by one and
asked the database about each date.  Here every question is one join or
one grouped aggregate over all halls at once:

* "is this hall-day stored?" is a single anti/left join on (hall_id, date)
  instead of N point lookups;
* the early-stop walk is two grouped minima per hall (first page with a new
  link, first page without one after it) and a filter;
* "first N listed" uses ``row_number() <= N``, which Spark executes with a
  per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallscope.operators.extract import listed_date


def stored_day_keys(summaries: DataFrame) -> DataFrame:
    """(hall_id, date text 'YYYY-MM-DD') of every stored day."""
    return summaries.select("hall_id", F.date_format("date", "yyyy-MM-dd").alias("date"))


def with_real_date(links: DataFrame) -> DataFrame:
    """Links whose text date is a real calendar date, with it as ``day`` (DATE)."""
    return (links.withColumn("day", F.try_to_date("date", "yyyy-MM-dd"))
            .where(F.col("day").isNotNull()))


def registered_dates(links: DataFrame, summaries: DataFrame) -> DataFrame:
    """Every distinct listed (hall_id, date text) with whether it is stored."""
    keys = links.select("hall_id", "date").distinct()
    stored = stored_day_keys(summaries).distinct().withColumn("_stored", F.lit(True))
    return (keys.join(stored, ["hall_id", "date"], "left")
            .select("hall_id", "date", F.coalesce("_stored", F.lit(False)).alias("registered")))


def new_dates(links: DataFrame, summaries: DataFrame) -> DataFrame:
    """Distinct listed real dates not stored yet, at their first listing
    position (smallest page_no, pos) with the link there."""
    fresh = with_real_date(links).join(stored_day_keys(summaries), ["hall_id", "date"], "left_anti")
    first = (fresh.groupBy("hall_id", "day")
             .agg(F.min(F.struct("page_no", "pos", "url")).alias("f")))
    return first.select("hall_id", F.col("day").alias("date"),
                        F.col("f.page_no").alias("first_page_no"),
                        F.col("f.pos").alias("first_pos"), F.col("f.url").alias("url"))


def incremental_pages(pages: DataFrame, links: DataFrame, summaries: DataFrame) -> DataFrame:
    """Pages the nightly collector reads before it stops, per hall.

    A link is new when its date text differs from every stored date of the
    hall (impossible dates are new).  Walking pages in page_no order, the
    walk stops at the first page without a new link once an earlier page
    had one; that page and all later ones are dropped.  Pages without links
    count as having no new link.

    Written as two grouped minima instead of a running window, so no task
    holds all pages of a hall: per hall the first page with a new link,
    then the first page after it without one (the stop); pages before the
    stop are kept.  Both minima are one row per hall."""
    fresh = links.join(stored_day_keys(summaries), ["hall_id", "date"], "left_anti")
    per_page = fresh.groupBy("list_page_id").agg(F.count(F.lit(1)).alias("new_links"))
    p = (pages.select("list_page_id", "hall_id", "page_no")
         .join(per_page, "list_page_id", "left")
         .withColumn("new_links", F.coalesce("new_links", F.lit(0).cast("bigint")))
         .withColumn("_ord", F.struct("page_no", "list_page_id")))
    first_new = p.where(F.col("new_links") > 0).groupBy("hall_id").agg(F.min("_ord").alias("_first"))
    stops = (p.where(F.col("new_links") == 0).join(first_new, "hall_id")
             .where(F.col("_ord") > F.col("_first"))
             .groupBy("hall_id").agg(F.min("_ord").alias("_stop")))
    return (p.join(stops, "hall_id", "left")
            .where(F.col("_stop").isNull() | (F.col("_ord") < F.col("_stop")))
            .select("hall_id", "page_no", "list_page_id", "new_links"))


def first_listed(links: DataFrame, n: int) -> DataFrame:
    """The first ``n`` dated links of each hall by (page_no, pos)."""
    w = Window.partitionBy("hall_id").orderBy("page_no", "pos", "list_page_id")
    return links.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def backfill_targets(links: DataFrame, summaries: DataFrame, n: int) -> DataFrame:
    """Of the first ``n`` listed dates of each hall (stored ones count toward
    n), the real dates not stored yet, once each at their first position."""
    head = with_real_date(first_listed(links, n))
    todo = head.join(stored_day_keys(summaries), ["hall_id", "date"], "left_anti")
    first = todo.groupBy("hall_id", "day").agg(F.min(F.struct("page_no", "pos", "url")).alias("f"))
    return first.select("hall_id", F.col("day").alias("date"), F.col("f.page_no").alias("page_no"),
                        F.col("f.pos").alias("pos"), F.col("f.url").alias("url"))


def last_listed_pages(links: DataFrame, summaries_by_page: DataFrame) -> DataFrame:
    """Per (hall_id, summary date), the parsed page whose link is listed last.

    Links (real dates) are paired with non-rejected pages of the same hall
    whose url equals the link href; the pair with the largest (page_no, pos)
    wins, ties to the latest fetched_at, then the larger page_id."""
    l = with_real_date(links).select("hall_id", "page_no", "pos", F.col("url").alias("_href"))
    s = summaries_by_page.select("page_id", "hall_id", "date", "url", "fetched_at")
    pairs = l.join(s, (l.hall_id == s.hall_id) & (l._href == s.url)).drop(l.hall_id)
    best = (pairs.groupBy("hall_id", "date")
            .agg(F.max(F.struct("page_no", "pos", "fetched_at", "page_id")).alias("b")))
    return best.select("hall_id", "date", F.col("b.page_id").alias("page_id"),
                       F.col("b.page_no").alias("page_no"), F.col("b.pos").alias("pos"))


def refresh_targets(links: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per hall, the first link on listing page 0 whose date equals the
    hall's latest stored date; halls without such a link give no row."""
    latest = (summaries.groupBy("hall_id").agg(F.max("date").alias("day"))
              .withColumn("date", F.date_format("day", "yyyy-MM-dd")))
    first_page = links.where(F.col("page_no") == 0)
    hits = first_page.join(latest, ["hall_id", "date"])
    best = hits.groupBy("hall_id", "day").agg(F.min(F.struct("pos", "url")).alias("f"))
    return best.select("hall_id", F.col("day").alias("date"), F.col("f.pos").alias("pos"),
                       F.col("f.url").alias("url"))


def late_pages(pages: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Pages fetched more than ``min_delay_days`` whole days after their
    listed date (pages whose listed date is not a real date are skipped)."""
    d = listed_date(F.col("listed_date"))
    return (pages.select("page_id", "hall_id", d.alias("listed_date"), "fetched_at",
                         F.datediff(F.to_date("fetched_at"), d).cast("int").alias("delay_days"))
            .where(F.col("listed_date").isNotNull() & (F.col("delay_days") > min_delay_days)))


def valid_date_shape(pages: DataFrame) -> DataFrame:
    """Listed dates with '/' changed to '-', checked for the exact shape
    four ASCII digits '-' two digits '-' two digits (not the calendar)."""
    arg = F.replace(F.col("listed_date"), F.lit("/"), F.lit("-"))
    return pages.select("page_id", arg.alias("arg"),
                        F.coalesce(arg.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False)).alias("ok"))


#: Suffix of a listing URL ('-データ一覧' percent-encoded, lower case as the site writes it).
LIST_URL_SUFFIX = "%e3%83%87%e3%83%bc%e3%82%bf%e4%b8%80%e8%a6%a7"


def detail_url(list_url: Column, day: Column) -> Column:
    """Expected detail URL of a hall's day: scheme and host of its listing URL +
    '/' + date + '-' + last path segment before the suffix + '-data/'; null
    when the listing URL lacks the suffix."""
    u = F.regexp_replace(list_url, r"/+$", "")
    stem = F.substring(u, F.lit(1), F.length(u) - len(LIST_URL_SUFFIX))
    origin = F.regexp_extract(list_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1)
    url = F.concat(origin, F.lit("/"), F.date_format(day, "yyyy-MM-dd"), F.lit("-"),
                   F.element_at(F.split(stem, "/"), -1), F.lit("-data/"))
    return F.when(u.endswith(LIST_URL_SUFFIX), url)


def predict_detail_urls(links: DataFrame, halls: DataFrame) -> DataFrame:
    """:func:`detail_url` of every hall and real listed date."""
    keys = with_real_date(links).select("hall_id", "day").distinct()
    return (keys.join(halls.select("hall_id", "list_url"), "hall_id")
            .select("hall_id", F.col("day").alias("date"), detail_url(F.col("list_url"), F.col("day")).alias("url")))


def urls_of_date(links: DataFrame, halls: DataFrame, date: str) -> DataFrame:
    """Per hall, where its page of ``date`` is: the first link to that date on
    listing page 0, or the expected URL where there is none (null if unknown)."""
    first = (links.where((F.col("page_no") == 0) & (F.col("date") == date))
             .groupBy("hall_id").agg(F.min(F.struct("pos", "url")).alias("f")))
    return (halls.select("hall_id", "list_url").join(first, "hall_id", "left")
            .select("hall_id", F.coalesce("f.url", detail_url(F.col("list_url"), F.to_date(F.lit(date)))).alias("url")))
