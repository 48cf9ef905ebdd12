"""Nightly collection as set operations over all halls at once.

Steps, each a join or grouped aggregate:

1. *candidates*: new real dates on the listing pages the early-stop walk
   keeps (one row per hall and listed date, with its last listing position);
2. *best page per candidate*: among landed, non-rejected detail pages of
   that hall whose listed date equals the candidate, the latest fetch
   (ties to the larger page_id);
3. *one page per stored day*: the chosen page is stored under its title
   date; a day already stored is skipped, and when two candidates land on
   the same title date the one listed later (larger page_no, then pos) wins.

Steps 2 and 3 are written as "max of a rank struct per key", which is
associative: applying them to a stream of page batches in any order, with
repeats, gives the same answer as applying them once to all pages.  The
streaming collector relies on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.operators import extract as X
from hallscope.operators import listing as L
from hallscope.operators.sizing import broadcast_if_small


def candidates(list_pages: DataFrame, summaries: DataFrame) -> DataFrame:
    """(hall_id, cand_day, page_no, pos): new real listed dates on kept pages.

    A date listed twice keeps its last listing position (larger page_no,
    then pos), the order in which an oldest-first collector meets it first."""
    links = X.date_links(list_pages).checkpoint()  # read more than once, parsed once
    kept = L.incremental_pages(list_pages, links, summaries).select("list_page_id")
    fresh = (L.with_real_date(links.join(kept, "list_page_id", "left_semi"))
             .join(L.stored_day_keys(summaries), ["hall_id", "date"], "left_anti"))
    last = fresh.groupBy("hall_id", "day").agg(F.max(F.struct("page_no", "pos")).alias("p"))
    return last.select("hall_id", F.col("day").alias("cand_day"),
                       F.col("p.page_no").alias("page_no"), F.col("p.pos").alias("pos"))


def pages_of_candidates(detail_pages: DataFrame, cands: DataFrame) -> DataFrame:
    """Landed pages whose hall and listed date belong to a candidate, found
    *before* parsing: landed pages accumulate, candidates are the few new
    dates per hall, so only those pages are parsed.  The candidate side is
    broadcast after a size check, so no page text is shuffled for it."""
    keys = broadcast_if_small(cands.select("hall_id", F.col("cand_day").alias("_listed")).distinct())
    listed = X.listed_date(F.col("listed_date"))
    return (detail_pages.join(keys, (detail_pages.hall_id == keys.hall_id) & (listed == keys._listed),
                              "left_semi"))


def candidate_pages(parsed: DataFrame, cands: DataFrame) -> DataFrame:
    """Parsed pages (any status) of each candidate: same hall, listed date
    equal to the candidate date.  Their unit rows are kept, the cells read for them not."""
    c = cands.withColumnRenamed("cand_day", "listed")
    return reject_large_numbers(parsed.drop("rows").join(c, ["hall_id", "listed"]).withColumnRenamed("listed", "cand_day"))


def reject_large_numbers(parsed: DataFrame) -> DataFrame:
    """Pages with a number that the stored tables cannot hold get the reason
    ``number_too_large``."""
    return parsed.withColumn("reject_reason", F.coalesce("reject_reason", F.when(X.has_lost_number(), "number_too_large")))


def rank_pages(cand_pages: DataFrame) -> DataFrame:
    """Non-rejected candidate pages with the two rank structs used to pick
    winners: ``fetch_rank`` within a candidate, ``list_rank`` across
    candidates of one title date."""
    good = cand_pages.where(F.col("reject_reason").isNull())
    return (good
            .withColumn("fetch_rank", F.struct("fetched_at", "page_id"))
            .withColumn("list_rank", F.struct("page_no", "pos")))


def choose_pages(ranked: DataFrame, summaries: DataFrame | None) -> DataFrame:
    """Per candidate the best fetch, then per (hall_id, title date) the
    candidate listed last; days already stored are dropped.

    Only small key rows are ranked (two grouped maxima and an anti join);
    the parsed pages, which carry whole unit tables, are filtered where they
    lie by the winners' keys, broadcast after a size check.  A page that comes
    more than once is returned as often."""
    keys = ranked.select("hall_id", "cand_day", "page_id", "page_date", "fetch_rank", "list_rank")
    best = (keys.groupBy("hall_id", "cand_day")
            .agg(F.max(F.struct("fetch_rank", "page_date", "list_rank", "page_id")).alias("b"))
            .select("hall_id", "cand_day", "b.page_date", "b.list_rank", "b.page_id"))
    if summaries is not None:
        stored = summaries.select("hall_id", F.col("date").alias("page_date"))
        best = best.join(stored, ["hall_id", "page_date"], "left_anti")
    winners = (best.groupBy("hall_id", "page_date")
               .agg(F.max(F.struct("list_rank", "cand_day", "page_id")).alias("w"))
               .select("w.page_id", "w.cand_day"))
    return ranked.join(broadcast_if_small(winners.checkpoint()), ["page_id", "cand_day"], "left_semi")


def collect_plan(list_pages: DataFrame, detail_pages: DataFrame,
                 summaries: DataFrame) -> dict[str, DataFrame]:
    """All pieces of one collection run: candidates, parsed candidate
    pages (both checkpointed), chosen pages, new summaries, new units, rejects."""
    cands = candidates(list_pages, summaries).checkpoint()
    pages = pages_of_candidates(X.first_copies(detail_pages), cands)
    parsed = X.parse_detail_pages(pages, spread=False)
    cpages = candidate_pages(parsed, cands).checkpoint()
    chosen = choose_pages(rank_pages(cpages), summaries)
    return {
        "candidates": cands,
        "parsed": parsed,
        "candidate_pages": cpages,
        "chosen": chosen,
        "summaries": X.summaries_from_pages(chosen),
        "units": X.units_from_pages(chosen),
        "rejects": cpages.where(F.col("reject_reason").isNotNull())
                         .select("page_id", "hall_id", "listed_date",
                                 F.col("reject_reason").alias("reason")),
    }


def collect_report(halls: DataFrame, plan: dict[str, DataFrame], stored_new: DataFrame) -> DataFrame:
    """Per hall of ``halls``: found candidates, stored days, rejected
    candidate pages, candidates without any landed page; zeros included."""
    zero = F.lit(0).cast("bigint")
    found = plan["candidates"].groupBy("hall_id").agg(F.count(F.lit(1)).alias("found"))
    stored = stored_new.groupBy("hall_id").agg(F.count(F.lit(1)).alias("stored"))
    rejected = (plan["rejects"].groupBy("hall_id")
                .agg(F.countDistinct("page_id").alias("rejected")))
    landed = plan["candidate_pages"].select("hall_id", "cand_day").distinct()
    missing = (plan["candidates"].join(landed, ["hall_id", "cand_day"], "left_anti")
               .groupBy("hall_id").agg(F.count(F.lit(1)).alias("missing")))
    out = halls.select("hall_id")
    for part in (found, stored, rejected, missing):
        out = out.join(part, "hall_id", "left")
    return out.select("hall_id", *[F.coalesce(c, zero).alias(c)
                                   for c in ("found", "stored", "rejected", "missing")])


def listing_coverage(halls: DataFrame, list_pages: DataFrame, detail_pages: DataFrame,
                     summaries: DataFrame) -> DataFrame:
    """Per hall, the distinct real dates of its listing split by state:
    ``stored`` (the day is in the store), ``landed`` (not stored, and a
    storable page of that hall and listed date has landed), ``rejected``
    (pages landed, none storable) and ``missing`` (no page landed).  Every
    step is a grouped aggregate or a join on (hall_id, day); halls without
    a listing give zeros."""
    listed = L.with_real_date(X.date_links(list_pages)).select("hall_id", "day").distinct()
    stored = summaries.select("hall_id", F.col("date").alias("day")).distinct().withColumn("_stored", F.lit(True))
    parsed = X.distinct_pages(X.parse_detail_pages(detail_pages))
    status = (parsed.where(F.col("listed").isNotNull())
              .groupBy("hall_id", F.col("listed").alias("day"))
              .agg(F.max(F.col("reject_reason").isNull()).alias("_ok")))
    j = listed.join(stored, ["hall_id", "day"], "left").join(status, ["hall_id", "day"], "left")
    state = (F.when(F.col("_stored"), "stored").when(F.col("_ok"), "landed")
             .when(F.col("_ok").isNotNull(), "rejected").otherwise("missing"))
    g = j.withColumn("_state", state).groupBy("hall_id").agg(
        F.count(F.lit(1)).alias("listed"),
        *[F.count_if(F.col("_state") == k).alias(k) for k in ("stored", "landed", "rejected", "missing")])
    zero = F.lit(0).cast("bigint")
    return (halls.select("hall_id").join(g, "hall_id", "left")
            .select("hall_id", *[F.coalesce(c, zero).alias(c)
                                 for c in ("listed", "stored", "landed", "rejected", "missing")]))
