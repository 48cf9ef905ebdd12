"""Nightly collection as an incremental stream of landed detail pages.

Pages arrive as Parquet files in a landing folder.  A Structured Streaming
query reads them with a checkpoint and, per micro-batch (``foreachBatch``):

* parses the batch's pages (narrow) and keeps those of the run's candidate
  hall-days (new listed dates, computed once from the listing pages and
  the stored days when the stream starts);
* appends the non-rejected ones, each as one row holding its summary, its
  units and its rank keys, to ``<store>/candidate_pages/batch=<id>`` — one
  write per batch, replacing only that batch's partition, so a batch that
  is re-run after a failure writes the same rows again instead of adding
  copies.  The id holds the query's own id, which Spark keeps in the
  checkpoint: a query with a new checkpoint counts its batches from zero
  again and must not replace those of an earlier one;
* appends the rejected ones with their reason to ``<store>/quarantine``.

The stored days are a view over that log (:func:`stream_summaries`): per
candidate the latest fetch, per hall-day the candidate listed last, days
already stored dropped.  These are "max per key" rules, so the view does
not depend on how pages were split into batches, on their order, or on
repeats: stopping and restarting (with or without the checkpoint) or
replaying files gives the same stored days as one batch collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallscope.operators import collect as C
from hallscope.operators import extract as X
from hallscope.operators.profiles import DAY_COLUMNS
from hallscope.operators.store import UNIT_STRUCT, path_exists
from hallscope.sources.tables import SCHEMAS, Tables

LOG = "candidate_pages"
QUARANTINE = "quarantine"


def _log_rows(cpages: DataFrame) -> tuple[DataFrame, DataFrame]:
    ranked = C.rank_pages(cpages)
    rows = X.summaries_from_pages(ranked, extra=("units", "cand_day", "fetch_rank", "list_rank", "fetched_at"))
    rejects = (cpages.where(F.col("reject_reason").isNotNull())
               .select("page_id", "hall_id", "listed_date", F.col("reject_reason").alias("reason")))
    return rows, rejects


def start_collection_stream(spark: SparkSession, tables_dir: str, landing_dir: str, store_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int = 1000,
                            available_now: bool = True) -> StreamingQuery:
    """Start the incremental collector over ``landing_dir``.

    With ``available_now`` the query processes what has landed and stops
    (the scheduled nightly run); otherwise it keeps running on new files.
    ``max_files_per_trigger`` bounds one micro-batch: large enough that the
    per-batch job overhead is paid rarely, small enough that a batch of
    pages (parsed, then written twice) is a bounded unit of retry work."""
    t = Tables(spark, tables_dir)
    cands = C.candidates(t.list_pages, t.daily_summaries).checkpoint()
    store_dir = store_dir.rstrip("/")

    def query_id() -> str:
        return spark.read.json(f"{checkpoint_dir.rstrip('/')}/metadata").first()["id"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # parsed once per batch; both writes below read the persisted rows
        pages = C.pages_of_candidates(X.spread_small_input(batch), cands)
        cpages = C.candidate_pages(X.distinct_pages(X.parse_detail_pages(pages, spread=False)),
                                   cands).persist()
        rows, rejects = _log_rows(cpages)
        partition = F.lit(f"{query_id()}-{batch_id}")
        for df, name in ((rows, LOG), (rejects, QUARANTINE)):
            (df.withColumn("batch", partition).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
             .parquet(f"{store_dir}/{name}"))
        cpages.unpersist()

    pages = (spark.readStream.schema(SCHEMAS["detail_pages"])
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    writer = pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_log(spark: SparkSession, store_dir: str) -> DataFrame | None:
    path = f"{store_dir.rstrip('/')}/{LOG}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _chosen_pages(spark: SparkSession, tables_dir: str, log: DataFrame) -> DataFrame:
    """The page stored for each day, once even if a replayed batch logged it again."""
    stored = Tables(spark, tables_dir).daily_summaries
    return C.choose_pages(log.withColumn("page_date", F.col("date")), stored).dropDuplicates(["hall_id", "page_date"])


def stream_summaries(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Stored days added by the stream: one per (hall_id, date), chosen from
    the page log by the collection rules."""
    log = stream_log(spark, store_dir)
    if log is None:
        return Tables(spark, tables_dir).daily_summaries.select(*DAY_COLUMNS).where(F.lit(False))
    return _chosen_pages(spark, tables_dir, log).select(*DAY_COLUMNS)


def stream_units(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Unit rows of the days :func:`stream_summaries` returns."""
    log = stream_log(spark, store_dir)
    if log is None:
        empty = spark.createDataFrame([], f"hall_id bigint, date date, units {UNIT_STRUCT.simpleString()}")
        return empty.select("hall_id", "date", F.inline("units"))
    return _chosen_pages(spark, tables_dir, log).select("hall_id", "date", F.inline("units"))
