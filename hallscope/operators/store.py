"""A hall-day store on plain Parquet with atomic day-level changes.

Layout of a store folder::

    <store>/hall_days/batch_id=<id>/part-*.parquet

Each row of ``hall_days`` is one version of one hall-day: its summary
figures, ``units`` (array of unit structs) and a ``deleted`` flag.  Every
change is **one** Spark write of such rows:

* append  — new days with their units;
* refresh — replacement versions of stored days;
* delete  — tombstone versions (``deleted = true``, no units).

Because a day's units live in the same row as its summary, a reader can
never see a summary without its units (or the reverse), whatever the state
of a concurrent write.  Batch ids sort by time, and a reader resolves each
(hall_id, date) to its newest version; the flat base tables (the stored
``daily_summaries`` / ``unit_details`` the store started from) supply every
day no batch has touched.  Nothing is rewritten in place: a change costs a
write proportional to the days it changes, not to the store.

:func:`compact` writes the store as new flat tables when the batch count
grows, each time in a folder of its own, and then names them in the small
``snapshots`` table.  Stores opened later start from the newest snapshot and
read only the batches after it.

Restoring a backup deletes nothing either.  One row in the small ``restores``
table says which batch counts as the last, and readers pass over everything
between it and the restore (:func:`live_spans`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hallscope.operators.extract import UNIT_FIELDS
from hallscope.operators.ids import running_sums
from hallscope.operators.profiles import DAY_COLUMNS
from hallscope.operators.sizing import broadcast_if_small
from hallscope.sources.tables import SCHEMAS

_U = {f.name: f.dataType for f in SCHEMAS["unit_details"].fields}
_UNIT_TYPES = {"row_idx": T.IntegerType(), **_U}
UNIT_STRUCT = T.ArrayType(T.StructType([T.StructField(f, _UNIT_TYPES[f]) for f in UNIT_FIELDS]))
_S = {f.name: f.dataType for f in SCHEMAS["daily_summaries"].fields}
DAY_SCHEMA = T.StructType(
    [T.StructField(c, _S[c]) for c in DAY_COLUMNS]
    + [T.StructField("page_id", T.LongType()), T.StructField("deleted", T.BooleanType()),
       T.StructField("units", UNIT_STRUCT), T.StructField("batch_id", T.StringType())])


#: Restore points that :meth:`DayStore.backups` lists.
BACKUPS_KEPT = 5
BACKUP_SCHEMA = "backup_id string, last_batch string"
SNAPSHOT_SCHEMA = "snapshot_id string, last_batch string"
RESTORE_SCHEMA = "restore_id string, last_batch string"
#: Sorts after every batch id.
LATEST = "~"
QUARANTINE_SCHEMA = "page_id bigint, hall_id bigint, listed_date string, reason string, batch_id string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_batch_id() -> str:
    """Time-ordered, unique batch id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def live_spans(restores: list[tuple[str, str]], until: str = LATEST) -> list[tuple[str, str]]:
    """First and last id of each stretch of batches that counts at ``until``.

    ``restores`` holds the id of each restore and the last batch it went back
    to.  The newest one leads back to that batch, past every restore in
    between, and from there the next older one does the same."""
    spans = []
    for restore_id, last_batch in sorted(restores, reverse=True):
        if restore_id <= until:
            spans.append((restore_id, until))
            until = last_batch
    return [*spans, ("", until)]


def quarantine(spark: SparkSession, rejects: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Add rejected pages that are not in quarantine yet; return the whole quarantine table."""
    key = ["page_id", "hall_id", "listed_date", "reason"]
    new = rejects.select(*key)
    if path_exists(spark, path):
        held = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*[F.col(c).alias(f"_{c}") for c in key])
        same = [new[c].eqNullSafe(held[f"_{c}"]) for c in key]
        new = new.join(held, same[0] & same[1] & same[2] & same[3], "left_anti")
    new.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


class DayStore:
    """Stored hall-days = base flat tables + appended day-version batches.

    The base is the newest snapshot of the store, or the given tables where
    it has none yet.  With ``as_of`` (the ``last_batch`` of a restore point)
    the store is seen as it was then."""

    def __init__(self, spark: SparkSession, base_summaries: DataFrame, base_units: DataFrame,
                 store_dir: str, as_of: str | None = None):
        self.spark = spark
        self.base_summaries = base_summaries
        self.base_units = base_units
        self.store_dir = store_dir.rstrip("/")
        self.days_path = f"{self.store_dir}/hall_days"
        self.given = base_summaries, base_units
        self.since = ""
        restores = f"{self.store_dir}/restores"
        done = spark.read.schema(RESTORE_SCHEMA).parquet(restores).collect() if path_exists(spark, restores) else []
        self.spans = live_spans([tuple(r) for r in done], LATEST if as_of is None else as_of)
        snapshots = f"{self.store_dir}/snapshots"
        if path_exists(spark, snapshots):
            usable = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshots).where(self.is_live("last_batch"))
            newest = usable.orderBy(F.desc("last_batch"), F.desc("snapshot_id")).first()
            if newest:
                self.since = newest["last_batch"]
                self.base_summaries, self.base_units = [
                    spark.read.schema(SCHEMAS[name]).parquet(path)
                    for name, path in self.snapshot_paths(newest["snapshot_id"]).items()]

    def snapshot_paths(self, snapshot_id: str) -> dict[str, str]:
        return {name: f"{self.store_dir}/compacted/{snapshot_id}/{name}.parquet"
                for name in ("daily_summaries", "unit_details")}

    # ------------------------------------------------------------ reading
    def is_live(self, batch_id: str) -> Column:
        """Whether the batch named in that column counts in this view of the store."""
        return reduce(or_, [F.col(batch_id).between(*span) for span in self.spans])

    def all_versions(self) -> DataFrame:
        """Every day version ever written, undone ones included."""
        if path_exists(self.spark, self.days_path):
            return self.spark.read.schema(DAY_SCHEMA).parquet(self.days_path)
        return self.spark.createDataFrame([], DAY_SCHEMA)

    def versions(self) -> DataFrame:
        """Day versions appended after the base (empty when nothing was appended)."""
        return self.all_versions().where((F.col("batch_id") > self.since) & self.is_live("batch_id"))

    def latest_versions(self, last_batch: str | None = None, with_units: bool = False) -> DataFrame:
        """The newest appended version of each touched hall-day (up to a batch, if given).

        ``with_units`` is for readers of unit rows: those stay where they are,
        at the price of a job over the keys."""
        v = self.versions()
        if last_batch is not None:
            v = v.where(F.col("batch_id") <= last_batch)
        newest = v.groupBy("hall_id", "date").agg(F.max("batch_id").alias("batch_id"))
        return v.join(broadcast_if_small(newest) if with_units else newest, ["hall_id", "date", "batch_id"], "left_semi")

    def summaries(self) -> DataFrame:
        """Current stored days (DAY_COLUMNS + summary_id, null for appended days)."""
        latest = self.latest_versions()
        touched = latest.select("hall_id", "date")
        base = (self.base_summaries.join(touched, ["hall_id", "date"], "left_anti")
                .select("summary_id", *DAY_COLUMNS))
        added = (latest.where(~F.col("deleted"))
                 .select(F.lit(None).cast("bigint").alias("summary_id"), *DAY_COLUMNS))
        return base.unionByName(added)

    def units(self) -> DataFrame:
        """Current unit rows with hall_id and date of their day."""
        latest = self.latest_versions()
        days = self.base_summaries.select("summary_id", "hall_id", "date", "day_of_week")
        hidden = days.join(latest.select("hall_id", "date"), ["hall_id", "date"], "left_semi")
        base = (self.base_units.join(hidden.select("summary_id"), "summary_id", "left_anti")
                .join(days, "summary_id"))
        added = (latest.where(~F.col("deleted"))
                 .select("hall_id", "date", "day_of_week", F.inline("units")))
        return base.drop("summary_id").unionByName(added, allowMissingColumns=True)

    def flat(self) -> tuple[DataFrame, DataFrame]:
        """Current days and unit rows with a text ``summary_id`` that joins them.
        Appended days, which have no number yet, are keyed by hall and date."""
        latest = self.latest_versions()
        stored = F.col("summary_id").cast("string").alias("summary_id")
        added = F.concat_ws("/", "hall_id", "date").alias("summary_id")
        touched = latest.select("hall_id", "date")
        days = (self.base_summaries.join(touched, ["hall_id", "date"], "left_anti").select(stored, *DAY_COLUMNS)
                .unionByName(latest.where(~F.col("deleted")).select(added, *DAY_COLUMNS)))
        hidden = self.base_summaries.join(touched, ["hall_id", "date"], "left_semi").select("summary_id")
        fields = [f for f in UNIT_FIELDS if f != "row_idx"]
        units = (self.base_units.join(hidden, "summary_id", "left_anti").select(stored, *fields)
                 .unionByName(latest.where(~F.col("deleted")).select(added, F.inline("units")).select("summary_id", *fields)))
        return days, units

    def batch(self, batch_id: str) -> DataFrame:
        return self.versions().where(F.col("batch_id") == batch_id)

    # ------------------------------------------------------------ backups
    def back_up(self) -> str:
        """Keep the present state as a restore point.  Batches and snapshots
        are never changed, so naming the last batch is a full backup."""
        backup_id = new_batch_id()
        last = self.versions().agg(F.max("batch_id")).first()[0] or self.since
        (self.spark.createDataFrame([(backup_id, last)], BACKUP_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.store_dir}/backups"))
        return backup_id

    def backups(self) -> DataFrame:
        """The newest restore points, latest first."""
        kept = self.spark.read.schema(BACKUP_SCHEMA).parquet(f"{self.store_dir}/backups")
        return kept.orderBy(F.desc("backup_id")).limit(BACKUPS_KEPT)

    def restore(self, last_batch: str) -> None:
        """Go back to the restore point with that ``last_batch``; stores opened
        later see what it holds.  The undone batches stay, so that a restore
        can be undone like any other change."""
        (self.spark.createDataFrame([(new_batch_id(), last_batch)], RESTORE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.store_dir}/restores"))

    # ------------------------------------------------------------ writing
    def write(self, day_versions: DataFrame) -> str:
        """Write day versions as one new batch (one job, one commit)."""
        batch_id = new_batch_id()
        rows = day_versions.withColumn("batch_id", F.lit(batch_id))
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DAY_SCHEMA.fields])
        rows.write.mode("append").partitionBy("batch_id").parquet(self.days_path)
        return batch_id

    def append_new(self, days: DataFrame) -> str:
        """Append days not stored yet (by hall_id, date); others are ignored
        entirely, units included.  Stored days are found by their keys, so that
        unit rows stay where they are."""
        key = ["hall_id", "date"]
        taken = days.select(*key).join(self.summaries().select(*key), key, "left_semi").distinct().checkpoint()
        fresh = days.join(broadcast_if_small(taken), key, "left_anti")
        return self.write(fresh.withColumn("deleted", F.lit(False)))

    def replace(self, days: DataFrame) -> str:
        """Write new versions of days (summary and units together)."""
        return self.write(days.withColumn("deleted", F.lit(False)))

    def delete(self, keys: DataFrame) -> str:
        """Write tombstones for (hall_id, date) keys."""
        tomb = keys.select("hall_id", "date", *[F.lit(None).alias(c) for c in DAY_COLUMNS[2:]],
                           F.lit(None).cast("bigint").alias("page_id"), F.lit(True).alias("deleted"),
                           F.lit(None).cast(UNIT_STRUCT).alias("units"))
        return self.write(tomb)


#: What makes two unit rows of a day the same row.
UNIT_IDENTITY = ("machine_name", "unit_number", "games", "difference", "bb_count", "rb_count")


def day_differences(before: DayStore, after: DayStore) -> DataFrame:
    """Hall-days that two views of one store do not share, with ``change`` (added,
    removed or changed), total difference and number of unit rows in each.

    Days are equal if their figures are, and their unit rows up to order and
    ids; repeated rows count as often as they occur.  Only days of batches that
    count in one view alone are compared, so the work follows what changed."""
    day = ["hall_id", "date"]
    apart = before.all_versions().where(before.is_live("batch_id") != after.is_live("batch_id"))
    touched = broadcast_if_small(apart.select(*day).distinct().checkpoint())

    def both(read: Callable[[DayStore], DataFrame], columns: Iterable[str]) -> DataFrame:
        """Equal rows as one, with how often each view holds them."""
        old, new = [read(store).join(touched, day, "left_semi").select(*columns, F.lit(n).alias("_new"))
                    for n, store in enumerate((before, after))]
        return old.unionByName(new).groupBy(*columns).agg(
            F.count_if(F.col("_new") == 0).alias("_before"), F.count_if(F.col("_new") == 1).alias("_after"))

    differs = F.max(F.col("_before") != F.col("_after"))
    figures = both(DayStore.summaries, DAY_COLUMNS).groupBy(*day).agg(
        differs.alias("_figures"), F.sum("_before").alias("_was"), F.sum("_after").alias("_is"),
        *[F.min(F.when(F.col(f"_{side}") > 0, F.col("total_difference"))).alias(f"total_{side}") for side in ("before", "after")])
    units = both(DayStore.units, (*day, *UNIT_IDENTITY)).groupBy(*day).agg(
        differs.alias("_units"), *[F.sum(f"_{side}").alias(f"units_{side}") for side in ("before", "after")])
    change = F.when(F.col("_was") == 0, "added").when(F.col("_is") == 0, "removed").otherwise("changed")
    return (figures.join(units, day, "left").where(F.col("_figures") | F.coalesce("_units", F.lit(False)))
            .select(*day, change.alias("change"), "total_before", "total_after",
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("units_before", "units_after")]))


def compact(store: DayStore) -> tuple[str, str]:
    """Write the current store as new flat ``daily_summaries`` and
    ``unit_details`` tables, make them the store's base for later readers
    and return their paths.

    Stored days keep their summary_id and unit rows their unit_id; appended
    days get the next ids above the base maximum in (hall_id, date) order and
    their units the next unit ids in (day, row) order.  Both follow from the
    days' keys and numbers of units (:func:`hallscope.operators.ids.running_sums`),
    so no unit row is moved or sorted.  The two tables are written as concurrent jobs."""
    snapshot_id = new_batch_id()
    last = store.versions().agg(F.max("batch_id")).first()[0] or store.since
    versions = store.latest_versions(last, with_units=True).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    days = versions.withColumn("_size", F.greatest(F.size("units"), F.lit(0))).drop("units").checkpoint()
    max_sid = store.base_summaries.agg(F.coalesce(F.max("summary_id"), F.lit(0))).first()[0]
    max_uid = store.base_units.agg(F.coalesce(F.max("unit_id"), F.lit(0))).first()[0]
    added = (running_sums(days.where(~F.col("deleted")), ["hall_id", "date", "_row"],
                          {"_days": F.lit(1), "_units": F.col("_size")})
             .withColumn("summary_id", F.col("_days") + F.lit(max_sid + 1)).checkpoint())
    touched = broadcast_if_small(days.select("hall_id", "date"))
    base_days = store.base_summaries.join(touched, ["hall_id", "date"], "left_anti")
    cols = SCHEMAS["daily_summaries"].fieldNames()
    summaries = base_days.select(*cols).unionByName(added.select(*cols))
    hidden = store.base_summaries.join(touched, ["hall_id", "date"], "left_semi").select("summary_id")
    base_units = store.base_units.join(broadcast_if_small(hidden), "summary_id", "left_anti")
    new_units = (versions.select("_row", "units").join(broadcast_if_small(added.select("_row", "summary_id", "_units")), "_row")
                 .select("summary_id", "_units", F.posexplode(F.sort_array("units")).alias("_place", "_unit"))
                 .select("summary_id", (F.col("_units") + F.col("_place") + F.lit(max_uid + 1)).alias("unit_id"), "_unit.*"))
    ucols = SCHEMAS["unit_details"].fieldNames()
    units = base_units.select(*ucols).unionByName(new_units.select(*ucols))
    s_path, u_path = store.snapshot_paths(snapshot_id).values()
    with ThreadPoolExecutor(max_workers=2) as pool:
        for f in [pool.submit(summaries.write.parquet, s_path), pool.submit(units.write.parquet, u_path)]:
            f.result()
    (store.spark.createDataFrame([(snapshot_id, last)], SNAPSHOT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{store.store_dir}/snapshots"))
    return s_path, u_path
