"""Forecasts of winning units and of promising days from the past.

A unit's share of wins on few days says little, so it is drawn towards the
share of its machine in the hall, and that towards the share of the whole
hall: each level counts as if it had seen some rows of the level above.

A day's result is the mean of its hall, moved by what the day's event class and
weekday did before.  A hall's own experience with them is drawn towards that of
all halls in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallscope.functions.calendar import EVENT_CLASSES, WEEKDAYS, event_class, weekday_label

#: Rows of the hall that a machine's share starts from.
MACHINE_PRIOR_ROWS = 50
#: Rows of the machine that a unit's share starts from.
UNIT_PRIOR_ROWS = 20


def _drawn_to(prior: Column, prior_rows: int, wins: str, rows: str) -> Column:
    """Share of wins when ``prior_rows`` rows with the share ``prior`` are added."""
    return (F.col(wins) + prior_rows * prior) / (F.col(rows) + prior_rows)


def forecast_wins(summaries: DataFrame, units: DataFrame, days: int = 30) -> DataFrame:
    """``win_chance`` of every unit with a row in its hall's last ``days`` days.

    Only rows before that window are learned from; halls without such rows
    give no forecast.  A new unit takes the forecast of its machine, a new
    machine that of the hall.  Units are summed per hall, machine and number
    before anything is joined on them."""
    latest = summaries.groupBy("hall_id").agg(F.max("date").alias("_max"))
    dated = (summaries.select("summary_id", "hall_id", "date").join(latest, "hall_id")
             .select("summary_id", "hall_id", (F.col("date") >= F.date_sub("_max", days)).alias("_recent")))
    past = ~F.col("_recent")
    per_unit = (units.select("summary_id", "machine_name", "unit_number", "difference").join(dated, "summary_id")
                .groupBy("hall_id", "machine_name", "unit_number")
                .agg(F.max("_recent").alias("_listed"), F.count_if(past).alias("n"),
                     F.count_if(past & (F.col("difference") > 0)).alias("w"))
                .checkpoint())
    machines = per_unit.groupBy("hall_id", "machine_name").agg(F.sum("n").alias("machine_n"), F.sum("w").alias("machine_w"))
    halls = (machines.groupBy("hall_id").agg(F.sum("machine_n").alias("hall_n"), F.sum("machine_w").alias("hall_w"))
             .where("hall_n > 0"))
    machine = _drawn_to(F.col("hall_w") / F.col("hall_n"), MACHINE_PRIOR_ROWS, "machine_w", "machine_n")
    priors = machines.join(halls, "hall_id").select("hall_id", "machine_name", machine.alias("prior"))
    return (per_unit.where("_listed").join(priors, ["hall_id", "machine_name"])
            .select("hall_id", "machine_name", "unit_number",
                    _drawn_to(F.col("prior"), UNIT_PRIOR_ROWS, "w", "n").alias("win_chance")))


#: Days without any effect that the effect in all halls starts from, and days
#: with that effect that a hall's own starts from: event classes and weekdays.
EVENT_PRIOR_DAYS, WEEKDAY_PRIOR_DAYS = (10, 30), (500, 500)


def _traits(date: str) -> Column:
    """A row for the event class and one for the weekday: ``trait``, ``none_days``, ``general_days``."""
    return F.inline(F.array(*[
        F.struct(trait.alias("trait"), F.lit(none).alias("none_days"), F.lit(general).alias("general_days"))
        for trait, (none, general) in ((event_class(date), EVENT_PRIOR_DAYS), (weekday_label(date), WEEKDAY_PRIOR_DAYS))]))


def _general_effects(summaries: DataFrame, starts: DataFrame) -> DataFrame:
    """Per trait and ``start``: thousandths by which days of all halls before that
    date lay above their hall's mean until then (``general_sum``), and their number.

    Days are summed per date first; the running totals see one row per date."""
    mean = F.avg("avg_difference").over(Window.partitionBy("hall_id").orderBy("date"))
    above = F.round(1000 * (F.col("avg_difference") - mean)).cast("bigint")
    daily = (summaries.select("date", above.alias("above")).select("date", "above", _traits("date"))
             .groupBy("trait", "date").agg(F.sum("above").alias("above"), F.count(F.lit(1)).alias("n")))
    every_trait = F.explode(F.array(*map(F.lit, (*EVENT_CLASSES, *WEEKDAYS))))
    asked = starts.select(every_trait.alias("trait"), F.col("start").alias("date"), "start")
    before = Window.partitionBy("trait").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    return (daily.unionByName(asked, allowMissingColumns=True)
            .select("trait", "start", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"general_{name}")
                                        for c, name in (("above", "sum"), ("n", "n"))])
            .where(F.col("start").isNotNull()))


def forecast_days(summaries: DataFrame, days: int = 30) -> DataFrame:
    """``expected_difference`` and 0-based ``rank`` of every date, stored or not, in
    the ``days`` days up to each hall's latest.

    Only days before that window are learned from, also those of other halls;
    halls without such days of their own give no forecast."""
    latest = summaries.groupBy("hall_id").agg(F.max("date").alias("last")).withColumn("start", F.date_sub("last", days))
    past = summaries.join(latest, "hall_id").where(F.col("date") < F.col("start"))
    means = past.groupBy("hall_id", "start", "last").agg(F.avg("avg_difference").alias("mean"))
    own = (past.select("hall_id", "avg_difference", _traits("date")).groupBy("hall_id", "trait")
           .agg(F.sum("avg_difference").alias("own_sum"), F.count(F.lit(1)).alias("own_n")))
    general = _general_effects(summaries, latest.select("start").distinct())
    effect = (F.coalesce(F.col("own_sum") - F.col("own_n") * F.col("mean"), F.lit(0.0))
              + F.col("general_days") * F.col("general_sum") / 1000 / (F.col("general_n") + F.col("none_days"))
              ) / (F.coalesce("own_n", F.lit(0)) + F.col("general_days"))
    ranked = Window.partitionBy("hall_id").orderBy(F.desc("expected_difference"), "date")
    return (means.withColumn("date", F.explode(F.sequence("start", "last")))
            .select("hall_id", "start", "mean", "date", _traits("date"))
            .join(general, ["trait", "start"]).join(own, ["hall_id", "trait"], "left")
            .groupBy("hall_id", "date", "mean").agg(F.sum(effect).alias("_effect"))
            .select("hall_id", "date", (F.col("mean") + F.col("_effect")).alias("expected_difference"))
            .withColumn("rank", F.row_number().over(ranked) - 1))
