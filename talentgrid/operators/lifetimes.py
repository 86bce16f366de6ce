"""How long postings stay advertised, and how long each role takes to fill."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.time import utc_day_start

#: A posting not seen for so long before the end of the log has ended.
SILENCE = timedelta(days=14)


def posting_lifetime(valid: DataFrame) -> DataFrame:
    """First and last sighting, days advertised and re-posts of every posting.

    ``valid`` holds valid events (``posting_id``, ``event_time``).  Days are UTC calendar
    days, first and last included.  Sightings at one time count once.
    """
    times = valid.groupBy("posting_id", "event_time").agg(F.lit(1).alias("_one"))
    seen = times.groupBy("posting_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        (F.count("event_time") - 1).alias("n_reposts"),
    )
    days = (F.unix_seconds(utc_day_start(F.col("last_seen"))) - F.unix_seconds(utc_day_start(F.col("first_seen")))) / 86400 + 1
    return seen.select("posting_id", "first_seen", "last_seen", days.cast("int").alias("days_advertised"), "n_reposts")


def role_fill_time(lifetimes: DataFrame, roles: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """Survival estimate per role: how many postings are still open after how many days.

    A posting that was seen less than ``silence`` before the latest sighting of all
    may still be open, so its duration is only known to be no shorter.  The estimate
    (Kaplan and Meier's) counts it among those at risk up to that duration, and
    never as ended.  ``roles`` gives the role of each ``posting_id``.

    Postings are first counted by role and duration.  Durations are days of the log, so
    what remains for each role is small however many postings it has.
    """
    end = lifetimes.agg(F.max("last_seen").alias("_end"))
    quiet = F.unix_micros("_end") - F.unix_micros("last_seen") >= silence // timedelta(microseconds=1)
    known = lifetimes.crossJoin(F.broadcast(end)).select("posting_id", F.col("days_advertised").alias("days"), quiet.alias("ended"))
    counts = known.join(roles, "posting_id").groupBy("role", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ended"))
    steps = counts.groupBy("role").agg(
        F.sum("n").alias("n_postings"), F.sum("ended").alias("n_ended"), F.array_sort(F.collect_list(F.struct("days", "n", "ended"))).alias("steps")
    )
    # Walk through the durations in order, with the share still open and the postings still at risk.
    start = F.struct(
        F.lit(1.0).alias("open"), F.col("n_postings").alias("risk"), F.lit(None).cast("int").alias("median"), F.lit(1.0).alias("open_30")
    )

    def step(so_far, at):
        still = so_far["open"] * (so_far["risk"] - at["ended"]) / so_far["risk"]
        half = F.when(so_far["median"].isNull() & (still <= 0.5 + 1e-12), at["days"]).otherwise(so_far["median"])
        return F.struct(
            still.alias("open"), (so_far["risk"] - at["n"]).alias("risk"), half.alias("median"), F.when(at["days"] <= 30, still).otherwise(so_far["open_30"]).alias("open_30")
        )

    walked = steps.withColumn("_s", F.aggregate("steps", start, step))
    return walked.select("role", "n_postings", "n_ended", F.col("_s.median").alias("median_days"), F.col("_s.open_30").alias("open_after_30"))
