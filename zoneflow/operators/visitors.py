"""Distinct visitors and visit lengths of any span of hours, added up from one stored summary per zone and hour.

A summary holds two sketches: a HyperLogLog sketch of who entered, which counts a person once however often it is
merged in, and a KLL sketch of how long their visits took, from which any quantile can be read.  Both stay small however
many people came, and merging them gives the sketch of all the hours together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import DEFAULT_TZ, MICROS_PER_SECOND, hour_start_utc, local_wall_clock, week_start
from zoneflow.operators.events import is_enter, is_exit, next_row_values, zoned
from zoneflow.sources.storage import read_if_exists, upsert_partitions

#: Binary logarithm of the counters in a sketch of people: a standard error of 0.4 %.
PEOPLE_BITS = 16
#: Size of a sketch of lengths: its quantiles are off by less than 0.5 % of the ranks.
LENGTHS_SIZE = 800


def touched_hours(events: DataFrame, after_id: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """zone_id and hour_ts of all summaries that events with a higher id than `after_id` change.

    Besides their own hours these are the hours of the rows right before them, whose visits may now end elsewhere.
    """
    track = ["zone_id", "track_id"]
    rows = zoned(events).where("track_id is not null").select(*track, "id", "ts")
    tracks = rows.where(F.col("id") > after_id).select(*track).distinct()
    followed = next_row_values(rows.join(tracks, track, "left_semi"), track, ["id"])
    changed = followed.where((F.col("id") > after_id) | (F.col("next_id") > after_id))
    return changed.select("zone_id", hour_start_utc(F.col("ts"), tz).alias("hour_ts")).distinct()


def hour_summaries(events: DataFrame, zones: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """zone_id, hour_ts, people and lengths of every configured zone and local hour that a tracked person entered.

    Someone is known by the zone's camera, track and local date, as track ids restart every night.  A visit belongs
    to the hour of its enter; hours without a finished visit have no lengths.
    """
    track = ["zone_id", "track_id"]
    rows = zoned(events).where("track_id is not null").select(*track, "id", "event", "ts")
    enters = next_row_values(rows, track, ["event", "ts"]).where(is_enter()).join(zones.select("zone_id", "camera_id"), "zone_id")
    person = F.xxhash64("camera_id", "track_id", F.to_date(local_wall_clock(F.col("ts"), tz)))
    seconds = (F.unix_micros("next_ts") - F.unix_micros("ts")) / float(MICROS_PER_SECOND)
    finished = is_exit(F.col("next_event"))
    return enters.groupBy("zone_id", hour_start_utc(F.col("ts"), tz).alias("hour_ts")).agg(
        F.hll_sketch_agg(person, PEOPLE_BITS).alias("people"),
        F.when(F.count_if(finished) > 0, F.kll_sketch_agg_double(F.when(finished, seconds), LENGTHS_SIZE)).alias("lengths"),
    )


def update_summaries(spark: SparkSession, events: DataFrame, zones: DataFrame, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bring the summaries stored in `folder` up to date with the log and return them.

    Replaces those of the hours that events from since the last run touch, and reads the log from the first such hour
    on.  To find the hours, it also reads the ids and times of the tracks that have new events.  Summaries are replaced
    whole, so a run that was cut off is made good by the next one.
    """
    seen = read_if_exists(spark, f"{folder}/seen")
    before = seen.select(F.max("id")).first()[0] if seen is not None else None
    newest = events.select(F.max("id")).first()[0]
    log = events.where(F.col("id") <= F.lit(newest))
    if before is None:
        fresh = hour_summaries(log, zones, tz)
    else:
        hours = touched_hours(log, before, tz).checkpoint()
        first = hours.select(F.min("hour_ts")).scalar()
        since = log.where(F.col("ts") >= first).join(hours.select("zone_id").distinct(), "zone_id", "left_semi")
        fresh = hour_summaries(since, zones, tz).join(hours, ["zone_id", "hour_ts"], "left_semi")
    stored = upsert_partitions(spark, f"{folder}/summaries", fresh.withColumn("day", F.to_date("hour_ts")), ["zone_id", "hour_ts"], "day")
    if newest is not None and newest != before:
        spark.createDataFrame([(newest,)], "id long").write.mode("append").parquet(f"{folder}/seen")
    return stored


def weekly_visitors(summaries: DataFrame, zones: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct visitors and median visit length per tenant and local week, Monday to Monday, from summaries alone."""
    week = week_start(local_wall_clock(F.col("hour_ts"), tz))
    weeks = summaries.join(zones.select("zone_id", "tenant_id"), "zone_id").groupBy("tenant_id", week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("visitors"),
        F.when(F.count("lengths") > 0, F.kll_merge_agg_double("lengths", LENGTHS_SIZE)).alias("lengths"),
    )
    return weeks.select("tenant_id", "week_start", "visitors", F.kll_sketch_get_quantile_double("lengths", F.lit(0.5)).alias("median_seconds"))
