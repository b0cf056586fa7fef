"""What an hour needs to know of the rest of the log, as one row of sums per zone and track.

The level at the start of an hour is the sum of all earlier changes.  Its dwell also pairs every earlier enter with the
exits from then on, and those count as lasting from the hour's start or to its end, whenever they were.  So three sums
stand in for all other hours: the net change and the enters before the hour, and the exits after it.  They add up, so
new and late events are counted in without reading the old ones again.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import to_instant, ts_lit
from zoneflow.operators.events import event_delta, is_enter, is_exit, zoned
from zoneflow.sources.storage import events_between, overwrite_table, read_if_exists

SUMS = ["net", "enters", "later_exits"]
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def sums_around(events: DataFrame, hour: datetime) -> DataFrame:
    """net and enters before an hour and later_exits after it, per zone_id and track_id (null is one track)."""
    before, after = F.col("ts") < ts_lit(hour), F.col("ts") >= ts_lit(hour + HOUR)
    return zoned(events).groupBy("zone_id", "track_id").agg(
        F.sum(F.when(before, event_delta()).otherwise(0)).cast("long").alias("net"),
        F.count_if(before & is_enter()).alias("enters"),
        F.count_if(after & is_exit()).alias("later_exits"),
    )


def add_sums(*parts: DataFrame) -> DataFrame:
    """Sums of several sets of events as if they were one."""
    together = reduce(DataFrame.unionByName, parts)
    return together.groupBy("zone_id", "track_id").agg(*(F.sum(name).cast("long").alias(name) for name in SUMS))


def as_hours(sums: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """The sums as if all had happened in one hour `before` and one `after` those in question."""
    none = F.lit(0).cast("long")
    earlier = F.struct(ts_lit(before).alias("hour_ts"), "net", "enters", none.alias("exits"))
    later = F.struct(ts_lit(after).alias("hour_ts"), none.alias("net"), none.alias("enters"), F.col("later_exits").alias("exits"))
    return sums.select("zone_id", "track_id", F.explode(F.array(earlier, later)).alias("sums")).select("zone_id", "track_id", "sums.*")


def sums_of_hour(spark: SparkSession, events: DataFrame, hour, path: str) -> DataFrame:
    """Sums around the hour that starts at `hour`, brought up to date from those an earlier run stored at `path`.

    Reads only events with a higher id than that run saw, and those between its hour and this one, which may also be an
    earlier one.  Without a stored table, or after a run that was cut off while writing it, all events are read.
    """
    hour = to_instant(hour)
    stored = read_if_exists(spark, path)
    last = stored.select(F.unix_micros("hour_ts").alias("micros"), "last_id").first() if stored is not None else None
    new = events.where(F.col("id") > last["last_id"]) if last else events
    last_id = new.agg(F.max("id")).first()[0]
    parts = [sums_around(new.where(F.col("id") <= F.lit(last_id)), hour)]
    if last:
        before = EPOCH + timedelta(microseconds=last["micros"])
        between = events_between(events, min(before, hour), max(before, hour) + HOUR).where(F.col("id") <= last["last_id"])
        undone = sums_around(between, before).select("zone_id", "track_id", *((-F.col(name)).alias(name) for name in SUMS))
        parts += [stored.select("zone_id", "track_id", *SUMS), sums_around(between, hour), undone]
        last_id = last_id or last["last_id"]
    sums = add_sums(*parts).where("net <> 0 or enters <> 0 or later_exits <> 0").withColumn("hour_ts", ts_lit(hour)).withColumn("last_id", F.lit(last_id).cast("long"))
    return overwrite_table(spark, path, sums).select("zone_id", "track_id", *SUMS)
