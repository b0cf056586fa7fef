"""How people and cameras behave over days: moves between zones, lost exits, visit lengths, camera stalls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import DEFAULT_TZ, MICROS_PER_HOUR, MICROS_PER_SECOND, local_wall_clock
from zoneflow.operators.events import ENTER, EXIT, is_enter, is_exit, next_row_values, zoned
from zoneflow.operators.rollups import hour_bounds, hour_spine, visits

DEFAULT_FPS = 30


def zone_flow(events: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Moves per camera from one zone to another: an exit whose track's next enter follows within the time.

    Repeated deliveries count once.  An equal time counts as next, except an enter of the exit's own zone.
    Tracks are searched per hour, with the enters of the next hour's first seconds added, so a track id that is
    used very often is still spread over many tasks.
    """
    known = events.where(F.col("event").isin(ENTER, EXIT)).where("camera_id is not null and zone_id is not null and track_id is not null")
    once = known.groupBy("camera_id", "track_id", "zone_id", "event", "ts").agg(F.min("id").alias("id"))
    hour, early = F.floor(F.unix_micros("ts") / MICROS_PER_HOUR), F.unix_micros("ts") % MICROS_PER_HOUR <= within_seconds * MICROS_PER_SECOND
    hours = F.when(is_enter() & early, F.array(hour - 1, hour)).otherwise(F.array(hour))
    instants = once.withColumn("hour", F.explode(hours)).groupBy("camera_id", "track_id", "hour", "ts").agg(
        F.collect_list(F.when(is_exit(), F.col("zone_id"))).alias("left"),
        F.array_sort(F.collect_list(F.when(is_enter(), F.struct("id", "zone_id")))).alias("entered"),
    )
    later = Window.partitionBy("camera_id", "track_id", "hour").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    first = F.when(F.size("entered") > 0, F.struct("ts", F.col("entered")[0]["zone_id"].alias("zone_id")))
    exits = instants.withColumn("next", F.last(first, ignorenulls=True).over(later)).withColumn("from_zone_id", F.explode("left"))
    here = F.get(F.filter("entered", lambda one: one["zone_id"] != F.col("from_zone_id")), F.lit(0))["zone_id"]
    soon = F.unix_micros("next.ts") - F.unix_micros("ts") <= within_seconds * MICROS_PER_SECOND
    moves = exits.select("camera_id", "from_zone_id", F.coalesce(here, F.when(soon, F.col("next.zone_id"))).alias("to_zone_id"))
    return moves.where("to_zone_id != from_zone_id").groupBy("camera_id", "from_zone_id", "to_zone_id").agg(F.count("*").alias("moves"))


def ghost_rate(events: DataFrame, zones: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per zone and local day: visits, those that expired and whose exit never or only later came, and their share.

    A visit expires when the zone's ghost timeout passes before the track's next row and before the log ends.
    """
    tracked = zoned(events).where("track_id is not null")
    once = tracked.groupBy("zone_id", "track_id", "event", "ts").agg(F.min("id").alias("id"))
    rows = next_row_values(once, ["zone_id", "track_id"], ["event", "ts"]).where(is_enter())
    timeouts = zones.select("zone_id", "ghost_timeout_minutes").where("ghost_timeout_minutes is not null")
    expires = F.col("ts") + F.make_dt_interval(mins=F.col("ghost_timeout_minutes"))
    expired = (expires <= events.select(F.max("ts")).scalar()) & (F.col("next_ts").isNull() | (F.col("next_ts") > expires))
    exited = is_exit(F.col("next_event"))
    days = rows.join(timeouts, "zone_id").groupBy("zone_id", F.to_date(local_wall_clock(F.col("ts"), tz)).alias("day")).agg(
        F.count("*").alias("visits"),
        F.count_if(expired & ~exited).alias("lost_exits"),
        F.count_if(expired & exited).alias("long_visits"),
    )
    return days.withColumn("ghost_rate", F.col("lost_exits") / F.col("visits"))


def dwell_quantiles(events: DataFrame, zones: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Median and 90th percentile of the visit lengths of each configured zone and local day, both real lengths."""
    length = F.unix_micros("exit_ts") - F.unix_micros("enter_ts")
    day = F.to_date(local_wall_clock(F.col("enter_ts"), tz))
    counts = visits(events).join(zones.select("zone_id"), "zone_id", "left_semi").groupBy("zone_id", day.alias("day"), length.alias("length")).count()
    group = Window.partitionBy("zone_id", "day")
    up_to = F.sum("count").over(group.orderBy("length").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("zone_id", "day", "length", up_to.alias("up_to"), F.sum("count").over(group).alias("visits"))

    def least(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("visits") * percent, F.col("length"))) / float(MICROS_PER_SECOND)

    return ranked.groupBy("zone_id", "day", "visits").agg(least(50).alias("median_seconds"), least(90).alias("p90_seconds"))


def camera_capture_health(frames: DataFrame, cameras: DataFrame, stall_seconds: float = 3) -> DataFrame:
    """Frames and stalls of every camera and UTC hour, from the first to the last hour that holds any frame.

    A stall is a longer stretch than `stall_seconds` without a frame; the limits of the range count as frames.
    Frames sent twice count once.
    """
    seen = frames.select("camera_id", "ts").distinct()
    low, high = hour_bounds(frames, "+00:00")
    end = high + F.expr("INTERVAL 1 HOUR")
    hour = F.date_trunc("hour", "ts")
    counts = seen.groupBy("camera_id", hour.alias("hour_ts")).agg(F.count("*").alias("frames"))

    marks = seen.union(cameras.select("camera_id", low.alias("ts")).where(low.isNotNull())).distinct().withColumn("id", F.lit(0))
    gaps = next_row_values(marks, ["camera_id"], ["ts"]).select("camera_id", "ts", F.coalesce("next_ts", end).alias("next_ts"))
    gaps = gaps.where(F.unix_micros("next_ts") - F.unix_micros("ts") > int(stall_seconds * MICROS_PER_SECOND))
    last_hour = F.date_trunc("hour", F.col("next_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    parts = gaps.withColumn("hour_ts", F.explode(F.sequence(hour, last_hour, F.expr("INTERVAL 1 HOUR"))))
    begins = F.unix_micros(F.greatest("ts", "hour_ts"))
    ends = F.least(F.unix_micros("next_ts"), F.unix_micros("hour_ts") + MICROS_PER_HOUR)
    stalls = parts.groupBy("camera_id", "hour_ts").agg(F.count("*").alias("stalls"), F.sum(ends - begins).alias("stalled"))

    hours = hour_spine(cameras.select("camera_id", "fps"), low, high)
    joined = hours.join(counts, ["camera_id", "hour_ts"], "left").join(stalls, ["camera_id", "hour_ts"], "left")
    joined = joined.fillna(0, ["frames", "stalls", "stalled"])
    running = (MICROS_PER_HOUR - F.col("stalled")) / float(MICROS_PER_SECOND)
    return joined.select(
        "camera_id", F.col("hour_ts").alias("ts"), "frames",
        (F.coalesce("fps", F.lit(DEFAULT_FPS)) * 3600).cast("long").alias("expected_frames"),
        "stalls",
        (F.col("stalled") / float(MICROS_PER_SECOND)).alias("stalled_seconds"),
        F.when(running > 0, F.col("frames") / running).alias("running_fps"),
    )
