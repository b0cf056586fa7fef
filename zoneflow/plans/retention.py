"""Deleting old events from the log without changing any later hourly value."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import DEFAULT_TZ, hour_start_utc, to_instant, ts_lit
from zoneflow.operators import rollups
from zoneflow.operators.carried import EPOCH, HOUR, SUMS, add_sums, as_hours, sums_around
from zoneflow.plans.hourly import HOURLY_METRICS_SQL, write_hourly
from zoneflow.session import run_folder
from zoneflow.sources.storage import hour_partition, read_if_exists
from zoneflow.sources.tables import Tables

LOG_COLUMNS = "id long, tenant_id long, camera_id long, zone_id long, track_id long, event string, ts timestamp, dwell_seconds double, hour string"
DEFAULT_CUTOFF = "2026-04-06T05:00:00Z"


def log_retention(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, folder: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Retire the events before `cutoff` and return the hourly metrics from then on, computed without them."""
    t = Tables(spark, tables_dir)
    folder = folder or run_folder(spark, "retention")
    retire_events(spark, t.zone_events, t.zones, cutoff, folder, tz=tz)
    return remaining_hours(spark, t.zones, folder, tz)


def retire_events(
    spark: SparkSession, events: DataFrame, zones: DataFrame, cutoff, folder: str, earlier: str | None = None, tz: str = DEFAULT_TZ
) -> None:
    """Split a log at `cutoff`: write the later events, and of the earlier ones their hours and what they still matter for.

    Writes below `folder`, which must be new, so the old log can be deleted once this returns:

    * hourly: the classic hourly metrics of all hours that begin before the cutoff;
    * carried: one row of sums per zone and track, which later hours need;
    * zone_events: the events from the cutoff on, by hour.

    `earlier` is the folder of the run before, if `events` is what that run left (and what has arrived since).
    """
    end = ts_lit(cutoff)
    stored, start = carried_sums(spark, earlier, tz)
    old = events.where(F.col("ts") < end)
    if not old.isEmpty():
        write_hourly(spark, f"{folder}/hourly", hours_from(events, zones, stored, start, end, tz))
    # what counts as later is left to the events that stay
    sums = sums_around(old, to_instant(cutoff)).withColumn("later_exits", F.lit(0).cast("long"))
    sums = add_sums(sums, stored) if stored is not None else sums
    sums.withColumn("cutoff", end).write.parquet(f"{folder}/carried")
    events.where(F.col("ts") >= end).withColumn("hour", hour_partition("ts")).hint("rebalance", "hour").write.partitionBy("hour").parquet(f"{folder}/zone_events")


def carried_sums(spark: SparkSession, folder: str | None, tz: str) -> tuple[DataFrame | None, object]:
    """The sums that a run stored in `folder`, and the first hour that its events are complete for."""
    carried = read_if_exists(spark, f"{folder}/carried") if folder else None
    whole_hour = hour_start_utc(F.col("cutoff") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"), tz)
    row = carried.select(F.unix_micros(whole_hour)).first() if carried is not None else None
    if row is None:
        return None, None
    return carried.select("zone_id", "track_id", *SUMS), EPOCH + timedelta(microseconds=row[0])


def remaining_hours(spark: SparkSession, zones: DataFrame, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly metrics from the cutoff on, from the events and sums in `folder`.

    Events from before the cutoff that were added to the log there since count as if they had been in time.
    """
    events = spark.read.schema(LOG_COLUMNS).parquet(f"{folder}/zone_events")
    carried, start = carried_sums(spark, folder, tz)
    return hours_from(events, zones, carried, start, None, tz)


def hours_from(events: DataFrame, zones: DataFrame, carried: DataFrame | None, start, end, tz: str) -> DataFrame:
    """Classic hourly metrics from `start` to `end`, with carried sums for events from before `start`."""
    outside = as_hours(carried, start - HOUR, start) if carried is not None else None
    return rollups.hourly_metrics(events, zones, tz, rollups.CLASSIC, start, end, outside)


LOG_RETENTION_SQL = f"{HOURLY_METRICS_SQL.rstrip()}\nWHERE o.hs >= TIMESTAMP '2026-04-06 05:00:00'\n"
