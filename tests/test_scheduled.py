"""Jobs that run on a schedule continue from what earlier runs stored, and replays agree with single moments."""

import datetime as dt

from pyspark.sql import functions as F
from zoneflow.operators.live import zone_snapshot
from zoneflow.operators.rollups import hourly_metrics
from zoneflow.plans import hourly, insights
from zoneflow.session import run_folder
from zoneflow.sources.tables import Tables


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_hourly_run_replaces_its_hour_only(spark, small):
    whole, path = hourly.hourly_metrics(spark, small).checkpoint(), f"{run_folder(spark, 'test')}/hourly"
    hours = [r[0].replace(tzinfo=dt.timezone.utc) for r in whole.select("ts").distinct().orderBy("ts").collect()][-3:-1]
    for hour in [*hours, hours[0]]:
        found = hourly.scheduled_hourly_run(spark, small, hour + dt.timedelta(minutes=90), path)
        assert rows(found) == rows(whole.where(F.col("ts") == hour))
    assert rows(spark.read.parquet(path).drop("day").select(whole.columns)) == rows(whole.where(F.col("ts").isin(hours)))


def test_snapshot_changes_add_up_to_the_snapshot(spark, odd):
    changes = insights.snapshot_replay(spark, odd).checkpoint()
    assert changes.groupBy("tick", "zone_id").count().where("count > 1").count() == 0
    tables = Tables(spark, odd)
    ticks = [r[0] for r in changes.select("tick").distinct().orderBy(F.xxhash64("tick")).limit(6).collect()]
    for tick in [*ticks, ticks[0] + dt.timedelta(seconds=122)]:
        tick = tick.replace(tzinfo=dt.timezone.utc)
        latest = changes.where(F.col("tick") <= F.lit(tick)).groupBy("zone_id").agg(F.max_by(F.struct("occupancy", "avg_dwell_seconds_5m"), "tick").alias("v"))
        values = {r["zone_id"]: (r["occupancy"], r["dwell"]) for r in latest.select("zone_id", "v.occupancy", F.round("v.avg_dwell_seconds_5m", 6).alias("dwell")).collect()}
        wanted = zone_snapshot(tables.zone_events, tables.zones, tick).select("zone_id", "occupancy", F.round("avg_dwell_seconds_5m", 6))
        assert {zone: value for zone, value in values.items() if value != (None, None)} == {r[0]: (r[1], r[2]) for r in wanted.collect()}
