import datetime as dt

from pyspark.sql import functions as F

from zoneflow.operators.rollups import hourly_metrics
from zoneflow.plans.retention import remaining_hours, retire_events
from zoneflow.session import run_folder
from zoneflow.sources.tables import Tables


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_hours_are_stored_before_their_events_go(spark, small):
    tables, folder = Tables(spark, small), run_folder(spark, "retention-test")
    cutoff = dt.datetime(2026, 3, 30, 5, 20, tzinfo=dt.timezone.utc)
    retire_events(spark, tables.zone_events, tables.zones, cutoff, folder)
    whole = hourly_metrics(tables.zone_events, tables.zones)
    assert rows(spark.read.parquet(f"{folder}/hourly").select(whole.columns)) == rows(whole.where(F.col("ts") < cutoff))


def test_nothing_or_everything_is_retired(spark, small):
    tables, folder = Tables(spark, small), run_folder(spark, "retention-test")
    whole = rows(hourly_metrics(tables.zone_events, tables.zones))
    retire_events(spark, tables.zone_events, tables.zones, "2001-01-01T00:00:00Z", f"{folder}/none")
    assert rows(remaining_hours(spark, tables.zones, f"{folder}/none")) == whole
    retire_events(spark, tables.zone_events, tables.zones, "2031-01-01T00:00:00Z", f"{folder}/all")
    assert remaining_hours(spark, tables.zones, f"{folder}/all").count() == 0
