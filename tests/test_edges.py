"""Input at the edges: text that is nearly JSON, clock changes, and jobs with nothing to write."""

import datetime as dt

from pyspark.sql import functions as F

from zoneflow.functions.timeutil import hour_start_utc
from zoneflow.plans.hourly import middle_id

FIELDS = '"camera_id": 1, "zone_id": 2, "track_id": 3, "event": "enter"'


def test_a_repeated_local_hour_stays_two_hours(spark):
    times = spark.createDataFrame([("2024-11-03T05:30:00Z",), ("2024-11-03T06:30:00Z",), ("2024-11-03T07:30:00Z",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    hours = times.select(F.date_format(hour_start_utc(F.col("t"), "America/New_York"), "HH:mm")).collect()
    assert [r[0] for r in hours] == ["05:00", "06:00", "07:00"]


def test_middle_id_is_the_median(spark):
    for ids in ([5], [1, 9], [3, 3, 8, 10**9, -4], list(range(0, 9000, 7))):
        table = spark.createDataFrame([(k,) for k in ids], "id long")
        assert middle_id(table, parts=8) == table.select(F.median("id")).first()[0]
