import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from zoneflow.operators import frames as fr
from zoneflow.operators import visits
from zoneflow.session import run_folder
from zoneflow.streaming import transitions

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
BOXES = "camera_id long, ts timestamp, box_index int, class_id int, score double, track_id long, x1 double, y1 double, x2 double, y2 double"
ZONES = "zone_id long, tenant_id long, camera_id long, metrics array<string>, polygon array<struct<x double, y double>>"


def made_inputs(spark, chance):
    """Frames of two cameras and boxes of people who wander in and out of two zones, made up for the test."""
    frames = [(camera, START + dt.timedelta(seconds=k)) for camera in (1, 2, 3) for k in range(120) if k % 11]
    boxes = []
    for camera, ts in frames:
        for track in range(3):
            if chance.random() < 0.85:
                x, copies = float(chance.choice([20, 60, 300])), 1 + (chance.random() < 0.1)
                boxes += [(camera, ts, track + 3 * copy, int(chance.random() < 0.05), 0.9, track, x + 40 * copy, 10.0, x + 10 + 40 * copy, 20.0) for copy in range(copies)]
    cameras = spark.createDataFrame([(1, 1), (2, 1)], "camera_id long, tenant_id long")
    areas = [(10 * camera + side, 1, camera, ["dwell"] if side else None, [(x, 0.0), (x + 50, 0.0), (x + 50, 100.0), (x, 100.0)]) for camera in (1, 2) for side, x in ((0, 0.0), (1, 40.0))]
    return spark.createDataFrame(frames, "camera_id long, ts timestamp"), spark.createDataFrame(boxes, BOXES), cameras, spark.createDataFrame(areas, ZONES)


def stream(spark, rows, folder, cameras, zones, late_minutes):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    source = spark.readStream.schema(rows.schema).parquet(f"{folder}/in")
    transitions.start_transitions(source, cameras, zones, f"{folder}/events", f"{folder}/checkpoint", late_minutes).awaitTermination()
    return transitions.read_events(spark, f"{folder}/events")


def expected(frames, boxes, cameras, zones):
    found = visits.zone_transitions(fr.zone_membership(fr.tracked_people(boxes), zones), frames, cameras, zones)
    return sorted(map(str, found.select(transitions.EVENT_COLUMNS).collect()))


def test_any_order_gives_the_events_of_the_whole(spark):
    frames, boxes, cameras, zones = made_inputs(spark, np.random.default_rng(7))
    folder = run_folder(spark, "transitions-test")
    rows = transitions.union_inputs(frames, boxes).withColumn("part", F.pmod(F.xxhash64("camera_id", "ts", "track_id"), F.lit(3))).checkpoint()
    for part in range(3):  # each run starts from the checkpoint of the one before
        found = stream(spark, rows.where(F.col("part") == part).drop("part"), folder, cameras, zones, 60)
    assert sorted(map(str, found.collect())) == expected(frames, boxes, cameras, zones)
    assert transitions.read_too_late(spark, f"{folder}/events").count() == 0
    assert spark.read.parquet(f"{folder}/events").where("change < 0").count() > 0


def test_settled_time_keeps_open_visits_only(spark):
    frames, boxes, cameras, zones = made_inputs(spark, np.random.default_rng(9))
    folder = run_folder(spark, "transitions-test")
    rows = transitions.union_inputs(frames, boxes).withColumn("part", F.floor((F.unix_seconds("ts") - int(START.timestamp())) / 40)).checkpoint()
    for part in range(3):
        found = stream(spark, rows.where(F.col("part") == part).drop("part"), folder, cameras, zones, 0)
    assert sorted(map(str, found.collect())) == expected(frames, boxes, cameras, zones)
    late = rows.where("part = 0 and camera_id = 1").drop("part")
    assert sorted(map(str, stream(spark, late, folder, cameras, zones, 0).collect())) == sorted(map(str, found.collect()))
    assert transitions.read_too_late(spark, f"{folder}/events").count() == late.join(cameras, "camera_id").count()
