"""Frames and detections: camera selection, frame-rate sampling, people,
zone membership, and the per-camera frame index that transitions need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions import geometry
from zoneflow.functions.text import py_str

DEFAULT_FPS = 30
PERSON_CLASS = 0


def select_cameras(frames: DataFrame, cameras: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Frames of configured cameras (optionally only the given ids) with each
    camera's tenant."""
    c = cameras.select("camera_id", "tenant_id")
    if ids is not None:
        c = c.where(F.col("camera_id").isin(list(ids)))
        frames = frames.where(F.col("camera_id").isin(list(ids)))
    return frames.join(c, "camera_id").select("camera_id", "tenant_id", "ts", "frame")


def _with_image(times: DataFrame, frames: DataFrame) -> DataFrame:
    """The chosen camera times with their image; frames of one camera and time are copies of each other.

    Times are chosen before images are read, so no image is ever sorted or compared.
    """
    return times.join(frames.select("camera_id", "ts", "frame"), ["camera_id", "ts"]).dropDuplicates(["camera_id", "ts"])


def sample_frames(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """The first frame of every 1/fps slot of each configured camera.

    slot = floor(epoch micros x fps / 1e6), fps defaulting to 30.
    """
    c = cameras.select("camera_id", F.coalesce(F.col("fps"), F.lit(DEFAULT_FPS)).cast("long").alias("fps"))
    scaled = F.unix_micros(F.col("ts")) * F.col("fps")
    slot = ((scaled - F.pmod(scaled, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    times = frames.select("camera_id", "ts").join(c, "camera_id").withColumn("slot", slot)
    first = times.groupBy("camera_id", "slot").agg(F.min("ts").alias("ts"))
    return _with_image(first, frames).select("camera_id", "slot", "ts", "frame")


def latest_frame(frames: DataFrame) -> DataFrame:
    """The newest frame of every camera."""
    return _with_image(frames.groupBy("camera_id").agg(F.max("ts").alias("ts")), frames).select("camera_id", "ts", "frame")


def tracked_people(detections: DataFrame) -> DataFrame:
    """Person boxes with a track id, one per (camera, ts, track): the highest
    box_index wins; anchored at the box centre (cx, cy)."""
    people = detections.where((F.col("class_id") == PERSON_CLASS) & F.col("track_id").isNotNull())
    best = people.groupBy("camera_id", "ts", "track_id").agg(
        F.max(F.struct("box_index", "x1", "y1", "x2", "y2")).alias("b")
    )
    cx, cy = geometry.box_center(F.col("b.x1"), F.col("b.y1"), F.col("b.x2"), F.col("b.y2"))
    return best.select("camera_id", "ts", "track_id", F.col("b.box_index").alias("box_index"), cx.alias("cx"), cy.alias("cy"))


def zone_membership(people: DataFrame, zones: DataFrame) -> DataFrame:
    """(camera, ts, track, zone) for every person strictly inside a zone of its camera.

    People meet the zones of their own camera by an equi-join on camera_id;
    a bounding-box test runs before the exact polygon test.
    """
    z = zones.select("zone_id", "camera_id", "polygon").where(
        F.col("polygon").isNotNull() & (F.size("polygon") >= 3)
    ).withColumn("bb", geometry.bounding_box(F.col("polygon")))
    cand = people.join(z, "camera_id").where(
        (F.col("cx") > F.col("bb.min_x")) & (F.col("cx") < F.col("bb.max_x"))
        & (F.col("cy") > F.col("bb.min_y")) & (F.col("cy") < F.col("bb.max_y"))
    )
    inside = cand.where(geometry.point_in_polygon(F.col("cx"), F.col("cy"), F.col("polygon")))
    return inside.select("camera_id", "ts", "track_id", "zone_id")


def frame_index(frames: DataFrame) -> DataFrame:
    """Number the distinct frame times of each camera 1, 2, ... in time order.

    Frames are numbered per (camera, UTC day) and shifted by the frame count
    of the camera's earlier days, so no window holds more than one camera-day.
    """
    distinct = frames.select("camera_id", "ts").distinct().withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("camera_id", "day").orderBy("ts")
    numbered = distinct.withColumn("rn", F.row_number().over(w))
    per_day = numbered.groupBy("camera_id", "day").agg(F.count("*").alias("n"))
    wd = Window.partitionBy("camera_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("offset", F.coalesce(F.sum("n").over(wd), F.lit(0))).select("camera_id", "day", "offset")
    return numbered.join(offsets, ["camera_id", "day"]).select(
        "camera_id", "ts", (F.col("offset") + F.col("rn")).cast("long").alias("idx")
    )


def zone_overlay(zones: DataFrame) -> DataFrame:
    """Drawing geometry of each zone: closed ring, truncated area centroid,
    'Zone <id>: <name>' label and palette colour."""
    z = zones.where(F.col("polygon").isNotNull() & (F.size("polygon") >= 3))
    ring = geometry.closed_ring(F.col("polygon"))
    with_ring = z.select("zone_id", "name", ring.alias("ring"))
    c = geometry.ring_centroid(F.col("ring"))
    return with_ring.select(
        "zone_id", "ring",
        c["x"].cast("int").alias("centroid_x"),
        c["y"].cast("int").alias("centroid_y"),
        F.concat(F.lit("Zone "), F.col("zone_id").cast("string"), F.lit(": "), py_str(F.col("name"))).alias("label"),
        geometry.zone_color(F.col("zone_id")).alias("color"),
    )
