"""Frame and detection jobs: from stored frames and tracked boxes to zone
membership and enter/exit events appended to the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import frames as fr
from zoneflow.operators import visits
from zoneflow.session import run_folder
from zoneflow.sources.storage import append_partitioned, hour_partition, read_if_exists, stored_table
from zoneflow.sources.tables import Tables


def select_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of configured cameras with their tenant."""
    t = Tables(spark, tables_dir)
    return fr.select_cameras(t.frames, t.cameras)


def sample_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First frame of each 1/fps slot per configured camera."""
    t = Tables(spark, tables_dir)
    return fr.sample_frames(t.frames, t.cameras)


def latest_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest frame of every camera."""
    return fr.latest_frame(Tables(spark, tables_dir).frames)


def tracked_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person boxes with a track id, one per track and frame, at the box centre."""
    return fr.tracked_people(Tables(spark, tables_dir).detections)


def zone_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tracks are strictly inside which zones of their camera, per frame."""
    t = Tables(spark, tables_dir)
    return fr.zone_membership(fr.tracked_people(t.detections), t.zones)


def zone_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawing geometry of every zone."""
    return fr.zone_overlay(Tables(spark, tables_dir).zones)


def zone_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enter and exit events from per-frame membership."""
    t = Tables(spark, tables_dir)
    membership = fr.zone_membership(fr.tracked_people(t.detections), t.zones)
    return visits.zone_transitions(membership, t.frames, t.cameras, t.zones)


def append_events(spark: SparkSession, log_path: str, events: DataFrame) -> DataFrame:
    """Append events to the hour-partitioned log with fresh unique ids.

    Ids continue after the largest id already in the log.  Returns the rows
    as appended (read back from the log).
    """
    existing = read_if_exists(spark, log_path)
    base = 0
    if existing is not None:
        base = existing.select(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    batch = f"{base}"
    rows = events.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("id"),
        "tenant_id", "camera_id", "zone_id", "track_id", "event", "ts", "dwell_seconds",
    ).withColumn("batch", F.lit(batch)).withColumn("hour", hour_partition("ts"))
    append_partitioned(rows, log_path, "hour")
    return stored_table(spark, log_path, rows).where(F.col("batch") == batch).drop("batch", "hour")


def detections_to_zone_events(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """The whole detection-to-event job, appending to the event log."""
    path = log_path or f"{run_folder(spark, 'zone_events')}/log"
    return append_events(spark, path, zone_transitions(spark, tables_dir))


# Reference SQL (DuckDB).
SELECT_CAMERAS_SQL = """
SELECT f.camera_id, c.tenant_id, f.ts AT TIME ZONE 'UTC' AS ts, f.frame FROM frames f JOIN cameras c ON c.camera_id = f.camera_id
"""

SAMPLE_FRAMES_SQL = """
SELECT camera_id, slot, arg_min(ts, ts) AT TIME ZONE 'UTC' AS ts, arg_min(frame, ts) AS frame FROM (
    SELECT f.camera_id, f.ts, f.frame,
           CAST(floor(epoch_us(f.ts) * CAST(coalesce(c.fps, 30) AS HUGEINT) / 1000000) AS BIGINT) AS slot
    FROM frames f JOIN cameras c ON c.camera_id = f.camera_id
) GROUP BY camera_id, slot
"""

LATEST_FRAME_SQL = """
SELECT camera_id, max(ts) AT TIME ZONE 'UTC' AS ts, arg_max(frame, ts) AS frame FROM frames GROUP BY camera_id
"""

TRACKED_PEOPLE_SQL = """
SELECT camera_id, ts AT TIME ZONE 'UTC' AS ts, track_id, box_index, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id, ts, track_id ORDER BY box_index DESC) AS rn
    FROM detections WHERE class_id = 0 AND track_id IS NOT NULL
) WHERE rn = 1
"""

_MEMBERSHIP_SQL = f"""
    SELECT p.camera_id, p.ts, p.track_id, z.zone_id FROM ({TRACKED_PEOPLE_SQL}) p
    JOIN (SELECT zone_id, camera_id, polygon AS pg, len(polygon) AS n FROM zones WHERE polygon IS NOT NULL AND len(polygon) >= 3) z
      ON z.camera_id = p.camera_id
    WHERE NOT list_bool_or(list_transform(range(z.n), lambda i:
              (z.pg[(i + 1) % z.n + 1].x - z.pg[i + 1].x) * (p.cy - z.pg[i + 1].y) = (z.pg[(i + 1) % z.n + 1].y - z.pg[i + 1].y) * (p.cx - z.pg[i + 1].x)
              AND p.cx BETWEEN least(z.pg[i + 1].x, z.pg[(i + 1) % z.n + 1].x) AND greatest(z.pg[i + 1].x, z.pg[(i + 1) % z.n + 1].x)
              AND p.cy BETWEEN least(z.pg[i + 1].y, z.pg[(i + 1) % z.n + 1].y) AND greatest(z.pg[i + 1].y, z.pg[(i + 1) % z.n + 1].y)))
      AND list_sum(list_transform(range(z.n), lambda i: CASE WHEN (z.pg[i + 1].y > p.cy) <> (z.pg[(i + 1) % z.n + 1].y > p.cy)
              AND p.cx < z.pg[i + 1].x + (p.cy - z.pg[i + 1].y) * (z.pg[(i + 1) % z.n + 1].x - z.pg[i + 1].x) / (z.pg[(i + 1) % z.n + 1].y - z.pg[i + 1].y)
              THEN 1 ELSE 0 END)) % 2 = 1
"""

ZONE_MEMBERSHIP_SQL = _MEMBERSHIP_SQL

ZONE_TRANSITIONS_SQL = f"""
WITH idx AS (
    SELECT f.camera_id, f.ts, row_number() OVER (PARTITION BY f.camera_id ORDER BY f.ts) AS i
    FROM (SELECT DISTINCT camera_id, ts AT TIME ZONE 'UTC' AS ts FROM frames) f JOIN cameras c ON c.camera_id = f.camera_id
),
m AS (
    SELECT mm.camera_id, mm.zone_id, mm.track_id, mm.ts, idx.i,
           lag(idx.i) OVER (PARTITION BY mm.camera_id, mm.zone_id, mm.track_id ORDER BY idx.i) AS pi,
           lead(idx.i) OVER (PARTITION BY mm.camera_id, mm.zone_id, mm.track_id ORDER BY idx.i) AS ni
    FROM ({_MEMBERSHIP_SQL}) mm JOIN idx ON idx.camera_id = mm.camera_id AND idx.ts = mm.ts
),
starts AS (SELECT camera_id, zone_id, track_id, ts, i FROM m WHERE pi IS NULL OR pi <> i - 1),
ends AS (SELECT camera_id, zone_id, track_id, i FROM m WHERE ni IS NULL OR ni <> i + 1),
runs AS (
    SELECT s.camera_id, s.zone_id, s.track_id, s.ts AS enter_ts,
           (SELECT min(e.i) FROM ends e WHERE e.camera_id = s.camera_id AND e.zone_id = s.zone_id AND e.track_id = s.track_id AND e.i >= s.i) AS last_i
    FROM starts s
)
SELECT c.tenant_id, r.camera_id, r.zone_id, r.track_id, 'enter' AS event, r.enter_ts AS ts, CAST(NULL AS DOUBLE) AS dwell_seconds
FROM runs r JOIN cameras c ON c.camera_id = r.camera_id
UNION ALL
SELECT c.tenant_id, r.camera_id, r.zone_id, r.track_id, 'exit', x.ts,
       CASE WHEN coalesce(list_contains(z.metrics, 'dwell'), false) THEN (epoch_us(x.ts) - epoch_us(r.enter_ts)) / 1e6 END
FROM runs r JOIN cameras c ON c.camera_id = r.camera_id
JOIN idx x ON x.camera_id = r.camera_id AND x.i = r.last_i + 1
LEFT JOIN zones z ON z.zone_id = r.zone_id
"""

ZONE_OVERLAY_SQL = """
WITH r AS (
    SELECT zone_id, name, CASE WHEN polygon[1] = polygon[len(polygon)] THEN polygon ELSE list_append(polygon, polygon[1]) END AS ring
    FROM zones WHERE polygon IS NOT NULL AND len(polygon) >= 3
), s AS (
    SELECT zone_id, name, ring,
           list_sum(list_transform(range(1, len(ring)), lambda i: ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y)) AS a2,
           list_sum(list_transform(range(1, len(ring)), lambda i: (ring[i].x + ring[i + 1].x) * (ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y))) AS sx,
           list_sum(list_transform(range(1, len(ring)), lambda i: (ring[i].y + ring[i + 1].y) * (ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y))) AS sy
    FROM r
)
SELECT zone_id, ring,
       CASE WHEN a2 <> 0 THEN CAST(trunc(sx / (3 * a2)) AS INTEGER) END AS centroid_x,
       CASE WHEN a2 <> 0 THEN CAST(trunc(sy / (3 * a2)) AS INTEGER) END AS centroid_y,
       'Zone ' || zone_id || ': ' || coalesce(name, 'None') AS label,
       CASE zone_id WHEN 1 THEN [0, 255, 0] WHEN 2 THEN [255, 0, 0] WHEN 3 THEN [0, 165, 255]
                    WHEN 4 THEN [255, 255, 0] WHEN 5 THEN [255, 0, 255] WHEN 6 THEN [0, 255, 255]
                    ELSE [255, 255, 255] END AS color
FROM s
"""
