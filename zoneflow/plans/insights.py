"""Jobs for planning and upkeep: movement, visit lengths, levels held, store totals, camera health, log repair."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import DEFAULT_TZ, local_wall_clock
from zoneflow.operators import frames as frame_ops
from zoneflow.operators import levels, rollups, traffic, visitors
from zoneflow.operators.events import ENTER, EXIT
from zoneflow.plans.frames import TRACKED_PEOPLE_SQL, ZONE_MEMBERSHIP_SQL
from zoneflow.plans.hourly import HOURLY_METRICS_SQL, VISIT_DWELL_SQL
from zoneflow.session import run_folder
from zoneflow.sources.storage import hour_partition
from zoneflow.sources.tables import Tables

KEPT = "kept"


def zone_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, how many visits leave one zone and enter another within a minute."""
    return traffic.zone_flow(Tables(spark, tables_dir).zone_events)


def ghost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of visits whose exit was lost, per zone and local day, to tune ghost timeouts."""
    t = Tables(spark, tables_dir)
    return traffic.ghost_rate(t.zone_events, t.zones)


def dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of visit length per zone and local day."""
    t = Tables(spark, tables_dir)
    return traffic.dwell_quantiles(t.zone_events, t.zones)


def camera_capture_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and stalls per camera and hour, to tell empty zones from dead cameras."""
    t = Tables(spark, tables_dir)
    return traffic.camera_capture_health(t.frames, t.cameras)


def tenant_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy, peaks and entries per tenant and local hour, for store dashboards."""
    t = Tables(spark, tables_dir)
    return rollups.tenant_hourly_metrics(t.zone_events, t.zones)


def store_visitors(spark: SparkSession, tables_dir: str, folder: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct visitors and median visit length per store and local week, from summaries of hours.

    With a lasting `folder` the summaries stay, and a run replaces only those that new and late events touch.
    """
    t = Tables(spark, tables_dir)
    summaries = visitors.update_summaries(spark, t.zone_events, t.zones, folder or run_folder(spark, "visitors"), tz)
    return visitors.weekly_visitors(summaries, t.zones, tz)


def occupancy_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each zone held each number of people, to choose capacity limits."""
    t = Tables(spark, tables_dir)
    return levels.occupancy_levels(t.zone_events, t.zones)


def people_heatmap(spark: SparkSession, tables_dir: str, cell_pixels: int = 20, tz: str = DEFAULT_TZ) -> DataFrame:
    """Where people stand in each camera's picture, and how often outside all zones, by cells of `cell_pixels`.

    A person counts once per frame in sightings, and once per local day in people, as track ids restart every night.
    """
    t = Tables(spark, tables_dir)
    people = frame_ops.tracked_people(t.detections).where(F.abs("cx") < float("inf")).where(F.abs("cy") < float("inf"))
    covered = frame_ops.zone_membership(people, t.zones).select("camera_id", "ts", "track_id", F.lit(True).alias("covered")).distinct()
    cells = [F.floor(F.col(f"c{side}") / cell_pixels).alias(f"cell_{side}") for side in "xy"]
    seen = people.join(covered, ["camera_id", "ts", "track_id"], "left")
    return seen.groupBy("camera_id", *cells).agg(
        F.count("*").alias("sightings"),
        F.count_distinct("track_id", F.to_date(local_wall_clock(F.col("ts"), tz))).alias("people"),
        F.count_if(F.col("covered").isNull()).alias("uncovered"),
    )


def snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a zone's part of the live dashboard, at the steps in which snapshots are sent."""
    t = Tables(spark, tables_dir)
    return levels.snapshot_changes(t.zone_events, t.zones)


def mend_events(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Events with plain event words and the tenant and camera of their zone, and a status for each row.

    status is bad_event, unknown_zone, repeat (of a row with a lower id) or kept, whichever comes first.
    """
    owners = zones.select("zone_id", F.col("tenant_id").alias("owner"), F.col("camera_id").alias("watcher"), F.lit(True).alias("known"))
    word = F.translate(F.trim("event"), string.ascii_uppercase, string.ascii_lowercase)
    rows = events.withColumn("event", word).join(owners, "zone_id", "left")
    copies = Window.partitionBy("zone_id", "track_id", "event", "ts").orderBy("id")
    status = (
        F.when(F.col("event").isNull() | ~F.col("event").isin(ENTER, EXIT), "bad_event")
        .when(F.col("known").isNull(), "unknown_zone")
        .when(F.row_number().over(copies) > 1, "repeat")
        .otherwise(KEPT)
    )
    return rows.select(
        "id", F.col("owner").alias("tenant_id"), F.col("watcher").alias("camera_id"),
        "zone_id", "track_id", "event", "ts", "dwell_seconds", status.alias("status"),
    )


def event_log_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a repaired event log (by hour) and a quarantine with the other rows; returns all rows with their status.

    `out_dir` must not hold an earlier repair.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or run_folder(spark, "event_log_repair")
    rows = mend_events(t.zone_events, t.zones).checkpoint()
    kept = rows.where(F.col("status") == KEPT).drop("status")
    # few files per hour; an hour with very many rows is still split
    kept.withColumn("hour", hour_partition("ts")).hint("rebalance", "hour").write.partitionBy("hour").parquet(f"{out}/zone_events")
    rows.where(F.col("status") != KEPT).write.parquet(f"{out}/quarantine")
    return rows


# Reference SQL (DuckDB).
ZONE_FLOW_SQL = """
WITH r AS (
    SELECT camera_id, zone_id, track_id, event, ts, min(id) AS id FROM zone_events
    WHERE camera_id IS NOT NULL AND zone_id IS NOT NULL AND track_id IS NOT NULL AND event IN ('enter', 'exit') GROUP BY ALL
), nexts AS (
    SELECT x.camera_id, x.zone_id AS from_zone_id, e.zone_id AS to_zone_id FROM r x JOIN r e
      ON e.camera_id = x.camera_id AND e.track_id = x.track_id AND e.event = 'enter' AND e.ts >= x.ts
     AND e.ts <= x.ts + INTERVAL 60 SECOND AND NOT (e.ts = x.ts AND e.zone_id = x.zone_id)
    WHERE x.event = 'exit'
    QUALIFY row_number() OVER (PARTITION BY x.id ORDER BY e.ts, e.id) = 1
)
SELECT camera_id, from_zone_id, to_zone_id, count(*) AS moves FROM nexts WHERE from_zone_id <> to_zone_id GROUP BY ALL
"""

GHOST_RATE_SQL = """
WITH r AS (
    SELECT zone_id, track_id, event, ts, min(id) AS id FROM zone_events WHERE zone_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL
), n AS (
    SELECT *, lead(event) OVER w AS next_event, lead(ts) OVER w AS next_ts FROM r WINDOW w AS (PARTITION BY zone_id, track_id ORDER BY ts, id)
), v AS (
    SELECT n.*, n.ts + to_minutes(z.ghost_timeout_minutes) AS expires, (SELECT max(ts) FROM zone_events) AS latest
    FROM n JOIN zones z ON z.zone_id = n.zone_id WHERE n.event = 'enter' AND z.ghost_timeout_minutes IS NOT NULL
), e AS (
    SELECT zone_id, CAST(ts AT TIME ZONE 'UTC' - INTERVAL 5 HOUR AS DATE) AS day,
           expires <= latest AND (next_ts IS NULL OR next_ts > expires) AS expired, coalesce(next_event = 'exit', false) AS exited
    FROM v
)
SELECT zone_id, day, count(*) AS visits, count(*) FILTER (WHERE expired AND NOT exited) AS lost_exits,
       count(*) FILTER (WHERE expired AND exited) AS long_visits, count(*) FILTER (WHERE expired AND NOT exited) / count(*) AS ghost_rate
FROM e GROUP BY zone_id, day
"""

DWELL_QUANTILES_SQL = f"""
WITH v AS (
    SELECT zone_id, CAST(enter_ts - INTERVAL 5 HOUR AS DATE) AS day, dwell_seconds FROM ({VISIT_DWELL_SQL}) WHERE zone_id IN (SELECT zone_id FROM zones)
), r AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, day ORDER BY dwell_seconds) AS up_to, count(*) OVER (PARTITION BY zone_id, day) AS visits FROM v
)
SELECT zone_id, day, visits, min(dwell_seconds) FILTER (WHERE up_to * 2 >= visits) AS median_seconds,
       min(dwell_seconds) FILTER (WHERE up_to * 10 >= visits * 9) AS p90_seconds
FROM r GROUP BY ALL
"""

CAMERA_CAPTURE_HEALTH_SQL = """
WITH f AS (SELECT DISTINCT camera_id, ts AT TIME ZONE 'UTC' AS t FROM frames),
b AS (SELECT date_trunc('hour', min(t)) AS lo, date_trunc('hour', max(t)) + INTERVAL 1 HOUR AS hi FROM f),
h AS (SELECT c.camera_id, c.fps, g.h FROM cameras c, b, generate_series(b.lo, b.hi - INTERVAL 1 HOUR, INTERVAL 1 HOUR) g(h)),
m AS (SELECT camera_id, t FROM f UNION SELECT camera_id, lo FROM cameras, b UNION SELECT camera_id, hi FROM cameras, b),
s AS (SELECT * FROM (SELECT camera_id, t, lead(t) OVER (PARTITION BY camera_id ORDER BY t) AS n FROM m) WHERE n > t + INTERVAL 3 SECOND),
o AS (
    SELECT h.camera_id, h.h, count(s.t) AS stalls,
           coalesce(sum(epoch_us(least(s.n, h.h + INTERVAL 1 HOUR)) - epoch_us(greatest(s.t, h.h))), 0) / 1e6 AS stalled
    FROM h LEFT JOIN s ON s.camera_id = h.camera_id AND s.t < h.h + INTERVAL 1 HOUR AND s.n > h.h GROUP BY ALL
), k AS (SELECT camera_id, date_trunc('hour', t) AS h, count(*) AS frames FROM f GROUP BY ALL)
SELECT h.camera_id, h.h AS ts, coalesce(k.frames, 0) AS frames, CAST(3600 * coalesce(h.fps, 30) AS BIGINT) AS expected_frames, o.stalls,
       o.stalled AS stalled_seconds, CASE WHEN o.stalled < 3600 THEN coalesce(k.frames, 0) / (3600 - o.stalled) END AS running_fps
FROM h JOIN o ON o.camera_id = h.camera_id AND o.h = h.h LEFT JOIN k ON k.camera_id = h.camera_id AND k.h = h.h
"""

TENANT_HOURLY_ROLLUP_SQL = f"""
WITH m AS (
    SELECT z.tenant_id, h.ts, h.hour_local, sum(h.avg_occupancy) AS avg_occupancy, CAST(sum(h.max_occupancy) AS BIGINT) AS summed_peaks,
           CAST(sum(h.total_entries) AS BIGINT) AS total_entries
    FROM ({HOURLY_METRICS_SQL}) h JOIN zones z ON z.zone_id = h.zone_id GROUP BY ALL
), e AS (
    SELECT z.tenant_id, ts AT TIME ZONE 'UTC' AS t, CASE WHEN event = 'enter' THEN 1 ELSE -1 END AS d
    FROM zone_events JOIN zones z ON z.zone_id = zone_events.zone_id
), l AS (SELECT DISTINCT tenant_id, t, sum(d) OVER (PARTITION BY tenant_id ORDER BY t) AS level FROM e)
SELECT m.*, CAST(coalesce(
    (SELECT max(level) FROM l WHERE l.tenant_id = m.tenant_id AND date_trunc('hour', l.t) = m.ts),
    (SELECT sum(d) FROM e WHERE e.tenant_id = m.tenant_id AND e.t < m.ts), 0) AS BIGINT) AS store_peak
FROM m
"""

OCCUPANCY_LEVELS_SQL = """
WITH b AS (SELECT min(ts) AS lo, max(ts) AS hi FROM zone_events),
r AS (
    SELECT zone_id, event, ts, lead(ts) OVER (PARTITION BY zone_id, track_id ORDER BY ts, id) AS next_ts FROM zone_events WHERE zone_id IS NOT NULL
), s AS (
    SELECT r.zone_id, r.ts AS s, least(r.next_ts, r.ts + to_minutes(z.ghost_timeout_minutes), b.hi) AS e
    FROM r JOIN zones z ON z.zone_id = r.zone_id, b WHERE r.event = 'enter' AND z.ghost_timeout_minutes IS NOT NULL
), p AS (
    SELECT zone_id, s AS t FROM s UNION SELECT zone_id, e FROM s UNION SELECT zone_id, lo FROM zones, b UNION SELECT zone_id, hi FROM zones, b
), g AS (SELECT zone_id, t, lead(t) OVER (PARTITION BY zone_id ORDER BY t) AS n FROM p),
l AS (
    SELECT g.zone_id, g.t, g.n, count(s.s) AS level FROM g LEFT JOIN s ON s.zone_id = g.zone_id AND s.s <= g.t AND s.e > g.t
    WHERE g.n > g.t GROUP BY ALL
)
SELECT zone_id, level, sum(epoch_us(n) - epoch_us(t)) / 1e6 AS seconds,
       sum(epoch_us(n) - epoch_us(t)) / (SELECT epoch_us(hi) - epoch_us(lo) FROM b) AS share
FROM l GROUP BY ALL
"""

EVENT_LOG_REPAIR_SQL = """
WITH r AS (
    SELECT e.* EXCLUDE (event, tenant_id, camera_id), z.tenant_id, z.camera_id, z.zone_id IS NOT NULL AS known,
           translate(trim(e.event, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event
    FROM zone_events e LEFT JOIN zones z ON z.zone_id = e.zone_id
)
SELECT id, tenant_id, camera_id, zone_id, track_id, event, ts AT TIME ZONE 'UTC' AS ts, dwell_seconds,
       CASE WHEN event IS NULL OR event NOT IN ('enter', 'exit') THEN 'bad_event' WHEN NOT known THEN 'unknown_zone'
            WHEN id > min(id) OVER (PARTITION BY zone_id, track_id, event, ts) THEN 'repeat' ELSE 'kept' END AS status
FROM r
"""

PEOPLE_HEATMAP_SQL = f"""
WITH people AS (SELECT * FROM ({TRACKED_PEOPLE_SQL}) WHERE isfinite(cx) AND isfinite(cy)),
covered AS (SELECT DISTINCT camera_id, ts, track_id FROM ({ZONE_MEMBERSHIP_SQL}))
SELECT p.camera_id, CAST(floor(cx / 20) AS BIGINT) AS cell_x, CAST(floor(cy / 20) AS BIGINT) AS cell_y,
       count(*) AS sightings,
       count(DISTINCT (p.track_id, CAST(p.ts - INTERVAL 5 HOUR AS DATE))) AS people,
       count(*) FILTER (WHERE c.track_id IS NULL) AS uncovered
FROM people p LEFT JOIN covered c ON c.camera_id = p.camera_id AND c.ts = p.ts AND c.track_id = p.track_id
GROUP BY ALL
"""
