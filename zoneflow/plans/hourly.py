"""Hourly rollup jobs: levels, time-weighted means, peaks, entries and dwell
for every zone and local hour, and the idempotent upsert of the hourly table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import DEFAULT_TZ, MICROS_PER_SECOND, hour_start_utc, previous_hour, ts_lit
from zoneflow.operators import rollups
from zoneflow.operators.carried import EPOCH, HOUR, as_hours, sums_of_hour
from zoneflow.session import run_folder
from zoneflow.sources.storage import events_between, upsert_partitions
from zoneflow.sources.tables import Tables

DEFAULT_NOW = "2026-04-18T19:00:00Z"


def _events(spark, tables_dir):
    return Tables(spark, tables_dir).zone_events


def hourly_metrics(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per configured zone and local hour, the classic metrics."""
    t = Tables(spark, tables_dir)
    return rollups.hourly_metrics(t.zone_events, t.zones, tz, rollups.CLASSIC)


def hourly_metrics_corrected(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per configured zone and local hour, the corrected metrics."""
    t = Tables(spark, tables_dir)
    return rollups.hourly_metrics(t.zone_events, t.zones, tz, rollups.CORRECTED)


def opening_occupancy(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Level carried into each hour of each configured zone."""
    t = Tables(spark, tables_dir)
    return rollups.opening_occupancy(t.zone_events, t.zones, tz)


def running_net_change(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Running net change within each zone-hour, per event row."""
    return rollups.running_net_change(_events(spark, tables_dir), tz)


def occupancy_timeline(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Level after every event row."""
    return rollups.occupancy_timeline(_events(spark, tables_dir), tz)


def segment_durations(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Level and duration of each distinct instant of a zone-hour."""
    return rollups.segment_durations(_events(spark, tables_dir), tz)


def time_weighted_occupancy(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Classic time-weighted mean of zone-hours with events."""
    return rollups.time_weighted_occupancy(_events(spark, tables_dir), tz)


def peak_occupancy(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Peak level of zone-hours with events."""
    return rollups.peak_occupancy(_events(spark, tables_dir), tz)


def hourly_entries(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Enter rows per zone and hour."""
    return rollups.hourly_entries(_events(spark, tables_dir), tz)


def hourly_dwell(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Classic mean dwell of all enter/exit pairs per zone and hour."""
    return rollups.hourly_dwell(_events(spark, tables_dir), tz, rollups.CLASSIC)


def hourly_dwell_corrected(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Corrected mean dwell of consecutive enter/exit visits per zone and hour."""
    return rollups.hourly_dwell(_events(spark, tables_dir), tz, rollups.CORRECTED)


def visit_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits: each exit paired with the enter right before it."""
    v = rollups.visits(_events(spark, tables_dir))
    length = (F.unix_micros("exit_ts") - F.unix_micros("enter_ts")) / F.lit(float(MICROS_PER_SECOND))
    return v.select(
        "zone_id", "track_id", "enter_id", "exit_id", "enter_ts", "exit_ts",
        length.alias("dwell_seconds"), "reported_dwell_seconds",
    )


# Reference SQL (DuckDB).  Hours are local UTC-5 hours keyed by their UTC
# start; with a whole-hour offset they start on UTC hour boundaries.
_HOURS_SQL = """
    SELECT h AS hs, h + INTERVAL 1 HOUR AS he
    FROM (SELECT date_trunc('hour', min(ts) AT TIME ZONE 'UTC') AS lo,
                 date_trunc('hour', max(ts) AT TIME ZONE 'UTC') AS hi FROM zone_events) b,
         generate_series(b.lo, b.hi, INTERVAL 1 HOUR) g(h)
"""

_ROWS_SQL = """
    SELECT id, zone_id, track_id, event, ts AT TIME ZONE 'UTC' AS t,
           date_trunc('hour', ts AT TIME ZONE 'UTC') AS hs,
           CASE WHEN event = 'enter' THEN 1 ELSE -1 END AS delta
    FROM zone_events WHERE zone_id IS NOT NULL
"""

RUNNING_NET_CHANGE_SQL = f"""
SELECT id, zone_id, t AS ts, hs AS hour_ts,
       CAST(sum(delta) OVER (PARTITION BY zone_id, hs ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS net_change
FROM ({_ROWS_SQL})
"""

_OPENING_BY_ROW_SQL = f"""
    SELECT r.*, (SELECT coalesce(sum(p.delta), 0) FROM ({_ROWS_SQL}) p WHERE p.zone_id = r.zone_id AND p.t < r.hs) AS opening
    FROM ({_ROWS_SQL}) r
"""

OCCUPANCY_TIMELINE_SQL = f"""
SELECT id, zone_id, t AS ts, hs AS hour_ts,
       CAST(opening + sum(delta) OVER (PARTITION BY zone_id, hs ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS occupancy
FROM (
    SELECT r.*, coalesce(o.opening, 0) AS opening FROM ({_ROWS_SQL}) r
    LEFT JOIN (
        SELECT a.zone_id, a.hs, sum(b.delta) AS opening
        FROM (SELECT DISTINCT zone_id, hs FROM ({_ROWS_SQL})) a JOIN ({_ROWS_SQL}) b
          ON a.zone_id = b.zone_id AND b.t < a.hs
        GROUP BY a.zone_id, a.hs
    ) o ON o.zone_id = r.zone_id AND o.hs = r.hs
)
"""

SEGMENT_DURATIONS_SQL = f"""
SELECT zone_id, ts, hour_ts, max(occupancy) AS occupancy,
       (epoch_us(coalesce(lead(ts) OVER (PARTITION BY zone_id, hour_ts ORDER BY ts), hour_ts + INTERVAL 1 HOUR)) - epoch_us(ts)) / 1e6 AS duration_seconds
FROM ({OCCUPANCY_TIMELINE_SQL})
GROUP BY zone_id, ts, hour_ts
"""

TIME_WEIGHTED_OCCUPANCY_SQL = f"""
SELECT zone_id, hour_ts AS ts, sum(occupancy * duration_seconds) / 3600.0 AS avg_occupancy
FROM ({SEGMENT_DURATIONS_SQL}) GROUP BY zone_id, hour_ts
"""

PEAK_OCCUPANCY_SQL = f"""
SELECT zone_id, hour_ts AS ts, max(occupancy) AS max_occupancy FROM ({OCCUPANCY_TIMELINE_SQL}) GROUP BY zone_id, hour_ts
"""

HOURLY_ENTRIES_SQL = f"""
SELECT zone_id, hs AS ts, count(*) AS total_entries FROM ({_ROWS_SQL}) WHERE event = 'enter' GROUP BY zone_id, hs
"""

OPENING_OCCUPANCY_SQL = f"""
WITH net AS (SELECT zone_id, hs, sum(delta) AS n FROM ({_ROWS_SQL}) GROUP BY zone_id, hs)
SELECT z.zone_id, h.hs AS ts,
       CAST(coalesce((SELECT sum(n) FROM net WHERE net.zone_id = z.zone_id AND net.hs < h.hs), 0) AS BIGINT) AS opening_occupancy
FROM zones z, ({_HOURS_SQL}) h
"""

_PAIRS_SQL = f"""
    SELECT h.hs, a.zone_id,
           (epoch_us(least(b.t, h.he)) - epoch_us(greatest(a.t, h.hs))) / 1e6 AS len
    FROM ({_ROWS_SQL}) a
    JOIN ({_ROWS_SQL}) b ON a.zone_id = b.zone_id AND a.track_id = b.track_id
    JOIN ({_HOURS_SQL}) h ON a.t < h.he AND b.t >= h.hs
    WHERE a.event = 'enter' AND b.event = 'exit'
"""

HOURLY_DWELL_SQL = f"""
SELECT zone_id, hs AS ts, count(*) AS pairs, avg(len) AS avg_dwell_seconds FROM ({_PAIRS_SQL}) GROUP BY zone_id, hs
"""

_VISITS_SQL = f"""
    SELECT zone_id, track_id, id AS enter_id, nid AS exit_id, t AS enter_ts, nt AS exit_ts, ndwell AS reported_dwell_seconds
    FROM (
        SELECT e.zone_id, e.track_id, e.id, e.event, e.ts AS t,
               lead(e.id) OVER w AS nid, lead(e.event) OVER w AS nev, lead(e.ts) OVER w AS nt,
               lead(e.dwell_seconds) OVER w AS ndwell
        FROM zone_events e WHERE e.zone_id IS NOT NULL AND e.track_id IS NOT NULL
        WINDOW w AS (PARTITION BY e.zone_id, e.track_id ORDER BY e.ts, e.id)
    ) WHERE event = 'enter' AND nev = 'exit'
"""

VISIT_DWELL_SQL = f"""
SELECT zone_id, track_id, enter_id, exit_id, enter_ts AT TIME ZONE 'UTC' AS enter_ts, exit_ts AT TIME ZONE 'UTC' AS exit_ts,
       (epoch_us(exit_ts) - epoch_us(enter_ts)) / 1e6 AS dwell_seconds, reported_dwell_seconds
FROM ({_VISITS_SQL})
"""

_CORRECTED_PAIRS_SQL = f"""
    SELECT h.hs, v.zone_id,
           (epoch_us(least(v.exit_ts AT TIME ZONE 'UTC', h.he)) - epoch_us(greatest(v.enter_ts AT TIME ZONE 'UTC', h.hs))) / 1e6 AS len
    FROM ({_VISITS_SQL}) v JOIN ({_HOURS_SQL}) h
      ON v.enter_ts AT TIME ZONE 'UTC' < h.he AND v.exit_ts AT TIME ZONE 'UTC' >= h.hs
"""

HOURLY_DWELL_CORRECTED_SQL = f"""
SELECT zone_id, hs AS ts, count(*) AS pairs, avg(len) AS avg_dwell_seconds FROM ({_CORRECTED_PAIRS_SQL}) GROUP BY zone_id, hs
"""


def _hourly_metrics_sql(corrected: bool) -> str:
    pairs = _CORRECTED_PAIRS_SQL if corrected else _PAIRS_SQL
    if corrected:
        avg = "CASE WHEN s.area IS NULL THEN o.opening ELSE (s.area + o.opening * s.first_off) / 3600.0 END"
        peak = "CASE WHEN s.peak IS NULL THEN o.opening ELSE greatest(o.opening, s.peak) END"
    else:
        avg = "coalesce(s.area / 3600.0, o.opening)"
        peak = "coalesce(s.peak, o.opening)"
    return f"""
WITH net AS (SELECT zone_id, hs, sum(delta) AS n, count(*) FILTER (WHERE event = 'enter') AS ent FROM ({_ROWS_SQL}) GROUP BY zone_id, hs),
spine AS (
    SELECT z.zone_id, h.hs,
           coalesce((SELECT sum(n) FROM net WHERE net.zone_id = z.zone_id AND net.hs < h.hs), 0) AS opening
    FROM zones z, ({_HOURS_SQL}) h
),
seg AS (
    SELECT sd.zone_id, sd.hour_ts AS hs, sum(sd.occupancy * sd.duration_seconds) AS area, max(sd.occupancy) AS peak,
           min(epoch_us(sd.ts) - epoch_us(sd.hour_ts)) / 1e6 AS first_off
    FROM ({SEGMENT_DURATIONS_SQL}) sd GROUP BY sd.zone_id, sd.hour_ts
),
dw AS (SELECT zone_id, hs, avg(len) AS d FROM ({pairs}) GROUP BY zone_id, hs)
SELECT o.hs AS ts, o.hs - INTERVAL 5 HOUR AS hour_local, o.zone_id,
       CAST({avg} AS DOUBLE) AS avg_occupancy,
       CAST({peak} AS BIGINT) AS max_occupancy,
       coalesce(dw.d, 0.0) AS avg_dwell_seconds,
       CAST(coalesce(net.ent, 0) AS BIGINT) AS total_entries
FROM spine o
LEFT JOIN seg s ON s.zone_id = o.zone_id AND s.hs = o.hs
LEFT JOIN dw ON dw.zone_id = o.zone_id AND dw.hs = o.hs
LEFT JOIN net ON net.zone_id = o.zone_id AND net.hs = o.hs
"""


HOURLY_METRICS_SQL = _hourly_metrics_sql(corrected=False)
HOURLY_METRICS_CORRECTED_SQL = _hourly_metrics_sql(corrected=True)


# ---------------------------------------------------------------------------
# Persisted hourly table


def write_hourly(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Upsert hourly rows on (ts, zone_id); only the days they touch are rewritten."""
    with_day = rows.withColumn("day", F.to_date("ts"))
    return upsert_partitions(spark, path, with_day, ["ts", "zone_id"], "day").drop("day")


def hourly_rollup(
    spark: SparkSession, tables_dir: str, hourly_path: str | None = None, start=None, end=None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """The hourly job: compute every zone and hour of [start, end) (default:
    the log's whole range) in one run and upsert them; returns the table."""
    t = Tables(spark, tables_dir)
    path = hourly_path or f"{run_folder(spark, 'hourly_metrics')}/hourly_metrics"
    rows = rollups.hourly_metrics(t.zone_events, t.zones, tz, rollups.CLASSIC, start, end)
    return write_hourly(spark, path, rows).select(*rollups.HOURLY_COLUMNS)


def scheduled_hourly_run(
    spark: SparkSession,
    tables_dir: str,
    now=DEFAULT_NOW,
    hourly_path: str | None = None,
    tz: str = DEFAULT_TZ,
    sums_path: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """The job to run every hour: the last complete local hour before `now`, upserted into the hourly table.

    Other hours of the table stay as they are.  Returns the rows of the hour.

    With a lasting `sums_path`, a run reads only the events of its hour and those that arrived since the last run,
    however long the log is.  `log_path` names a log stored by hour, as the ingest stream writes it, to read instead
    of the zone_events table, so that files of other hours aren't even opened.
    """
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "hourly_metrics")
    events = spark.read.parquet(log_path) if log_path else t.zone_events
    hour = EPOCH + timedelta(microseconds=spark.range(1).select(F.unix_micros(previous_hour(now, tz))).first()[0])
    others = as_hours(sums_of_hour(spark, events, hour, sums_path or f"{folder}/sums"), hour - HOUR, hour + HOUR)
    rows = rollups.hourly_metrics(events_between(events, hour, hour + HOUR), t.zones, tz, rollups.CLASSIC, hour, hour + HOUR, others)
    stored = write_hourly(spark, hourly_path or f"{folder}/hourly_metrics", rows)
    return stored.where(F.col("ts") == ts_lit(hour)).select(*rollups.HOURLY_COLUMNS)


def middle_id(events: DataFrame, parts: int = 4096) -> float:
    """Median id, found by counting ids in ever narrower ranges, so no task holds all of them."""
    total, low, high = events.agg(F.count("id"), F.min("id"), F.max("id")).first()
    if not total:
        return 0.0

    def at(rank: int) -> int:
        first, last = low, high
        while first < last:
            width = -(-(last - first + 1) // parts)
            part = F.floor((F.col("id") - F.lit(first)) / F.lit(width)).cast("long")
            counts = events.where(F.col("id").between(first, last)).groupBy(part.alias("part")).count().orderBy("part").collect()
            for row in counts:
                if rank < row["count"]:
                    first, last = first + row["part"] * width, min(last, first + (row["part"] + 1) * width - 1)
                    break
                rank -= row["count"]
        return first

    return (at((total - 1) // 2) + at(total // 2)) / 2


def late_hour_repair(
    spark: SparkSession, tables_dir: str, last_id=None, hourly_path: str | None = None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Pick up rows ingested after `last_id`: recompute every hour from the
    earliest hour they touch to the end of the log and upsert them.

    Opening levels carry forward, so every later hour is recomputed even if
    no new row falls in it.  `last_id` defaults to the median id.  Returns
    the recomputed rows.
    """
    t = Tables(spark, tables_dir)
    events = t.zone_events
    cutoff = last_id if last_id is not None else middle_id(events)
    first_new = events.where(F.col("id") > F.lit(cutoff)).select(F.min("ts")).first()[0]
    if first_new is None:
        return spark.createDataFrame([], rollups.hourly_metrics(events, t.zones, tz).schema)
    rows = rollups.hourly_metrics(events, t.zones, tz, rollups.CLASSIC, start=first_new)
    path = hourly_path or f"{run_folder(spark, 'hourly_metrics')}/hourly_metrics"
    stored = write_hourly(spark, path, rows)
    return stored.where(F.col("ts") >= hour_start_utc(ts_lit(first_new), tz)).select(*rollups.HOURLY_COLUMNS)


def minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-minute rollup: mean epoch time of events per tenant, camera, zone and minute."""
    return rollups.minute_stats(_events(spark, tables_dir))


LATE_HOUR_REPAIR_SQL = HOURLY_METRICS_SQL.rstrip() + """
WHERE o.hs >= date_trunc('hour', (SELECT min(ts) FROM zone_events WHERE id > (SELECT median(id) FROM zone_events)) AT TIME ZONE 'UTC')
"""

MINUTE_STATS_SQL = """
SELECT tenant_id, camera_id, zone_id, date_trunc('minute', ts AT TIME ZONE 'UTC') AS bucket, avg(epoch_us(ts)) / 1e6 AS avg_ts
FROM zone_events GROUP BY ALL
"""
