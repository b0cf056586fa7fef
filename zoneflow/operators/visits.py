"""From per-frame zone membership to enter and exit events.

A track enters a zone on the first frame it is inside and exits on the first
later frame of its camera where it is not inside, whether the box is outside
or missing.  Runs of consecutive frames are found by the gaps-and-islands
rule (frame index minus row number is constant within a run), and the exit
time is looked up as the frame right after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.frames import frame_index

ENTER = "enter"
EXIT = "exit"
DWELL_FLAG = "dwell"


def visit_runs(
    membership: DataFrame, frames: DataFrame, cameras: DataFrame, carried: DataFrame | None = None
) -> DataFrame:
    """Runs of consecutive frames in which a track is inside a zone.

    Columns: camera_id, tenant_id, zone_id, track_id, enter_ts, carried,
    exit_ts.  exit_ts is the frame right after the run, null while the visit
    is open at the camera's last frame.  `carried` (camera_id, ts, zone_id,
    track_id, enter_ts) holds visits already open at an earlier frame (whose
    ts must be among `frames`); a run starting there continues that visit.
    """
    cams = cameras.select("camera_id", "tenant_id")
    idx = frame_index(frames.join(cams.select("camera_id"), "camera_id"))
    m = membership.select("camera_id", "ts", "track_id", "zone_id", F.lit(None).cast("timestamp").alias("carried_enter"))
    if carried is not None:
        m = m.unionByName(
            carried.select("camera_id", "ts", "track_id", "zone_id", F.col("enter_ts").alias("carried_enter"))
        )
    m = m.join(idx, ["camera_id", "ts"]).withColumn("day", F.to_date("ts"))
    key = ["camera_id", "zone_id", "track_id"]
    # Runs within each (key, day): frame index minus row number is constant
    # along consecutive frames.  Windows hold one day of one key.
    w = Window.partitionBy(*key, "day").orderBy("idx")
    pieces = (
        m.withColumn("run", F.col("idx") - F.row_number().over(w))
        .groupBy(*key, "day", "run")
        .agg(
            F.min("idx").alias("first_idx"),
            F.max("idx").alias("last_idx"),
            F.min("ts").alias("first_ts"),
            F.min_by("carried_enter", "idx").alias("carried_enter"),
        )
    )
    # A piece that starts on the frame right after the previous piece ends
    # (a visit across midnight) continues that run; this window runs over
    # the pieces of a key, one or two per visit.
    wk = Window.partitionBy(*key).orderBy("first_idx")
    starts_run = F.coalesce(F.lag("last_idx").over(wk) + 1 != F.col("first_idx"), F.lit(True))
    pieces = pieces.withColumn("run_no", F.sum(starts_run.cast("int")).over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    runs = pieces.groupBy(*key, "run_no").agg(
        F.min_by("first_ts", "first_idx").alias("first_ts"),
        F.min_by("carried_enter", "first_idx").alias("carried_enter"),
        F.max("last_idx").alias("last_idx"),
    )
    nxt = idx.select("camera_id", (F.col("idx") - 1).alias("last_idx"), F.col("ts").alias("exit_ts"))
    return runs.join(nxt, ["camera_id", "last_idx"], "left").join(cams, "camera_id").select(
        "camera_id", "tenant_id", "zone_id", "track_id",
        F.coalesce("carried_enter", "first_ts").alias("enter_ts"),
        F.col("carried_enter").isNotNull().alias("carried"),
        "exit_ts",
    )


def events_from_runs(runs: DataFrame, zones: DataFrame) -> DataFrame:
    """Enter rows of runs that start here and exit rows of runs that end,
    with dwell on exits from zones flagged 'dwell'."""
    flags = zones.select(
        "zone_id", F.coalesce(F.array_contains("metrics", DWELL_FLAG), F.lit(False)).alias("dwell_flag")
    )
    runs = runs.join(flags, "zone_id", "left")
    dwell = F.when(
        F.coalesce(F.col("dwell_flag"), F.lit(False)),
        (F.unix_micros("exit_ts") - F.unix_micros("enter_ts")) / F.lit(1_000_000.0),
    )
    enters = runs.where(~F.col("carried")).select(
        "tenant_id", "camera_id", "zone_id", "track_id", F.lit(ENTER).alias("event"),
        F.col("enter_ts").alias("ts"), F.lit(None).cast("double").alias("dwell_seconds"),
    )
    exits = runs.where(F.col("exit_ts").isNotNull()).select(
        "tenant_id", "camera_id", "zone_id", "track_id", F.lit(EXIT).alias("event"),
        F.col("exit_ts").alias("ts"), dwell.alias("dwell_seconds"),
    )
    return enters.unionByName(exits)


def zone_transitions(membership: DataFrame, frames: DataFrame, cameras: DataFrame, zones: DataFrame) -> DataFrame:
    """Enter and exit events from membership rows and the frames of each camera.

    Frames are those of configured cameras.  A visit still open at the
    camera's last frame has no exit.  Exits from zones with the 'dwell' flag
    carry dwell_seconds = exit ts - enter ts.
    """
    return events_from_runs(visit_runs(membership, frames, cameras), zones)


def gate_dwell(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep dwell only on exits from zones whose metrics contain 'dwell'."""
    flags = zones.select("zone_id", F.coalesce(F.array_contains("metrics", DWELL_FLAG), F.lit(False)).alias("dwell_flag"))
    out = events.join(flags, "zone_id", "left")
    keep = F.coalesce(F.col("dwell_flag"), F.lit(False)) & (F.col("event") == F.lit(EXIT))
    return out.withColumn("dwell_seconds", F.when(keep, F.col("dwell_seconds"))).drop("dwell_flag")
