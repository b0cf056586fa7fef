"""The live snapshot kept current from the event log read as a stream.

State lives in tables below the state folder:

* ``last_rows``: the newest row (ts, id, event) of every (zone, track),
  merged by maximum and bucketed by a hash of the key, so each micro-batch
  rewrites only the buckets it touches;
* ``exits``: exits with a reported dwell, one folder per batch.

After each micro-batch the snapshot is computed at the newest event time
seen: occupancy counts last rows that are enters younger than their zone's
ghost timeout (ghosts expire by event time, not by arrival), and dwell
averages the exits of the trailing five minutes.  Late rows update the
state like any other; a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zoneflow.operators.events import is_enter, zoned
from zoneflow.operators.live import DWELL_WINDOW_MINUTES, dwell_exits
from zoneflow.sources.storage import read_if_exists, upsert_latest

STATE_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("zone_id", "track_id"), F.lit(STATE_BUCKETS)).cast("int")


def snapshot_from_state(last_rows: DataFrame, exits: DataFrame, zones: DataFrame, as_of: Column) -> DataFrame:
    """Snapshot of the state at a moment no earlier than its newest row."""
    timeouts = zones.select("zone_id", "ghost_timeout_minutes").where(F.col("ghost_timeout_minutes").isNotNull())
    occ = (
        last_rows.where(is_enter(F.col("last.event")))
        .join(timeouts, "zone_id")
        .where(F.col("last.ts") > as_of - F.make_dt_interval(mins=F.col("ghost_timeout_minutes")))
        .groupBy("zone_id")
        .agg(F.count("*").alias("occupancy"))
    )
    dwell = (
        exits.where((F.col("ts") <= as_of) & (F.col("ts") > as_of - F.make_dt_interval(mins=F.lit(DWELL_WINDOW_MINUTES))))
        .groupBy("zone_id")
        .agg(F.avg("dwell_seconds").alias("avg_dwell_seconds_5m"))
    )
    return occ.join(dwell, "zone_id", "full").select(
        as_of.alias("as_of"), "zone_id", "occupancy", "avg_dwell_seconds_5m"
    )


def start_snapshot(
    events: DataFrame, zones: DataFrame, state_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start maintaining snapshots from a stream of event rows."""
    trigger = trigger or {"availableNow": True}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = zoned(batch)
        newest = rows.groupBy("zone_id", "track_id").agg(F.max(F.struct("ts", "id", "event")).alias("last"))
        last_rows = upsert_latest(
            spark, f"{state_dir}/last_rows", newest.withColumn("bucket", _bucket()),
            ["zone_id", "track_id"], "last", "bucket",
        )
        dwell_exits(batch).select("zone_id", "id", "ts", "dwell_seconds").withColumn("day", F.to_date("ts")).write.mode(
            "overwrite"
        ).partitionBy("day").parquet(f"{state_dir}/exits/batch_id={batch_id}")
        # Every event moves the clock, also one without a zone.
        newest_us = batch.agg(F.unix_micros(F.max("ts"))).first()[0]
        before = read_if_exists(spark, f"{state_dir}/progress")
        if before is not None:
            earlier = before.where(F.col("batch_id") < batch_id).agg(F.max("as_of_us")).first()[0]
            newest_us = max((x for x in (newest_us, earlier) if x is not None), default=None)
        as_of = F.timestamp_micros(F.lit(newest_us).cast("long"))
        # Only the day(s) of the trailing window are read; there may be no exit yet.
        exits = spark.read.schema("zone_id long, id long, ts timestamp, dwell_seconds double, day date").parquet(f"{state_dir}/exits")
        exits = exits.where(F.col("day") >= F.to_date(as_of - F.make_dt_interval(mins=F.lit(DWELL_WINDOW_MINUTES))))
        snap = snapshot_from_state(last_rows, exits, zones, as_of)
        snap.write.mode("overwrite").parquet(f"{state_dir}/snapshots/batch_id={batch_id}")
        # A snapshot may be empty; the progress row records that it was written.
        spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(newest_us).cast("long").alias("as_of_us")).write.mode("overwrite").parquet(
            f"{state_dir}/progress/batch_id={batch_id}"
        )

    return (
        events.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest snapshot written by the stream."""
    last = spark.read.parquet(f"{state_dir}/progress").select(F.max("batch_id")).first()[0]
    snap = spark.read.parquet(f"{state_dir}/snapshots/batch_id={last}")
    return snap.select("zone_id", "occupancy", "avg_dwell_seconds_5m")
