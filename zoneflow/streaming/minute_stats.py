"""The minute rollup maintained from the event log read as a stream.

Rows arrive in ingest order, so some are hours late.  Rather than holding
open windows in state until a watermark (which would drop rows later than
it), each micro-batch is reduced to partial sums per (tenant, camera, zone,
minute) and written under its batch id; a replayed batch overwrites its own
partials, so restarts neither lose nor double count.  The minute table is
the sum of the partials, so a late row simply updates its minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zoneflow.functions.timeutil import MICROS_PER_SECOND

KEYS = ["tenant_id", "camera_id", "zone_id", "bucket"]


def minute_partials(events: DataFrame) -> DataFrame:
    """Sum of offsets from the minute start and row count per minute key."""
    bucket = F.date_trunc("minute", F.col("ts"))
    return (
        events.withColumn("bucket", bucket)
        .groupBy(*KEYS)
        .agg(
            F.sum(F.unix_micros("ts") - F.unix_micros("bucket")).alias("offset_sum"),
            F.count("*").alias("n"),
        )
    )


def start_minute_stats(events: DataFrame, partials_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start writing per-batch minute partials for a stream of event rows."""
    trigger = trigger or {"availableNow": True}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        minute_partials(batch).write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    return (
        events.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_minute_stats(spark: SparkSession, partials_path: str) -> DataFrame:
    """The minute table: partials combined per key."""
    parts = spark.read.parquet(partials_path)
    total = parts.groupBy(*KEYS).agg(F.sum("offset_sum").alias("offset_sum"), F.sum("n").alias("n"))
    return total.select(
        *KEYS,
        (F.unix_seconds("bucket").cast("double") + F.col("offset_sum") / F.col("n") / F.lit(float(MICROS_PER_SECOND))).alias("avg_ts"),
    )
