"""Continuous ingest: validate queue messages, quarantine rejects, and append
accepted rows to the hour-partitioned event log.

Both outputs are file sinks with their own checkpoints, which Spark commits
exactly once per micro-batch.  There is no watermark: a late event is kept.
The queue sequence number is the ingest order, so it is also the row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zoneflow.sources.messages import EVENT_COLUMNS, split_messages
from zoneflow.sources.storage import hour_partition

LOG_COLUMNS = ["id", "seq"] + EVENT_COLUMNS


def start_ingest(
    messages: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the log and quarantine writers over a stream of (seq, value)."""
    trigger = trigger or {"availableNow": True}
    checked = split_messages(messages.select("seq", "value"))
    accepted = checked.where(F.col("reason").isNull()).select(
        F.col("seq").alias("id"), "seq", *EVENT_COLUMNS
    ).withColumn("hour", hour_partition("ts"))
    rejected = checked.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    log = (
        accepted.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/log")
        .partitionBy("hour")
        .trigger(**trigger)
        .start(log_path)
    )
    quarantine = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    return [log, quarantine]


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The event log written by the ingest stream."""
    return spark.read.parquet(log_path).select(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected messages with their reasons."""
    return spark.read.parquet(quarantine_path).select("seq", "value", "reason")
