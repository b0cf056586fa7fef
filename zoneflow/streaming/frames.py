"""The newest frame per camera, kept current while frames stream in.

A streaming aggregation keyed by camera keeps max(ts, frame) as state, so a
frame older than the one held never replaces it; the state is one row per
camera.  Each micro-batch rewrites the small per-camera table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_latest_frame(frames: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining the latest-frame table from a stream of frames."""
    trigger = trigger or {"availableNow": True}
    latest = frames.groupBy("camera_id").agg(F.max(F.struct("ts", "frame")).alias("last"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("camera_id", "last.ts", "last.frame").write.mode("overwrite").parquet(table_path)

    return (
        latest.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_latest_frame(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest-frame table."""
    return spark.read.parquet(table_path).select("camera_id", "ts", "frame")
