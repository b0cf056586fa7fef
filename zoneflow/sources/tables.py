"""Typed readers for the stored tables.

Each reader selects an explicit column list so that the Parquet scan prunes
columns, and filters written on the result are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column lists of the stored tables, in storage order.
TABLE_COLUMNS = {
    "tenants": ["tenant_id", "name"],
    "cameras": ["camera_id", "tenant_id", "name", "location", "rtsp_url", "fps", "created_at"],
    "zones": [
        "zone_id", "tenant_id", "camera_id", "name", "metrics", "polygon",
        "ghost_timeout_minutes", "created_at",
    ],
    "zone_thresholds": ["zone_id", "metric", "threshold", "level"],
    "config_snapshots": ["snapshot_id", "synced_at", "body"],
    "zone_events": ["id", "tenant_id", "camera_id", "zone_id", "track_id", "event", "ts", "dwell_seconds"],
    "event_messages": ["seq", "value"],
    "frames": ["camera_id", "ts", "frame"],
    "detections": ["camera_id", "ts", "box_index", "class_id", "score", "track_id", "x1", "y1", "x2", "y2"],
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as `<base_dir>/<name>.parquet`."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, d).zone_events`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
