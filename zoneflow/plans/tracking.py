"""Tracking jobs over the stored detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators import mending, tracking
from zoneflow.sources.tables import Tables


def assign_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-derive track ids of the stored boxes by where people are expected to be in the next frame."""
    t = Tables(spark, tables_dir)
    return tracking.assign_tracks(t.detections, t.frames)


def mend_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pieces of tracks are one person's walk."""
    return mending.mend_tracks(Tables(spark, tables_dir).detections)
