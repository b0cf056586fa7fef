"""Configuration sync jobs: flatten snapshots, upsert dimensions, replace
thresholds, validate, and write the synced tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.session import run_folder
from zoneflow.sources import config as cfg
from zoneflow.sources.storage import overwrite_table
from zoneflow.sources.tables import Tables


def flatten_config_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One zone row per zone entry of each parsable snapshot."""
    z = cfg.zone_entries(cfg.parse_snapshots(Tables(spark, tables_dir).config_snapshots))
    return z.select(
        "snapshot_id", "ordinal", "tenant_id", "camera_id", "zone_id", "name", "metrics", "polygon", "ghost_timeout_minutes"
    )


def flatten_config_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One threshold row per rule entry of each parsable snapshot."""
    z = cfg.zone_entries(cfg.parse_snapshots(Tables(spark, tables_dir).config_snapshots))
    return cfg.threshold_entries(z).select("snapshot_id", "ordinal", "zone_id", "metric", "level", "threshold")


def upsert_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras after applying every valid snapshot."""
    t = Tables(spark, tables_dir)
    return cfg.upsert_cameras(t.cameras, t.config_snapshots)


def upsert_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones after applying every valid snapshot."""
    t = Tables(spark, tables_dir)
    return cfg.upsert_zones(t.zones, t.config_snapshots)


def zone_config_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which settings each zone had when, over all valid snapshots."""
    return cfg.zone_config_history(Tables(spark, tables_dir).config_snapshots)


def replace_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold rules after syncing every valid snapshot."""
    t = Tables(spark, tables_dir)
    return cfg.replace_thresholds(t.zone_thresholds, t.config_snapshots)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and reference violations of the stored tables."""
    t = Tables(spark, tables_dir)
    return cfg.check_constraints(t.tenants, t.cameras, t.zones, t.zone_thresholds, t.zone_events)


def config_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole sync: validate snapshots, apply the valid ones, check the
    resulting tables' constraints, and write tenants, cameras, zones,
    thresholds and the violations found.  Returns one status row per snapshot.
    """
    t = Tables(spark, tables_dir)
    snaps = t.config_snapshots
    out = out_dir or run_folder(spark, "config_sync")
    tenants = cfg.upsert_tenants(t.tenants, snaps)
    cameras = cfg.upsert_cameras(t.cameras, snaps)
    zones = cfg.upsert_zones(t.zones, snaps)
    rules = cfg.replace_thresholds(t.zone_thresholds, snaps)
    violations = cfg.check_constraints(tenants, cameras, zones, rules)
    overwrite_table(spark, f"{out}/violations", violations)
    for name, df in (("tenants", tenants), ("cameras", cameras), ("zones", zones), ("zone_thresholds", rules)):
        overwrite_table(spark, f"{out}/{name}", df)
    return cfg.snapshot_status(snaps).select("snapshot_id", "applied", "reason", "zones", "thresholds")
