"""Configuration snapshots: parse, validate, flatten, and apply to the
dimension tables (tenants, cameras, zones, thresholds).

A snapshot body is the JSON text of one configuration tree.  Bodies are
parsed with a fixed schema; camera and zone entries are first kept as raw
JSON text so that an absent key (which takes the loader default) can be told
from an explicit null (which is kept).  Entries apply in order of
(synced_at, snapshot_id, position in the body), the latest entry of an id
winning; that is a grouped max over an ordering struct, so no ordered scan of
all snapshots is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.sources.messages import is_json

# Loader defaults for keys that are absent.
DEFAULT_FPS = 30
DEFAULT_GHOST_TIMEOUT_MINUTES = 60
ZONE_SETTINGS = ["tenant_id", "camera_id", "name", "metrics", "polygon", "ghost_timeout_minutes"]

THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("metrics", T.ArrayType(T.StringType())),
        T.StructField("polygon", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("ghost_timeout_minutes", T.IntegerType()),
        T.StructField("thresholds", T.ArrayType(THRESHOLD_SCHEMA)),
    ]
)
CAMERA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("rtsp_url", T.StringType()),
        T.StructField("fps", T.IntegerType()),
        T.StructField("zones", T.ArrayType(T.StringType())),
    ]
)
BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "tenants",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("cameras", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        )
    ]
)


def _has_key(keys: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(keys, name), F.lit(False))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, synced_at, parsed (bool) and body (struct) of each snapshot."""
    return snapshots.select(
        "snapshot_id", "synced_at",
        is_json(F.col("body")).alias("parsed"),
        F.from_json("body", BODY_SCHEMA).alias("body"),
    )


def tenant_entries(parsed: DataFrame) -> DataFrame:
    """One row per tenant entry of a parsed body."""
    return parsed.where("parsed").select(
        "snapshot_id", "synced_at", F.posexplode("body.tenants").alias("t_pos", "t")
    ).select("snapshot_id", "synced_at", "t_pos", F.col("t.id").alias("tenant_id"), F.col("t.name").alias("name"), F.col("t.cameras").alias("cameras"))


def camera_entries(parsed: DataFrame) -> DataFrame:
    """One row per camera entry, with key presence and the tenant pushed down."""
    t = tenant_entries(parsed)
    c = t.select("snapshot_id", "synced_at", "t_pos", "tenant_id", F.posexplode("cameras").alias("c_pos", "c_text"))
    c = c.withColumn("c_keys", F.json_object_keys("c_text")).withColumn("c", F.from_json("c_text", CAMERA_SCHEMA))
    fps = F.when(_has_key(F.col("c_keys"), "fps"), F.col("c.fps")).otherwise(F.lit(DEFAULT_FPS))
    return c.select(
        "snapshot_id", "synced_at", "t_pos", "c_pos", "tenant_id",
        F.col("c.id").alias("camera_id"), F.col("c.name").alias("name"), F.col("c.location").alias("location"),
        F.col("c.rtsp_url").alias("rtsp_url"), fps.cast("int").alias("fps"), F.col("c.zones").alias("zones"),
    )


def zone_entries(parsed: DataFrame) -> DataFrame:
    """One row per zone entry with loader defaults, ordinal counting the
    snapshot's zone entries from 1 in document order."""
    c = camera_entries(parsed)
    z = c.select(
        "snapshot_id", "synced_at", "t_pos", "c_pos", "tenant_id", "camera_id",
        F.posexplode("zones").alias("z_pos", "z_text"),
    )
    z = z.withColumn("z_keys", F.json_object_keys("z_text")).withColumn("z", F.from_json("z_text", ZONE_SCHEMA))
    keys = F.col("z_keys")
    metrics = F.when(_has_key(keys, "metrics"), F.col("z.metrics")).otherwise(F.array().cast("array<string>"))
    timeout = F.when(_has_key(keys, "ghost_timeout_minutes"), F.col("z.ghost_timeout_minutes")).otherwise(
        F.lit(DEFAULT_GHOST_TIMEOUT_MINUTES)
    )
    polygon = F.transform("z.polygon", lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))
    w = Window.partitionBy("snapshot_id").orderBy("t_pos", "c_pos", "z_pos")
    return z.select(
        "snapshot_id", "synced_at", "t_pos", "c_pos", "z_pos",
        F.row_number().over(w).cast("int").alias("ordinal"),
        "tenant_id", "camera_id", F.col("z.id").alias("zone_id"), F.col("z.name").alias("name"),
        metrics.alias("metrics"), polygon.alias("polygon"), timeout.cast("int").alias("ghost_timeout_minutes"),
        F.col("z.thresholds").alias("thresholds"),
    )


def threshold_entries(zones: DataFrame) -> DataFrame:
    """One row per threshold entry of the zone entries, ordinal counting the
    snapshot's threshold entries from 1 in document order."""
    th = zones.select(
        "snapshot_id", "synced_at", "t_pos", "c_pos", "z_pos", "zone_id",
        F.posexplode("thresholds").alias("th_pos", "th"),
    )
    w = Window.partitionBy("snapshot_id").orderBy("t_pos", "c_pos", "z_pos", "th_pos")
    return th.select(
        "snapshot_id", "synced_at", F.row_number().over(w).cast("int").alias("ordinal"), "zone_id",
        F.col("th.metric").alias("metric"), F.col("th.level").alias("level"), F.col("th.threshold").alias("threshold"),
    )


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """Validity of each snapshot: applied, reason, zone and threshold entry counts.

    A snapshot is invalid when its body does not parse ('invalid_json') or a
    zone entry lists two thresholds with one metric or one without a metric
    ('bad_threshold').
    """
    parsed = parse_snapshots(snapshots)
    z = zone_entries(parsed)
    metrics = F.transform("thresholds", lambda t: t["metric"])
    n = F.coalesce(F.size("thresholds"), F.lit(0))
    bad_zone = F.exists(metrics, lambda m: m.isNull()) | (F.size(F.array_distinct(metrics)) < n)
    per = z.groupBy("snapshot_id").agg(
        F.count("*").alias("zones"),
        F.sum(F.greatest(F.size("thresholds"), F.lit(0))).alias("thresholds"),
        F.max(F.coalesce(bad_zone, F.lit(False))).alias("bad"),
    )
    s = parsed.select("snapshot_id", "synced_at", "parsed").join(per, "snapshot_id", "left")
    reason = F.when(~F.col("parsed"), F.lit("invalid_json")).when(F.coalesce("bad", F.lit(False)), F.lit("bad_threshold"))
    zones_n = F.when(F.col("parsed"), F.coalesce("zones", F.lit(0))).cast("long")
    th_n = F.when(F.col("parsed"), F.coalesce("thresholds", F.lit(0))).cast("long")
    return s.select("snapshot_id", "synced_at", reason.isNull().alias("applied"), reason.alias("reason"), zones_n.alias("zones"), th_n.alias("thresholds"))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """The snapshots that apply."""
    ok = snapshot_status(snapshots).where("applied").select("snapshot_id")
    return snapshots.join(ok, "snapshot_id", "left_semi")


def _latest_per_id(entries: DataFrame, key: str, value_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Latest entry per id and the synced_at of its first entry."""
    order = F.struct(*[F.col(c) for c in order_cols])
    return entries.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), order).alias("v"),
        F.min_by(F.col("synced_at"), order).alias("first_synced_at"),
    )


def _upsert(existing: DataFrame, latest: DataFrame, key: str, value_cols: list[str], keep_created: bool) -> DataFrame:
    cols = [F.col(f"v.{c}").alias(c) for c in value_cols]
    if keep_created:
        created = existing.select(key, F.col("created_at").alias("old_created_at"))
        updated = latest.join(created, key, "left").select(
            key, *cols, F.coalesce("old_created_at", "first_synced_at").alias("created_at")
        )
    else:
        updated = latest.select(key, *cols)
    kept = existing.join(latest.select(key), key, "left_anti")
    return kept.unionByName(updated.select(*existing.columns))


_ORDER = ["synced_at", "snapshot_id", "t_pos", "c_pos"]


def upsert_tenants(tenants: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Tenants after every valid snapshot: (id, name) overwritten by id."""
    t = tenant_entries(parse_snapshots(valid_snapshots(snapshots)))
    latest = _latest_per_id(t, "tenant_id", ["name"], ["synced_at", "snapshot_id", "t_pos"])
    return _upsert(tenants, latest, "tenant_id", ["name"], keep_created=False)


def upsert_cameras(cameras: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cameras after every valid snapshot: overwritten by id, creation time kept."""
    c = camera_entries(parse_snapshots(valid_snapshots(snapshots)))
    values = ["tenant_id", "name", "location", "rtsp_url", "fps"]
    latest = _latest_per_id(c, "camera_id", values, _ORDER)
    return _upsert(cameras, latest, "camera_id", values, keep_created=True)


def upsert_zones(zones: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Zones after every valid snapshot: overwritten by id (null included),
    creation time kept, zones left out unchanged."""
    z = zone_entries(parse_snapshots(valid_snapshots(snapshots)))
    latest = _latest_per_id(z, "zone_id", ZONE_SETTINGS, _ORDER + ["z_pos"])
    return _upsert(zones, latest, "zone_id", ZONE_SETTINGS, keep_created=True)


def zone_config_history(snapshots: DataFrame) -> DataFrame:
    """Every version of every zone's settings, from valid_from until before valid_to (null: still in force).

    A version begins where the last entry of a moment differs from the zone's settings before.
    """
    entries = zone_entries(parse_snapshots(valid_snapshots(snapshots)))
    order = F.struct("snapshot_id", "t_pos", "c_pos", "z_pos")
    moments = entries.groupBy("zone_id", "synced_at").agg(F.max_by(F.struct(*ZONE_SETTINGS), order).alias("settings"))
    in_time = Window.partitionBy("zone_id").orderBy("synced_at")
    before = F.lag("settings").over(in_time)
    versions = moments.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("settings"))).where("not same")
    valid_to = F.lead("synced_at").over(in_time)
    return versions.select("zone_id", F.col("synced_at").alias("valid_from"), valid_to.alias("valid_to"), "settings.*")


def with_settings_then(events: DataFrame, history: DataFrame) -> DataFrame:
    """Events with `settings`, what zone_config_history has for their zone at their time; null if it has nothing yet."""
    versions = history.select(F.col("zone_id").alias("zone"), "valid_from", "valid_to", F.struct(*ZONE_SETTINGS).alias("settings"))
    began = (F.col("zone") == F.col("zone_id")) & (F.col("ts") >= F.col("valid_from"))
    in_force = began & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    return events.join(versions, in_force, "left").drop("zone", "valid_from", "valid_to")


def replace_thresholds(thresholds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rules after syncing: every synced zone gets its latest entry's list
    (absent or empty list: no rules); other zones keep their stored rules."""
    z = zone_entries(parse_snapshots(valid_snapshots(snapshots)))
    latest = z.groupBy("zone_id").agg(
        F.max_by(F.col("thresholds"), F.struct(*[F.col(c) for c in _ORDER + ["z_pos"]])).alias("thresholds")
    )
    new_rules = latest.select("zone_id", F.explode("thresholds").alias("t")).select(
        "zone_id", F.col("t.metric").alias("metric"), F.col("t.threshold").alias("threshold"), F.col("t.level").alias("level")
    )
    kept = thresholds.join(latest.select("zone_id"), "zone_id", "left_anti")
    return kept.select("zone_id", "metric", "threshold", "level").unionByName(new_rules)


def check_constraints(
    tenants: DataFrame, cameras: DataFrame, zones: DataFrame, thresholds: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """One row per (table, rule, key value) violating the schema's keys and references.

    Without `events` only the dimension tables are checked.
    """

    def dup(df, table, cols):
        nonnull = F.lit(True)
        for c in cols:
            nonnull = nonnull & F.col(c).isNotNull()
        key = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
        return (
            df.where(nonnull).groupBy(*cols).agg(F.count("*").alias("rows")).where("rows > 1")
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), key.alias("key_value"), "rows")
        )

    def counted(df, table, rule, key_col):
        return df.groupBy(F.col(key_col).cast("string").alias("key_value")).agg(F.count("*").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key_value", "rows"
        )

    parts = [
        dup(tenants, "tenants", ["tenant_id"]),
        dup(cameras, "cameras", ["camera_id"]),
        dup(zones, "zones", ["zone_id"]),
        dup(thresholds, "zone_thresholds", ["zone_id", "metric"]),
        counted(thresholds.where(F.col("metric").isNull()), "zone_thresholds", "null_key", "zone_id"),
        counted(zones.join(cameras.select("camera_id"), "camera_id", "left_anti"), "zones", "missing_camera", "camera_id"),
        counted(thresholds.join(zones.select("zone_id"), "zone_id", "left_anti"), "zone_thresholds", "missing_zone", "zone_id"),
    ]
    if events is not None:
        parts += [
            dup(events, "zone_events", ["id"]),
            counted(events.where(F.col("ts").isNull()), "zone_events", "null_key", "id"),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "key_value", F.col("rows").cast("long").alias("rows"))
