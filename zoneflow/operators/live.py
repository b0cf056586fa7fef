"""Live metrics: who is in each zone now, and the trailing mean dwell.

All operators take an explicit `as_of` instant and ignore rows stamped after
it, so a replay at any moment gives the answer the live service would have
given then.  The newest row of a (zone, track) is found with a grouped
`max` over (ts, id): a hash-partitioned aggregation with map-side partial
aggregation, so a hot zone or track is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import ts_lit
from zoneflow.operators.events import event_delta, is_enter, is_exit, zoned
from zoneflow.sources.messages import iso_utc_text

EVENT_COLUMNS = ["id", "tenant_id", "camera_id", "zone_id", "track_id", "event", "ts", "dwell_seconds"]
# What occupancy needs of a track's newest row.
_NARROW = ["id", "zone_id", "track_id", "event", "ts"]

# The alerter's fixed ghost timeout and both services' trailing dwell window.
ALERTER_TIMEOUT_MINUTES = 20
DWELL_WINDOW_MINUTES = 5


def _up_to(events: DataFrame, as_of) -> DataFrame:
    return events.where(F.col("ts") <= ts_lit(as_of))


def last_event_per_track(events: DataFrame, as_of, newer_than: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """The newest row of every (zone_id, track_id) with ts <= as_of.

    Ties on ts go to the higher id.  A null track id is one track.  When
    `newer_than` is given, rows at or before it are dropped first; that is
    exact for callers that only count last rows newer than that bound.
    `columns` limits the carried columns (default: all event columns), so the
    scan reads only what the caller needs.
    """
    wanted = EVENT_COLUMNS if columns is None else columns
    rows = zoned(_up_to(events, as_of))
    if newer_than is not None:
        rows = rows.where(F.col("ts") > newer_than)
    others = [c for c in wanted if c not in ("ts", "id", "zone_id", "track_id")]
    last = rows.groupBy("zone_id", "track_id").agg(
        F.max(F.struct("ts", "id", *others)).alias("last")
    )
    out = {"zone_id": F.col("zone_id"), "track_id": F.col("track_id")}
    return last.select(*[out.get(c, F.col(f"last.{c}")).alias(c) for c in wanted if c in EVENT_COLUMNS])


def _timeouts(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", "ghost_timeout_minutes").where(F.col("ghost_timeout_minutes").isNotNull())


def _longest_timeout(zones: DataFrame) -> Column:
    return _timeouts(zones).select(F.max("ghost_timeout_minutes")).scalar()


def _open_enters(events: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Last rows that are enters of configured zones, with the zone's timeout."""
    as_of_col = ts_lit(as_of)
    # Rows older than the longest timeout cannot be a counted last row.
    bound = as_of_col - F.make_dt_interval(mins=_longest_timeout(zones))
    last = last_event_per_track(events, as_of, newer_than=bound, columns=_NARROW).where(is_enter())
    return last.join(_timeouts(zones), "zone_id").where(
        F.col("ts") > as_of_col - F.make_dt_interval(mins=F.col("ghost_timeout_minutes"))
    )


def open_tracks(events: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Tracks inside a configured zone: last row an enter younger than the zone's timeout."""
    return _open_enters(events, zones, as_of).select("zone_id", "track_id", F.col("ts").alias("entered_at"))


def ghost_tracks(events: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Tracks hidden by ghost expiry: last row an enter at or before as_of - timeout."""
    as_of_col = ts_lit(as_of)
    last = last_event_per_track(events, as_of, columns=_NARROW).where(is_enter())
    ghosts = last.join(_timeouts(zones), "zone_id").where(
        F.col("ts") <= as_of_col - F.make_dt_interval(mins=F.col("ghost_timeout_minutes"))
    )
    open_micros = F.unix_micros(as_of_col) - F.unix_micros(F.col("ts"))
    return ghosts.select(
        "zone_id", "track_id", F.col("ts").alias("entered_at"),
        (open_micros / F.lit(60_000_000.0)).alias("open_minutes"),
    )


def live_occupancy(events: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """People per configured zone now, with each zone's own ghost timeout."""
    return _open_enters(events, zones, as_of).groupBy("zone_id").agg(F.count("*").alias("occupancy"))


def live_occupancy_fixed(events: DataFrame, as_of, minutes: int = ALERTER_TIMEOUT_MINUTES) -> DataFrame:
    """The alerter's occupancy: one fixed timeout and no zone lookup."""
    bound = ts_lit(as_of) - F.make_dt_interval(mins=F.lit(minutes))
    last = last_event_per_track(events, as_of, newer_than=bound, columns=_NARROW).where(is_enter())
    return last.groupBy("zone_id").agg(F.count("*").alias("occupancy"))


def dwell_exits(events: DataFrame) -> DataFrame:
    """Exit rows carrying a reported dwell."""
    return zoned(events).where(is_exit() & F.col("dwell_seconds").isNotNull())


def recent_dwell(events: DataFrame, as_of, minutes: int = DWELL_WINDOW_MINUTES) -> DataFrame:
    """Mean reported dwell of exits in (as_of - minutes, as_of], per zone."""
    as_of_col = ts_lit(as_of)
    rows = dwell_exits(events).where(
        (F.col("ts") <= as_of_col) & (F.col("ts") > as_of_col - F.make_dt_interval(mins=F.lit(minutes)))
    )
    return rows.groupBy("zone_id").agg(F.avg("dwell_seconds").alias("avg_dwell_seconds_5m"))


def zone_snapshot(events: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Occupancy and trailing dwell merged per zone; a metric with no rows is null."""
    return live_occupancy(events, zones, as_of).join(recent_dwell(events, as_of), "zone_id", "full").select(
        "zone_id", "occupancy", "avg_dwell_seconds_5m"
    )


def occupancy_drift(events: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Never-expired ledger level against live occupancy, per configured zone."""
    ledger = (
        zoned(_up_to(events, as_of))
        .groupBy("zone_id")
        .agg(F.sum(event_delta()).cast("long").alias("ledger_occupancy"))
    )
    live = live_occupancy(events, zones, as_of).withColumnRenamed("occupancy", "live_occupancy")
    out = zones.select("zone_id").join(ledger, "zone_id", "left").join(live, "zone_id", "left")
    ledger_col = F.coalesce(F.col("ledger_occupancy"), F.lit(0).cast("long"))
    live_col = F.coalesce(F.col("live_occupancy"), F.lit(0).cast("long"))
    return out.select(
        "zone_id", ledger_col.alias("ledger_occupancy"), live_col.alias("live_occupancy"),
        (ledger_col - live_col).alias("drift"),
    )


def snapshot_json(snapshot: DataFrame, as_of) -> DataFrame:
    """Render a zone snapshot as the live message.

    `{"timestamp": ..., "zones": {"<id>": {"occupancy": n, "avg_dwell_seconds_5m": x}}}`
    with null metrics left out (to_json drops null struct fields).  This
    gathers one row per zone into one message, which is the size of the
    zone table, not of the event log.
    """
    as_of_col = ts_lit(as_of)
    entry = F.struct(
        F.col("zone_id").cast("string").alias("key"),
        F.struct("occupancy", "avg_dwell_seconds_5m").alias("value"),
    )
    zones_map = snapshot.agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("zones"))
    stamp = iso_utc_text(as_of_col)
    return zones_map.select(
        as_of_col.alias("as_of"),
        F.to_json(F.struct(stamp.alias("timestamp"), F.coalesce("zones", F.create_map().cast("map<string,struct<occupancy:bigint,avg_dwell_seconds_5m:double>>")).alias("zones"))).alias("value"),
    )
