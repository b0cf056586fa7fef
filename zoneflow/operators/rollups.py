"""Hourly rollups of the event log: occupancy levels, time-weighted means,
peaks, entries and dwell, for every zone and local hour of a range.

Design for large logs:

* Rows are first reduced to one row per (zone, hour, instant) with the net
  change and the entries at that instant.  That aggregation combines on the
  map side, so a busy zone costs no more shuffle than its distinct instants.
* Window functions are partitioned by (zone, hour) or by (zone, track) and
  ordered by time, so no window partition holds more than one hour of a zone
  or one track's history; the per-zone windows run over the small
  zone x hour table only.
* The opening level of an hour is the running sum of hourly net changes over
  all earlier hours, computed once for all hours instead of rescanning history
  per hour.
* Dwell of all enter/exit pairs is computed from counts and sums per
  (zone, track, hour); hours between a track's events use a difference array
  over the zone x hour spine, so pairs are never materialised (track ids
  recur daily, so the literal pairs grow with the square of a track's visits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import (
    DEFAULT_TZ,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    hour_start_utc,
    local_hour,
    ts_lit,
)
from zoneflow.operators.events import event_delta, is_enter, is_exit, next_row_values, zoned

CLASSIC = "classic"
CORRECTED = "corrected"


def _one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def _check_semantics(semantics: str) -> None:
    if semantics not in (CLASSIC, CORRECTED):
        raise ValueError(f"semantics must be '{CLASSIC}' or '{CORRECTED}', not {semantics!r}")


# ---------------------------------------------------------------------------
# Hours


def hour_bounds(events: DataFrame, tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """UTC starts of the local hours holding the earliest and the latest ts.

    The two bounds are fetched once (a single min/max aggregate) and used as
    literals, so later filters on them fold and push down like constants.
    """
    row = events.select(
        hour_start_utc(F.min("ts"), tz).alias("lo"), hour_start_utc(F.max("ts"), tz).alias("hi")
    ).first()
    return ts_lit(row.lo) if row.lo else F.lit(None).cast("timestamp"), ts_lit(row.hi) if row.hi else F.lit(None).cast("timestamp")


def resolve_hours(events: DataFrame, tz: str, start=None, end=None) -> tuple[Column, Column]:
    """First and last hour start of a run: the log's range, or [start, end)."""
    lo, hi = (None, None) if start is not None and end is not None else hour_bounds(events, tz)
    if start is not None:
        lo = hour_start_utc(ts_lit(start), tz)
    if end is not None:
        hi = hour_start_utc(ts_lit(end) - F.expr("INTERVAL 1 MICROSECOND"), tz)
    return lo, hi


def hour_spine(keys: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Every key row repeated for each hour start in [lo, hi] (column hour_ts)."""
    hours = F.sequence(lo, hi, _one_hour())
    return keys.select("*", F.explode(F.when(lo <= hi, hours)).alias("hour_ts"))


def with_hour(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Zoned events with the UTC start of their local hour (hour_ts) and delta."""
    return zoned(events).withColumn("hour_ts", hour_start_utc(F.col("ts"), tz)).withColumn(
        "delta", event_delta()
    )


def _offset_micros(ts: Column, hour_ts: Column) -> Column:
    return F.unix_micros(ts) - F.unix_micros(hour_ts)


# ---------------------------------------------------------------------------
# Levels


def hourly_net(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Net change and entries per zone and hour holding rows."""
    return with_hour(events, tz).groupBy("zone_id", "hour_ts").agg(
        F.sum("delta").cast("long").alias("net"),
        F.count_if(is_enter()).cast("long").alias("entries"),
    )


def opening_from_net(net: DataFrame) -> DataFrame:
    """Opening level of each (zone, hour) row of `net`: sum of earlier hours' net."""
    w = Window.partitionBy("zone_id").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)
    return net.withColumn("opening", F.coalesce(F.sum("net").over(w), F.lit(0)).cast("long"))


def opening_occupancy(events: DataFrame, zones: DataFrame, tz: str = DEFAULT_TZ, start=None, end=None) -> DataFrame:
    """Level carried into each hour of each configured zone, never clamped or expired."""
    lo, hi = resolve_hours(events, tz, start, end)
    return _spine_with_opening(events, zones.select("zone_id"), lo, hi, tz).select(
        "zone_id", F.col("hour_ts").alias("ts"), F.col("opening").alias("opening_occupancy")
    )


def _spine_with_opening(
    events: DataFrame, zone_keys: DataFrame, lo: Column, hi: Column, tz: str, outside: DataFrame | None = None
) -> DataFrame:
    """zone x hour spine over [lo, hi] with net, entries and opening level.

    History before lo is folded into one seed row per zone so that the window
    runs over the range only.  `outside`: see hourly_metrics.
    """
    net = hourly_net(events, tz)
    if outside is not None:
        net = net.unionByName(outside.select("zone_id", "hour_ts", "net", F.lit(0).cast("long").alias("entries")))
        net = net.groupBy("zone_id", "hour_ts").agg(F.sum("net").alias("net"), F.sum("entries").alias("entries"))
    seed = (
        net.where(F.col("hour_ts") < lo)
        .groupBy("zone_id")
        .agg(F.sum("net").cast("long").alias("seed"))
    )
    in_range = net.where((F.col("hour_ts") >= lo) & (F.col("hour_ts") <= hi))
    spine = hour_spine(zone_keys, lo, hi).join(in_range, ["zone_id", "hour_ts"], "left").join(seed, "zone_id", "left")
    w = Window.partitionBy("zone_id").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.col("seed"), F.lit(0)) + F.coalesce(F.sum("net").over(w), F.lit(0))
    return spine.select(
        "zone_id", "hour_ts",
        F.coalesce("net", F.lit(0)).cast("long").alias("net"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        opening.cast("long").alias("opening"),
    )


def running_net_change(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Running sum of deltas within each zone-hour; equal instants share one value."""
    # The default frame of an ordered window is RANGE, so peers share a sum.
    w = Window.partitionBy("zone_id", "hour_ts").orderBy("ts")
    rows = with_hour(events, tz)
    return rows.select("id", "zone_id", "ts", "hour_ts", F.sum("delta").over(w).cast("long").alias("net_change"))


def instants(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per (zone, hour, distinct ts) with the level after that instant.

    level = opening of the hour + running net change within the hour.
    duration_micros runs to the next instant of the zone-hour or the hour end.
    """
    rows = with_hour(events, tz)
    per_instant = rows.groupBy("zone_id", "hour_ts", "ts").agg(F.sum("delta").cast("long").alias("d"))
    opening = opening_from_net(hourly_net(events, tz)).select("zone_id", "hour_ts", "opening")
    w = Window.partitionBy("zone_id", "hour_ts").orderBy("ts")
    running = F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.lead("ts").over(w)
    end_micros = F.unix_micros(F.col("hour_ts")) + F.lit(MICROS_PER_HOUR)
    return (
        per_instant.join(opening, ["zone_id", "hour_ts"])
        .select(
            "zone_id", "hour_ts", "ts", "opening",
            (F.col("opening") + running).cast("long").alias("level"),
            (F.coalesce(F.unix_micros(nxt), end_micros) - F.unix_micros(F.col("ts"))).alias("duration_micros"),
        )
    )


def occupancy_timeline(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Level after every event row: opening of its hour plus the running change."""
    rows = running_net_change(events, tz)
    opening = opening_from_net(hourly_net(events, tz)).select("zone_id", "hour_ts", "opening")
    return rows.join(opening, ["zone_id", "hour_ts"]).select(
        "id", "zone_id", "ts", "hour_ts", (F.col("opening") + F.col("net_change")).cast("long").alias("occupancy")
    )


def segment_durations(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Level at each distinct instant of a zone-hour and how long it lasts."""
    return instants(events, tz).select(
        "zone_id", "ts", "hour_ts", F.col("level").alias("occupancy"),
        (F.col("duration_micros") / F.lit(float(MICROS_PER_SECOND))).alias("duration_seconds"),
    )


def _instant_stats(events: DataFrame, tz: str) -> DataFrame:
    """Per zone-hour with events: level x duration sum, peak and first instant."""
    return instants(events, tz).groupBy("zone_id", "hour_ts").agg(
        F.sum(F.col("level") * F.col("duration_micros")).alias("area_micros"),
        F.max("level").alias("peak"),
        F.min(F.unix_micros(F.col("ts")) - F.unix_micros(F.col("hour_ts"))).alias("first_offset"),
        F.first("opening").alias("opening"),
    )


def _changes_within_hours(events: DataFrame, tz: str) -> DataFrame:
    """Per zone-hour with events, how the level moves from its opening: change x
    duration sum, highest change and first instant.  Needs no earlier rows."""
    per_instant = with_hour(events, tz).groupBy("zone_id", "hour_ts", "ts").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("zone_id", "hour_ts").orderBy("ts")
    moved = per_instant.select(
        "zone_id", "hour_ts",
        _offset_micros(F.col("ts"), F.col("hour_ts")).alias("offset"),
        F.coalesce(_offset_micros(F.lead("ts").over(w), F.col("hour_ts")), F.lit(MICROS_PER_HOUR)).alias("until"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("change"),
    )
    return moved.groupBy("zone_id", "hour_ts").agg(
        F.sum(F.col("change") * (F.col("until") - F.col("offset"))).alias("change_micros"),
        F.max("change").alias("highest_change"),
        F.min("offset").alias("first_offset"),
    )


def time_weighted_occupancy(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Classic mean level of zone-hours with events: area / full hour.

    The stretch from the hour start to the first event contributes nothing.
    """
    return _instant_stats(events, tz).select(
        "zone_id", F.col("hour_ts").alias("ts"),
        (F.col("area_micros") / F.lit(float(MICROS_PER_HOUR))).alias("avg_occupancy"),
    )


def peak_occupancy(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Highest level after any event of each zone-hour with events."""
    return _instant_stats(events, tz).select("zone_id", F.col("hour_ts").alias("ts"), F.col("peak").alias("max_occupancy"))


def hourly_entries(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Exact 'enter' rows per zone and hour (rows, not people)."""
    return (
        with_hour(events, tz)
        .where(is_enter())
        .groupBy("zone_id", "hour_ts")
        .agg(F.count("*").alias("total_entries"))
        .select("zone_id", F.col("hour_ts").alias("ts"), "total_entries")
    )


# ---------------------------------------------------------------------------
# Dwell


def _realise(contrib: DataFrame, zone_keys: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Pairs and summed length per (zone, hour) from contribution rows.

    `contrib` carries (zone_id, hour_ts, pairs, total, diff_pairs, diff_total):
    exact amounts of that hour, and difference-array steps that hold from
    that hour on.  The steps are running-summed over the zone x hour spine
    and added to the exact amounts, in one aggregation and one window.
    """
    # Steps taken before the range still count in it: fold them into its
    # first hour.  Steps after the range cannot affect it.
    before = F.col("hour_ts") < lo
    c = contrib.where(F.col("hour_ts") <= hi).select(
        "zone_id",
        F.greatest(F.col("hour_ts"), lo).alias("hour_ts"),
        F.when(before, F.lit(0.0)).otherwise(F.col("pairs")).alias("pairs"),
        F.when(before, F.lit(0.0)).otherwise(F.col("total")).alias("total"),
        "diff_pairs", "diff_total",
    )
    per_hour = c.groupBy("zone_id", "hour_ts").agg(
        F.sum("pairs").alias("ep"), F.sum("total").alias("et"),
        F.sum("diff_pairs").alias("dp"), F.sum("diff_total").alias("dt"),
    )
    spine = hour_spine(zone_keys.select("zone_id").distinct(), lo, hi).join(per_hour, ["zone_id", "hour_ts"], "left")
    w = Window.partitionBy("zone_id").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0.0)
    pairs = F.coalesce("ep", zero) + F.sum(F.coalesce("dp", zero)).over(w)
    total = F.coalesce("et", zero) + F.sum(F.coalesce("dt", zero)).over(w)
    return spine.select("zone_id", "hour_ts", pairs.alias("pairs"), total.alias("total_micros")).where(
        F.col("pairs") > 0
    ).withColumn("pairs", F.col("pairs").cast("long"))


def _contrib(hour, pairs, total, diff_pairs, diff_total) -> Column:
    return F.struct(
        hour.alias("hour_ts"), pairs.alias("pairs"), total.alias("total"),
        diff_pairs.alias("diff_pairs"), diff_total.alias("diff_total"),
    )


def _all_pair_sums(
    events: DataFrame, zone_keys: DataFrame, tz: str, lo: Column, hi: Column, outside: DataFrame | None = None
) -> DataFrame:
    """Pairs and summed clipped length per (zone, hour), classic rule.

    Per (zone, track, hour): e_n enters and x_n exits in the hour, with their
    offsets from the hour start summed.  For an hour h, the enters before its
    end number n_e (running count) and the exits at or after its start n_x
    (exits not yet passed).  Their n_e * n_x pairs total
    n_e * SX - n_x * SE, where SX sums min(exit, end) and SE max(enter, start)
    as offsets.  Hours strictly between a track's event hours hold
    n_e * (later exits) full-hour pairs, added as a difference-array step.
    Sums are doubles: exact for integer totals below 2^53 microseconds.
    Enters after the range and exits before it are in no pair of its hours.
    Offsets of other hours never count, so `outside` (see hourly_metrics) has none.
    """
    in_pairs = (is_enter() & (F.col("ts") < hi + _one_hour())) | (is_exit() & (F.col("ts") >= lo))
    rows = zoned(events).where(F.col("track_id").isNotNull() & in_pairs)
    rows = rows.withColumn("hour_ts", hour_start_utc(F.col("ts"), tz))
    off = _offset_micros(F.col("ts"), F.col("hour_ts"))
    per = rows.groupBy("zone_id", "track_id", "hour_ts").agg(
        F.count_if(is_enter()).alias("e_n"),
        F.coalesce(F.sum(F.when(is_enter(), off)), F.lit(0)).cast("double").alias("e_off"),
        F.count_if(is_exit()).alias("x_n"),
        F.coalesce(F.sum(F.when(is_exit(), off)), F.lit(0)).cast("double").alias("x_off"),
    )
    if outside is not None:
        none = F.lit(0.0)
        per = per.unionByName(
            outside.where(F.col("track_id").isNotNull()).select(
                "zone_id", "track_id", "hour_ts", F.col("enters").alias("e_n"), none.alias("e_off"), F.col("exits").alias("x_n"), none.alias("x_off")
            )
        )
        per = per.groupBy("zone_id", "track_id", "hour_ts").agg(*(F.sum(c).alias(c) for c in ("e_n", "e_off", "x_n", "x_off")))
    track = Window.partitionBy("zone_id", "track_id")
    w = track.orderBy("hour_ts")
    per = per.select(
        "*",
        F.sum("e_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n_e"),
        (F.sum("x_n").over(track) - F.coalesce(F.sum("x_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("n_x"),
        F.lead("hour_ts").over(w).alias("next_hour"),
    )
    hour = F.lit(float(MICROS_PER_HOUR))
    n_e = F.col("n_e").cast("double")
    n_x = F.col("n_x").cast("double")
    later_x = (F.col("n_x") - F.col("x_n")).cast("double")
    sx = F.col("x_off") + hour * later_x
    quiet = n_e * later_x
    has_gap = (quiet > 0) & F.col("next_hour").isNotNull() & (F.col("next_hour") > F.col("hour_ts") + _one_hour())
    zero = F.lit(0.0)
    parts = F.array(
        _contrib(F.col("hour_ts"), n_e * n_x, n_e * sx - n_x * F.col("e_off"), zero, zero),
        F.when(has_gap, _contrib(F.col("hour_ts") + _one_hour(), zero, zero, quiet, quiet * hour)),
        F.when(has_gap, _contrib(F.col("next_hour"), zero, zero, -quiet, -quiet * hour)),
    )
    contrib = per.select("zone_id", F.explode(parts).alias("c")).where(F.col("c").isNotNull()).select("zone_id", "c.*")
    return _realise(contrib, zone_keys, lo, hi)


def visits(events: DataFrame) -> DataFrame:
    """Consecutive enter-then-exit rows of one zone and track.

    Rows of a (zone, track) are ordered by ts, then id; an exact 'enter'
    followed directly by an exact 'exit' is one visit.
    """
    rows = zoned(events).where(F.col("track_id").isNotNull()).select(
        "zone_id", "track_id", "id", "event", "ts", "dwell_seconds"
    )
    nxt = next_row_values(rows, ["zone_id", "track_id"], ["id", "event", "ts", "dwell_seconds"])
    return nxt.where(is_enter() & is_exit(F.col("next_event"))).select(
        "zone_id", "track_id", F.col("id").alias("enter_id"), F.col("next_id").alias("exit_id"),
        F.col("ts").alias("enter_ts"), F.col("next_ts").alias("exit_ts"),
        F.col("next_dwell_seconds").alias("reported_dwell_seconds"),
    )


def _corrected_pair_sums(
    events: DataFrame, zone_keys: DataFrame, tz: str, lo: Column, hi: Column, outside: DataFrame | None = None
) -> DataFrame:
    """Visit count and summed clipped length per (zone, hour), corrected rule.

    A visit gives its partial first and last hours exactly; the full hours
    between them are a difference-array step.
    """
    v = visits(events).select(
        "zone_id", "enter_ts", "exit_ts",
        hour_start_utc(F.col("enter_ts"), tz).alias("h_in"),
        hour_start_utc(F.col("exit_ts"), tz).alias("h_out"),
    )
    one, zero = F.lit(1.0), F.lit(0.0)
    hour = F.lit(float(MICROS_PER_HOUR))
    same = F.col("h_in") == F.col("h_out")
    first_len = F.when(same, F.unix_micros("exit_ts") - F.unix_micros("enter_ts")).otherwise(
        F.unix_micros("h_in") + F.lit(MICROS_PER_HOUR) - F.unix_micros("enter_ts")
    ).cast("double")
    last_len = (F.unix_micros("exit_ts") - F.unix_micros("h_out")).cast("double")
    long_visit = F.col("h_out") > F.col("h_in") + _one_hour()
    parts = F.array(
        _contrib(F.col("h_in"), one, first_len, zero, zero),
        F.when(~same, _contrib(F.col("h_out"), one, last_len, zero, zero)),
        F.when(long_visit, _contrib(F.col("h_in") + _one_hour(), zero, zero, one, hour)),
        F.when(long_visit, _contrib(F.col("h_out"), zero, zero, -one, -hour)),
    )
    contrib = v.select("zone_id", F.explode(parts).alias("c")).where(F.col("c").isNotNull()).select("zone_id", "c.*")
    return _realise(contrib, zone_keys, lo, hi)


def _mean_dwell(
    events: DataFrame, zone_keys: DataFrame, tz: str, semantics: str, lo: Column, hi: Column, outside: DataFrame | None = None
) -> DataFrame:
    """Mean clipped dwell of the given zones in the hours from lo to hi."""
    sums = (_all_pair_sums if semantics == CLASSIC else _corrected_pair_sums)(events, zone_keys, tz, lo, hi, outside)
    return sums.select(
        "zone_id", F.col("hour_ts").alias("ts"), "pairs",
        (F.col("total_micros") / F.col("pairs") / F.lit(float(MICROS_PER_SECOND))).alias("avg_dwell_seconds"),
    )


def hourly_dwell(events: DataFrame, tz: str = DEFAULT_TZ, semantics: str = CLASSIC, start=None, end=None) -> DataFrame:
    """Mean clipped dwell per zone and hour with at least one pair.

    classic: all pairs of an enter before the hour's end and an exit at or
    after its start, same zone and track (cross-visit and negative pairs
    included).  corrected: an enter pairs only with the row right after it,
    when that row is an exit.  The stored dwell_seconds plays no part.
    """
    _check_semantics(semantics)
    lo, hi = resolve_hours(events, tz, start, end)
    return _mean_dwell(events, zoned(events).select("zone_id"), tz, semantics, lo, hi)


# ---------------------------------------------------------------------------
# The hourly table


HOURLY_COLUMNS = [
    "ts", "hour_local", "zone_id", "avg_occupancy", "max_occupancy", "avg_dwell_seconds", "total_entries",
]


def hourly_metrics(
    events: DataFrame,
    zones: DataFrame,
    tz: str = DEFAULT_TZ,
    semantics: str = CLASSIC,
    start=None,
    end=None,
    outside: DataFrame | None = None,
) -> DataFrame:
    """One row per configured zone and local hour.

    Hours run from that of the earliest to that of the latest event, or over
    [start, end) when given.  classic: the mean ignores the stretch before
    the first event of the hour, the peak ignores the opening level, dwell is
    the mean of all enter/exit pairs.  corrected: the opening level counts
    until the first event, the peak includes it, dwell pairs only
    consecutive enter/exit rows.  Hours without events report the opening
    level for both mean and peak; dwell and entries fall back to 0.

    `outside` stands in for events of other hours that `events` leaves out:
    zone_id, track_id, hour_ts and the net change, enters and exits of each.
    Only the classic rules can do with such sums.
    """
    _check_semantics(semantics)
    if outside is not None and semantics != CLASSIC:
        raise ValueError("the corrected rules need the events of all hours")
    lo, hi = resolve_hours(events, tz, start, end)
    spine = _spine_with_opening(events, zones.select("zone_id"), lo, hi, tz, outside)
    in_range = events.where((F.col("ts") >= lo) & (F.col("ts") < hi + _one_hour()))
    stats = _changes_within_hours(in_range, tz)
    dwell = _mean_dwell(events, zones.select("zone_id"), tz, semantics, lo, hi, outside).select(
        "zone_id", F.col("ts").alias("hour_ts"), "avg_dwell_seconds"
    )
    joined = spine.join(stats, ["zone_id", "hour_ts"], "left").join(dwell, ["zone_id", "hour_ts"], "left")
    has_events = F.col("highest_change").isNotNull()
    opening = F.col("opening")
    area = opening * (F.lit(MICROS_PER_HOUR) - F.col("first_offset")) + F.col("change_micros")
    peak = opening + F.col("highest_change")
    if semantics == CORRECTED:
        area = area + opening * F.col("first_offset")
        peak = F.greatest(opening, peak)
    avg = F.when(has_events, area / F.lit(float(MICROS_PER_HOUR))).otherwise(opening.cast("double"))
    return joined.select(
        F.col("hour_ts").alias("ts"),
        local_hour(F.col("hour_ts"), tz).alias("hour_local"),
        "zone_id",
        avg.cast("double").alias("avg_occupancy"),
        F.when(has_events, peak).otherwise(opening).cast("long").alias("max_occupancy"),
        F.coalesce(F.col("avg_dwell_seconds"), F.lit(0.0)).alias("avg_dwell_seconds"),
        F.col("entries").alias("total_entries"),
    )


def tenant_hourly_metrics(events: DataFrame, zones: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly metrics summed per tenant, and the peak of the tenant as a whole (store_peak).

    A row counts for the tenant of its zone.  Zones peak at different moments, so store_peak comes from the
    level of all the tenant's zones together.
    """
    lo, hi = hour_bounds(events, tz)
    end = hi + _one_hour()
    summed = hourly_metrics(events, zones, tz, CLASSIC, lo, end).join(zones.select("zone_id", "tenant_id"), "zone_id")
    summed = summed.groupBy("tenant_id", "ts", "hour_local").agg(
        F.sum("avg_occupancy").alias("avg_occupancy"),
        F.sum("max_occupancy").alias("summed_peaks"),
        F.sum("total_entries").alias("total_entries"),
    )
    owners = zones.select("zone_id", F.col("tenant_id").alias("owner"))
    by_tenant = events.select("zone_id", "event", "ts").join(owners, "zone_id").select(F.col("owner").alias("zone_id"), "event", "ts")
    tenants = owners.select(F.col("owner").alias("zone_id")).distinct()
    levels = _spine_with_opening(by_tenant, tenants, lo, hi, tz).join(_changes_within_hours(by_tenant, tz), ["zone_id", "hour_ts"], "left")
    peaks = levels.select(
        F.col("zone_id").alias("tenant_id"), F.col("hour_ts").alias("ts"),
        (F.col("opening") + F.coalesce("highest_change", F.lit(0))).alias("store_peak"),
    )
    return summed.join(peaks, ["tenant_id", "ts"]).select(
        "tenant_id", "ts", "hour_local", "avg_occupancy", "summed_peaks", "store_peak", "total_entries"
    )


def minute_stats(events: DataFrame) -> DataFrame:
    """Mean epoch time (seconds) of the events of each tenant, camera, zone
    and UTC minute.  Nulls form their own groups.  The mean offset from the
    minute start is added back to keep microsecond precision."""
    bucket = F.date_trunc("minute", F.col("ts"))
    offset = F.unix_micros(F.col("ts")) - F.unix_micros(bucket)
    return (
        events.withColumn("bucket", bucket)
        .groupBy("tenant_id", "camera_id", "zone_id", "bucket")
        .agg(F.avg(offset).alias("mean_offset"))
        .select(
            "tenant_id", "camera_id", "zone_id", "bucket",
            (F.unix_seconds(F.col("bucket")).cast("double") + F.col("mean_offset") / F.lit(float(MICROS_PER_SECOND))).alias("avg_ts"),
        )
    )
