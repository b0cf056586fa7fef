"""Worked cases derived by hand, on small rows built by each test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from zoneflow.functions import timeutil
from zoneflow.operators import frames, live, rollups, visits

UTC = dt.timezone.utc
EVENT_SCHEMA = "id long, tenant_id long, camera_id long, zone_id long, track_id long, event string, ts timestamp, dwell_seconds double"
ZONE_SCHEMA = (
    "zone_id long, tenant_id long, camera_id long, name string, metrics array<string>, "
    "polygon array<struct<x:double,y:double>>, ghost_timeout_minutes int, created_at timestamp"
)


def at(hh, mm, ss=0, day=1):
    return dt.datetime(2024, 1, day, hh, mm, ss, tzinfo=UTC)


def events_df(spark, rows):
    """rows: (zone, track, event, ts[, dwell])."""
    out = []
    for i, r in enumerate(rows, start=1):
        zone, track, event, ts = r[:4]
        dwell = r[4] if len(r) > 4 else None
        out.append((i, 1, 1, zone, track, event, ts, dwell))
    return spark.createDataFrame(out, EVENT_SCHEMA)


def zones_df(spark, specs):
    """specs: (zone_id, timeout, metrics, polygon)."""
    rows = [(z, 1, 1, f"Z{z}", m, p, t, at(0, 0)) for z, t, m, p in specs]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


SQUARE = [{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0}, {"x": 0.0, "y": 10.0}]


def test_transitions_square(spark):
    cam = spark.createDataFrame([(1, 1, "cam")], "camera_id long, tenant_id long, name string")
    frame_rows = [(1, at(12, 0, s), bytearray(b"x")) for s in range(7)]
    frames_df = spark.createDataFrame(frame_rows, "camera_id long, ts timestamp, frame binary")
    centres = {0: (-1, 5), 1: (5, 5), 2: (6, 5), 3: (10, 5), 4: (5, 5), 6: (5, 5)}
    det = [(1, at(12, 0, s), 0, 0, 0.9, 7, x - 2.0, y - 4.0, x + 2.0, y + 4.0) for s, (x, y) in centres.items()]
    det_df = spark.createDataFrame(det, "camera_id long, ts timestamp, box_index int, class_id int, score double, track_id long, x1 double, y1 double, x2 double, y2 double")
    zones = zones_df(spark, [(1, 60, ["dwell"], SQUARE)])
    membership = frames.zone_membership(frames.tracked_people(det_df), zones)
    got = sorted(
        (r.event, r.ts.second, r.dwell_seconds)
        for r in visits.zone_transitions(membership, frames_df, cam, zones).collect()
    )
    assert got == sorted([("enter", 1, None), ("exit", 3, 2.0), ("enter", 4, None), ("exit", 5, 1.0), ("enter", 6, None)])


def test_point_in_polygon_boundaries(spark):
    concave = [{"x": 40.0, "y": 40.0}, {"x": 600.0, "y": 40.0}, {"x": 600.0, "y": 180.0}, {"x": 320.0, "y": 180.0},
               {"x": 320.0, "y": 330.0}, {"x": 40.0, "y": 330.0}]
    points = [(100.0, 100.0, True), (500.0, 300.0, False), (40.0, 100.0, False), (600.0, 40.0, False),
              (320.0, 250.0, False), (319.9, 250.0, True), (500.0, 180.0, False), (500.0, 179.0, True)]
    df = spark.createDataFrame([(x, y) for x, y, _ in points], "x double, y double").withColumn(
        "poly", F.array(*[F.struct(F.lit(p["x"]).alias("x"), F.lit(p["y"]).alias("y")) for p in concave])
    )
    from zoneflow.functions.geometry import point_in_polygon

    got = [r.inside for r in df.select(point_in_polygon(F.col("x"), F.col("y"), F.col("poly")).alias("inside")).collect()]
    assert got == [p[2] for p in points]


HOURLY_EVENTS = [
    (1, 1, "enter", at(14, 50)), (1, 2, "enter", at(15, 10)), (1, 1, "exit", at(15, 20)),
    (1, 2, "exit", at(15, 25)), (1, 2, "enter", at(15, 40)), (1, 2, "exit", at(16, 10)),
    (2, 1, "enter", at(14, 0)), (2, 2, "enter", at(14, 30)), (2, 1, "exit", at(15, 30)),
    (3, 1, "enter", at(13, 0)),
    (5, 1, "exit", at(15, 15)),
    (6, 1, "enter", at(15, 0)), (6, 2, "enter", at(15, 30)), (6, 1, "exit", at(15, 30)),
]

CLASSIC = {1: (0.75, 2, 1080.0, 2), 2: (0.5, 1, 1800.0, 0), 3: (1.0, 1, 0.0, 0), 4: (0.0, 0, 0.0, 0),
             5: (-0.75, -1, 0.0, 0), 6: (1.0, 1, 1800.0, 2)}
CORRECTED = {1: (0.916667, 2, 1100.0, 2), 2: (1.5, 2, 1800.0, 0), 3: (1.0, 1, 0.0, 0), 4: (0.0, 0, 0.0, 0),
             5: (-0.75, 0, 0.0, 0), 6: (1.0, 1, 1800.0, 2)}


@pytest.mark.parametrize("semantics,expected", [("classic", CLASSIC), ("corrected", CORRECTED)])
def test_hourly_case(spark, semantics, expected):
    ev = events_df(spark, HOURLY_EVENTS)
    zones = zones_df(spark, [(z, 60, [], SQUARE) for z in range(1, 7)])
    rows = rollups.hourly_metrics(ev, zones, "America/Guayaquil", semantics).where(F.col("ts") == F.lit(at(15, 0))).collect()
    got = {r.zone_id: (round(r.avg_occupancy, 6), r.max_occupancy, r.avg_dwell_seconds, r.total_entries) for r in rows}
    assert got == expected
    local = {r.hour_local for r in rows}
    assert local == {dt.datetime(2024, 1, 1, 10, 0)}


def test_live_case(spark):
    ev = events_df(spark, [
        (1, 1, "enter", at(11, 0)), (1, 2, "enter", at(11, 50)), (1, 3, "enter", at(11, 45)), (1, 3, "exit", at(11, 58)),
        (2, 1, "enter", at(11, 55)), (2, 2, "enter", at(11, 56)), (2, 2, "exit", at(11, 57), 60.0),
        (2, 3, "enter", at(11, 56)), (2, 3, "exit", at(11, 58), 120.0), (2, 4, "enter", at(11, 50)),
        (2, 4, "exit", at(11, 55), 300.0),
        (9, 1, "enter", at(11, 59)),
    ])
    zones = zones_df(spark, [(1, 90, [], SQUARE), (2, 5, ["dwell"], SQUARE)])
    as_of = at(12, 0)
    a1 = {r.zone_id: r.occupancy for r in live.live_occupancy(ev, zones, as_of).collect()}
    a2 = {r.zone_id: r.occupancy for r in live.live_occupancy_fixed(ev, as_of).collect()}
    a3 = {r.zone_id: r.avg_dwell_seconds_5m for r in live.recent_dwell(ev, as_of).collect()}
    assert a1 == {1: 2}
    assert a2 == {1: 1, 2: 1, 9: 1}
    assert a3 == {2: 90.0}
    snap = {r.zone_id: (r.occupancy, r.avg_dwell_seconds_5m) for r in live.zone_snapshot(ev, zones, as_of).collect()}
    assert snap == {1: (2, None), 2: (None, 90.0)}
    msg = live.snapshot_json(live.zone_snapshot(ev, zones, as_of), as_of).first().value
    import json

    assert json.loads(msg) == {"timestamp": "2024-01-01T12:00:00Z", "zones": {"1": {"occupancy": 2}, "2": {"avg_dwell_seconds_5m": 90.0}}}


def test_ties_go_to_higher_id_and_future_rows_are_ignored(spark):
    ev = events_df(spark, [(1, 1, "exit", at(11, 0)), (1, 1, "enter", at(11, 0)), (1, 2, "enter", at(11, 0)), (1, 2, "exit", at(12, 30))])
    last = {r.track_id: (r.event, r.id) for r in live.last_event_per_track(ev, at(12, 0)).collect()}
    assert last == {1: ("enter", 2), 2: ("enter", 3)}


def test_report_week(spark):
    df = spark.createDataFrame([(at(15, 0, day=8),), (at(15, 0, day=13),), (at(15, 0, day=14),)], "t timestamp")
    got = [tuple(r.w) for r in df.select(timeutil.report_week(F.col("t")).alias("w")).collect()]
    d = dt.date
    assert got == [(d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 8), d(2024, 1, 15))]


def _brute_pairs(rows, start, end):
    """All-pairs classic dwell for one hour, by brute force."""
    lens = []
    for z1, t1, e1, a in rows:
        for z2, t2, e2, b in rows:
            if z1 == z2 and t1 == t2 and e1 == "enter" and e2 == "exit" and a < end and b >= start:
                lens.append((min(b, end) - max(a, start)).total_seconds())
    return lens


def _brute_visits(rows, start, end):
    lens = []
    keyed = {}
    for i, (z, t, e, ts) in enumerate(rows):
        keyed.setdefault((z, t), []).append((ts, i + 1, e))
    for (z, t), seq in keyed.items():
        seq.sort()
        for (a, _, e1), (b, _, e2) in zip(seq, seq[1:]):
            if e1 == "enter" and e2 == "exit" and a < end and b >= start:
                lens.append((min(b, end) - max(a, start)).total_seconds())
    return lens


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_join_free_dwell_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(120):
        ts = at(0, 0) + dt.timedelta(seconds=rng.randrange(0, 14 * 3600))
        rows.append((rng.choice([1, 2]), rng.choice([1, 2, 3, None]), rng.choice(["enter", "exit", "exit ", None]), ts))
    ev = events_df(spark, rows)
    for semantics, brute in (("classic", _brute_pairs), ("corrected", _brute_visits)):
        got = {(r.zone_id, r.ts): (r.pairs, r.avg_dwell_seconds) for r in rollups.hourly_dwell(ev, "+00:00", semantics).collect()}
        want = {}
        for h in range(0, 14):
            start = at(h, 0)
            end = start + dt.timedelta(hours=1)
            for z in (1, 2):
                lens = brute([r for r in rows if r[0] == z and r[1] is not None], start, end)
                if lens:
                    want[(z, start.replace(tzinfo=None))] = (len(lens), sum(lens) / len(lens))
        assert got.keys() == want.keys(), semantics
        for k in want:
            assert got[k][0] == want[k][0]
            assert got[k][1] == pytest.approx(want[k][1], rel=1e-9, abs=1e-6)


def test_results_do_not_depend_on_partitioning(spark, small):
    from zoneflow.sources.tables import Tables

    t = Tables(spark, small)
    one = rollups.hourly_metrics(t.zone_events.coalesce(1), t.zones)
    many = rollups.hourly_metrics(t.zone_events.repartition(7, "track_id"), t.zones)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@pytest.mark.parametrize("semantics", ["classic", "corrected"])
def test_sub_range_run_equals_full_run(spark, small, semantics):
    from zoneflow.sources.tables import Tables

    t = Tables(spark, small)
    start = dt.datetime(2026, 3, 20, 17, 0, tzinfo=UTC)
    end = dt.datetime(2026, 3, 27, 3, 0, tzinfo=UTC)
    part = rollups.hourly_metrics(t.zone_events, t.zones, semantics=semantics, start=start, end=end)
    full = rollups.hourly_metrics(t.zone_events, t.zones, semantics=semantics).where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    )
    got = sorted(tuple(r) for r in part.collect())
    want = sorted(tuple(r) for r in full.collect())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[4] == b[4] and a[6] == b[6]
        assert a[3] == pytest.approx(b[3], rel=1e-9, abs=1e-9) and a[5] == pytest.approx(b[5], rel=1e-9, abs=1e-6)


def test_next_row_values_matches_plain_lead(spark):
    from pyspark.sql import Window

    from zoneflow.operators.events import next_row_values

    rng = random.Random(7)
    rows = []
    for i in range(400):
        # One hot key (no track id) spread over many days, plus a few small keys.
        track = None if i % 3 else rng.choice([1, 2])
        ts = at(0, 0) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 9))
        if i % 50 == 0 and rows:
            ts = rows[-1][3]
        rows.append((rng.choice([1, 2]), track, rng.choice(["enter", "exit"]), ts))
    ev = events_df(spark, rows).select("id", "zone_id", "track_id", "event", "ts")
    got = next_row_values(ev, ["zone_id", "track_id"], ["ts", "event"])
    w = Window.partitionBy("zone_id", "track_id").orderBy("ts", "id")
    want = ev.select("*", F.lead("ts").over(w).alias("next_ts"), F.lead("event").over(w).alias("next_event"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_visit_across_midnight_is_one_visit(spark):
    cam = spark.createDataFrame([(1, 1, "cam")], "camera_id long, tenant_id long, name string")
    base = dt.datetime(2024, 1, 1, 23, 59, 58, tzinfo=UTC)
    times = [base + dt.timedelta(seconds=s) for s in range(6)]
    frames_df = spark.createDataFrame([(1, t, bytearray(b"x")) for t in times], "camera_id long, ts timestamp, frame binary")
    inside = times[1:4]
    det = [(1, t, 0, 0, 0.9, 7, 3.0, 1.0, 7.0, 9.0) for t in inside]
    det_df = spark.createDataFrame(det, "camera_id long, ts timestamp, box_index int, class_id int, score double, track_id long, x1 double, y1 double, x2 double, y2 double")
    zones = zones_df(spark, [(1, 60, ["dwell"], SQUARE)])
    membership = frames.zone_membership(frames.tracked_people(det_df), zones)
    got = sorted((r.event, r.ts, r.dwell_seconds) for r in visits.zone_transitions(membership, frames_df, cam, zones).collect())
    naive = [t.replace(tzinfo=None) for t in times]
    assert got == [("enter", naive[1], None), ("exit", naive[4], 3.0)]


def test_hourly_upsert_law(spark, small, tmp_path):
    from zoneflow.plans.hourly import write_hourly
    from zoneflow.sources.tables import Tables

    t = Tables(spark, small)
    path = str(tmp_path / "hourly")
    part = rollups.hourly_metrics(t.zone_events, t.zones, start=dt.datetime(2026, 3, 20, 5, 0, tzinfo=UTC),
                                  end=dt.datetime(2026, 3, 22, 5, 0, tzinfo=UTC))
    full = rollups.hourly_metrics(t.zone_events, t.zones)
    write_hourly(spark, path, part)
    write_hourly(spark, path, full)
    once = write_hourly(spark, path, part).select(*rollups.HOURLY_COLUMNS)
    assert once.count() == full.count()
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
