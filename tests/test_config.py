"""Config sync against a plain-Python replay of the snapshots."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from zoneflow.plans import config as jobs
from zoneflow.sources.config import snapshot_status, with_settings_then, zone_config_history
from zoneflow.sources.tables import table_path

ABSENT = object()


def _load(tables_dir, name):
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def _replay(tables_dir):
    """Apply snapshots in order with Python dictionaries."""
    snaps = sorted(_load(tables_dir, "config_snapshots"), key=lambda r: (r["synced_at"], r["snapshot_id"]))
    cameras = {r["camera_id"]: dict(r) for r in _load(tables_dir, "cameras")}
    zones = {r["zone_id"]: dict(r) for r in _load(tables_dir, "zones")}
    rules = {}
    for r in _load(tables_dir, "zone_thresholds"):
        rules.setdefault(r["zone_id"], []).append((r["zone_id"], r["metric"], r["threshold"], r["level"]))
    status = {}
    for s in snaps:
        try:
            body = json.loads(s["body"])
        except ValueError:
            status[s["snapshot_id"]] = (False, "invalid_json", None, None)
            continue
        zone_entries = []
        for t in body.get("tenants") or []:
            for c in t.get("cameras") or []:
                for z in c.get("zones") or []:
                    zone_entries.append((t, c, z))
        n_th = sum(len(z.get("thresholds") or []) for _, _, z in zone_entries)
        bad = False
        for _, _, z in zone_entries:
            ms = [x.get("metric") for x in z.get("thresholds") or []]
            if None in ms or len(set(ms)) < len(ms):
                bad = True
        if bad:
            status[s["snapshot_id"]] = (False, "bad_threshold", len(zone_entries), n_th)
            continue
        status[s["snapshot_id"]] = (True, None, len(zone_entries), n_th)
        for t in body.get("tenants") or []:
            for c in t.get("cameras") or []:
                old = cameras.get(c["id"])
                cameras[c["id"]] = {
                    "camera_id": c["id"], "tenant_id": t["id"], "name": c.get("name"), "location": c.get("location"),
                    "rtsp_url": c.get("rtsp_url"), "fps": c["fps"] if "fps" in c else 30,
                    "created_at": old["created_at"] if old else s["synced_at"],
                }
                for z in c.get("zones") or []:
                    old = zones.get(z["id"])
                    zones[z["id"]] = {
                        "zone_id": z["id"], "tenant_id": t["id"], "camera_id": c["id"], "name": z.get("name"),
                        "metrics": z["metrics"] if "metrics" in z else [],
                        "polygon": None if z.get("polygon") is None else [{"x": p[0], "y": p[1]} for p in z["polygon"]],
                        "ghost_timeout_minutes": z["ghost_timeout_minutes"] if "ghost_timeout_minutes" in z else 60,
                        "created_at": old["created_at"] if old else s["synced_at"],
                    }
                    rules[z["id"]] = [
                        (z["id"], x.get("metric"), x.get("threshold"), x.get("level")) for x in z.get("thresholds") or []
                    ]
    return status, cameras, zones, rules


def _norm(rows, cols):
    def conv(v):
        if isinstance(v, list):
            return tuple(conv(x) for x in v)
        if isinstance(v, dict):
            return tuple(conv(x) for x in v.values())
        if hasattr(v, "asDict"):
            return tuple(conv(x) for x in v.asDict().values())
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(conv(r[c]) for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_sync_matches_replay(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    status, cameras, zones, rules = _replay(tables_dir)

    got = {r.snapshot_id: (r.applied, r.reason, r.zones, r.thresholds) for r in jobs.config_sync(spark, tables_dir).collect()}
    assert got == status

    cam_cols = ["camera_id", "tenant_id", "name", "location", "rtsp_url", "fps", "created_at"]
    got_c = [r.asDict() for r in jobs.upsert_cameras(spark, tables_dir).collect()]
    assert _norm(got_c, cam_cols) == _norm(list(cameras.values()), cam_cols)

    zone_cols = ["zone_id", "tenant_id", "camera_id", "name", "metrics", "polygon", "ghost_timeout_minutes", "created_at"]
    got_z = [r.asDict() for r in jobs.upsert_zones(spark, tables_dir).collect()]
    assert _norm(got_z, zone_cols) == _norm(list(zones.values()), zone_cols)

    got_r = sorted((tuple(r) for r in jobs.replace_thresholds(spark, tables_dir).collect()), key=repr)
    want_r = sorted((x for v in rules.values() for x in v), key=repr)
    assert got_r == want_r


def test_flatten_counts_entries(spark, odd):
    zones = jobs.flatten_config_zones(spark, odd).collect()
    ths = jobs.flatten_config_thresholds(spark, odd).collect()
    status, _, _, _ = _replay(odd)
    parsed = [s for s in status.values() if s[2] is not None]
    assert len(zones) == sum(s[2] for s in parsed)
    assert len(ths) == sum(s[3] for s in parsed)
    per_snapshot = {}
    for z in zones:
        per_snapshot.setdefault(z.snapshot_id, []).append(z.ordinal)
    for ords in per_snapshot.values():
        assert sorted(ords) == list(range(1, len(ords) + 1))


def made_snapshots(spark, bodies):
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(number, start + dt.timedelta(hours=hour), body) for number, (hour, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "snapshot_id long, synced_at timestamp, body string")


def zone_body(**settings):
    return json.dumps({"tenants": [{"id": 1, "name": "shop", "cameras": [{"id": 2, "name": "door", "zones": [{"id": 3, **settings}]}]}]})


def test_text_after_the_json_value_is_refused(spark):
    good = zone_body(name="a")
    snapshots = made_snapshots(spark, [(0, good), (1, good + " trailing"), (2, good + "{}"), (3, f" {good}\n"), (4, good + "]")])
    assert [r["reason"] for r in snapshot_status(snapshots).orderBy("snapshot_id").collect()] == [None, "invalid_json", "invalid_json", None, "invalid_json"]


def test_history_judges_events_by_the_settings_then(spark):
    bodies = [(0, zone_body(name="a")), (1, zone_body(name="a")), (2, zone_body(name="b")), (2, zone_body(name="B", polygon=[[0, 0], [1, 2]])), (3, "{"), (4, zone_body())]
    history = zone_config_history(made_snapshots(spark, bodies)).checkpoint()
    found = [(r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["name"], r["ghost_timeout_minutes"]) for r in history.orderBy("valid_from").collect()]
    first = made_snapshots(spark, bodies).first()["synced_at"].hour
    assert [(one - first, two and two - first, *rest) for one, two, *rest in found] == [(0, 2, "a", 60), (2, 4, "B", 60), (4, None, None, 60)]
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(k, 3, start + dt.timedelta(hours=k - 0.5)) for k in range(6)] + [(9, 4, start)], "id long, zone_id long, ts timestamp")
    names = {r["id"]: r["settings"] and r["settings"]["name"] for r in with_settings_then(events, history).collect()}
    assert names == {0: None, 1: "a", 2: "a", 3: "B", 4: "B", 5: None, 9: None}


def test_last_versions_are_the_synced_zones(spark, odd):
    history = jobs.zone_config_history(spark, odd).checkpoint()
    last = history.where("valid_to is null").drop("valid_from", "valid_to")
    synced = jobs.upsert_zones(spark, odd).join(last.select("zone_id"), "zone_id", "left_semi").select(last.columns)
    assert last.count() == history.select("zone_id").distinct().count() > 0
    assert sorted(map(str, last.collect())) == sorted(map(str, synced.collect()))
