"""Enter and exit events from frames and boxes that arrive as streams, in any order.

Spark's state store holds, for each camera, the frames and boxes of the last while in order of time.  New rows are put
in place and the camera's visits worked out again, so a late frame can split a visit or move its end.  Only the events
that this adds or withdraws are written.  What lies further back than rows may be late is settled: it is forgotten but
for the visits that were open then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from zoneflow.functions import geometry
from zoneflow.operators.frames import PERSON_CLASS
from zoneflow.operators.visits import DWELL_FLAG, ENTER, EXIT
from zoneflow.shipping import ship_by_value
from zoneflow.streaming.feed import state_store

EVENT_COLUMNS = ["tenant_id", "camera_id", "zone_id", "track_id", "event", "ts", "dwell_seconds"]
#: Stands for a row that came too late to count.
TOO_LATE = "too_late"
CHANGE_COLUMNS = "camera_id long, zone_id long, track_id long, event string, ts timestamp, entered timestamp, change int"

#: A box has a row for each zone that holds its centre, and one with NOWHERE.
BOX = np.dtype([("ts", "i8"), ("track", "i8"), ("box", "i8"), ("zone", "i8")])
#: A change of a zone's visits at `ts`; it is an enter if the visit began then.
EVENT = np.dtype([("ts", "i8"), ("zone", "i8"), ("track", "i8"), ("entered", "i8")])
NOWHERE = np.iinfo(np.int64).min


def union_inputs(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """One stream of frame times and of people's boxes with their track and centre."""
    people = detections.where((F.col("class_id") == PERSON_CLASS) & F.col("track_id").isNotNull())
    cx, cy = geometry.box_center(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    boxes = people.select("camera_id", "ts", "track_id", "box_index", cx.alias("cx"), cy.alias("cy"))
    return frames.select("camera_id", "ts").unionByName(boxes, allowMissingColumns=True)


def visits_inside(frames: np.ndarray, boxes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """First and last frame number of every visit, with its zone, track and time of entering.

    `before` holds the visits that were open at the first frame when everything up to it was settled.
    """
    boxes = np.unique(boxes)
    last_of_track = np.append((boxes["ts"][1:] != boxes["ts"][:-1]) | (boxes["track"][1:] != boxes["track"][:-1]), True)
    ends = np.flatnonzero(last_of_track)
    chosen = boxes["box"][ends[np.searchsorted(ends, np.arange(len(boxes)))]] if len(boxes) else boxes["box"]
    at = np.searchsorted(frames, boxes["ts"])
    filmed = frames[np.minimum(at, len(frames) - 1)] == boxes["ts"] if len(frames) else np.zeros(len(boxes), bool)
    inside = np.flatnonzero((boxes["zone"] != NOWHERE) & (boxes["box"] == chosen) & filmed)
    frame = np.concatenate([np.zeros(len(before), np.int64), at[inside]])
    zone, track = (np.concatenate([before[name], boxes[name][inside]]) for name in ("zone", "track"))
    entered = np.concatenate([before["entered"], boxes["ts"][inside]])
    order = np.lexsort((frame, track, zone))
    frame, zone, track, entered = (values[order] for values in (frame, zone, track, entered))
    goes_on = (zone[1:] == zone[:-1]) & (track[1:] == track[:-1]) & (frame[1:] == frame[:-1] + 1)
    first, last = np.flatnonzero(np.append(True, ~goes_on)[: len(frame)]), np.flatnonzero(np.append(~goes_on, True)[: len(frame)])
    kinds = [("first", "i8"), ("last", "i8"), ("zone", "i8"), ("track", "i8"), ("entered", "i8")]
    return np.rec.fromarrays([frame[first], frame[last], zone[first], track[first], entered[first]], dtype=kinds)


def events_of_visits(frames: np.ndarray, visits: np.ndarray, settled: bool) -> np.ndarray:
    """Enters and exits after the settled time; a visit that is open at the last frame has no exit yet."""
    entering = visits[visits["first"] > 0] if settled else visits
    leaving = visits[visits["last"] < len(frames) - 1]
    events = np.zeros(len(entering) + len(leaving), EVENT)
    for part, ts, own in ((events[: len(entering)], entering["entered"], entering), (events[len(entering) :], frames[leaving["last"] + 1], leaving)):
        part["ts"], part["zone"], part["track"], part["entered"] = ts, own["zone"], own["track"], own["entered"]
    return events


class CameraVisits(StatefulProcessor):
    """Keeps the recent frames, boxes and events of one camera, and the visits open where they begin."""

    def __init__(self, late_micros: int):
        self.late_micros = late_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("camera", "frames binary, boxes binary, events binary, before binary, settled boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        kept = self.kept.get() if self.kept.exists() else (b"", b"", b"", b"", False)
        frames, boxes, events, before = (np.frombuffer(data, kind) for data, kind in zip(kept, (np.int64, BOX, EVENT, EVENT), strict=False))
        settled = kept[4]
        for batch in rows:
            late = batch["ts"] <= frames[0] if settled else np.zeros(len(batch), bool)
            if late.any():
                times = batch["ts"][late & batch["zone_id"].isna()]
                yield changes_frame(key[0], np.array([(ts, 0, 0, ts) for ts in times], EVENT), 1).assign(event=TOO_LATE)
                batch = batch[~late]
            is_box = batch["track_id"].notna()
            frames = np.append(frames, batch["ts"][~is_box].to_numpy(np.int64))
            people = batch[is_box]
            added = np.zeros(len(people), BOX)
            for name, column in (("ts", "ts"), ("track", "track_id"), ("box", "box_index"), ("zone", "zone_id")):
                added[name] = people[column].fillna(NOWHERE) if people[column].isna().any() else people[column]
            boxes = np.append(boxes, added)
        frames = np.unique(frames)
        visits = visits_inside(frames, boxes, before)
        now = events_of_visits(frames, visits, settled)
        old, new = ({row.tobytes() for row in rows} for rows in (events, now))
        yield changes_frame(key[0], now[[row.tobytes() not in old for row in now]], 1)
        yield changes_frame(key[0], events[[row.tobytes() not in new for row in events]], -1)
        first = int(np.searchsorted(frames, frames[-1] - self.late_micros, "right")) - 1 if len(frames) else -1
        if first > 0 or first == 0 and not settled:
            still_open = visits[(visits["first"] <= first) & (visits["last"] >= first)]
            before = np.zeros(len(still_open), EVENT)
            for name in ("zone", "track", "entered"):
                before[name] = still_open[name]
            frames, settled = frames[first:], True
            boxes, now = boxes[boxes["ts"] > frames[0]], now[now["ts"] > frames[0]]
        self.kept.update((frames.tobytes(), boxes.tobytes(), now.tobytes(), before.tobytes(), settled))


def changes_frame(camera: int, events: np.ndarray, change: int) -> pd.DataFrame:
    ts, entered = (pd.to_datetime(events[name], unit="us", utc=True) for name in ("ts", "entered"))
    kinds = np.where(events["ts"] == events["entered"], ENTER, EXIT)
    return pd.DataFrame(
        {"camera_id": camera, "zone_id": events["zone"], "track_id": events["track"], "event": kinds, "ts": ts, "entered": entered, "change": change}
    )


def located(inputs: DataFrame, cameras: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of configured cameras; boxes once for every zone that holds their centre and once without one."""
    areas = zones.where("polygon is not null and size(polygon) >= 3").groupBy("camera_id").agg(F.collect_list(F.struct("zone_id", "polygon")).alias("areas"))
    known = cameras.select("camera_id").join(areas, "camera_id", "left")
    holds = F.filter("areas", lambda area: geometry.point_in_polygon(F.col("cx"), F.col("cy"), area["polygon"]))
    nowhere = F.array(F.lit(None).cast("long"))
    found = F.when(F.col("track_id").isNotNull(), F.transform(holds, lambda area: area["zone_id"]))
    return inputs.join(known, "camera_id").select(
        "camera_id", F.unix_micros("ts").alias("ts"), "track_id", "box_index",
        F.explode(F.concat(nowhere, F.coalesce(found, F.array().cast("array<long>")))).alias("zone_id"),
    )


def start_transitions(
    inputs: DataFrame, cameras: DataFrame, zones: DataFrame, events_dir: str, checkpoint_dir: str,
    late_minutes: int = 60, trigger: dict | None = None,
) -> StreamingQuery:
    """Start writing the events of `union_inputs(frames, detections)` below `events_dir`, one folder per micro-batch.

    Frames and boxes may be up to `late_minutes` older than their camera's newest frame; more memory is needed the
    longer this is.  Older ones change nothing and are listed by `read_too_late`.
    """
    changes = located(inputs, cameras, zones).groupBy("camera_id").transformWithStateInPandas(
        CameraVisits(late_minutes * 60_000_000), outputStructType=CHANGE_COLUMNS, outputMode="Update", timeMode="None"
    )
    flagged = zones.select("zone_id", F.array_contains("metrics", DWELL_FLAG).alias("flagged"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dwell = (F.unix_micros("ts") - F.unix_micros("entered")) / 1_000_000.0
        rows = batch.join(cameras.select("camera_id", "tenant_id"), "camera_id").join(flagged, "zone_id", "left")
        rows = rows.withColumn("dwell_seconds", F.when(F.col("flagged") & (F.col("event") == EXIT), dwell))
        rows.select(*EVENT_COLUMNS, "change").write.mode("overwrite").parquet(f"{events_dir}/batch_id={batch_id}")

    with state_store(inputs.sparkSession):
        query = changes.writeStream.foreachBatch(write_batch).outputMode("update")
        return query.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()


def read_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """The events that still hold."""
    written = spark.read.parquet(events_dir).where(F.col("event") != TOO_LATE)
    return written.groupBy(*EVENT_COLUMNS).agg(F.sum("change").alias("held")).where("held > 0").drop("held")


def read_too_late(spark: SparkSession, events_dir: str) -> DataFrame:
    """camera_id and ts of frames and boxes that came after their time was settled."""
    return spark.read.parquet(events_dir).where(F.col("event") == TOO_LATE).select("camera_id", "ts")


ship_by_value(__name__)
