"""Detection and tracking over stored frames.

`detect_objects` hands batches of frames to a caller-supplied detector, which is built once per task.

`assign_tracks` gives people persistent ids.  A Kalman filter predicts where each track's box moves, and the boxes of a
frame go to the tracks that they overlap at the least total cost: those with a high score first, then the others (the
two-stage association of Zhang et al., "ByteTrack", ECCV 2022).  A camera's day is cut into pieces that are tracked in
parallel.  Each piece begins a little before the last one ends, and tracks are joined by the boxes that both have.

Steps are counted in frames: a stream that stalls goes on where it stopped and then catches up, so times on arrival say
little about how far people walked between two frames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.timeutil import DEFAULT_TZ, local_wall_clock
from zoneflow.shipping import ship_by_value

BOX_FIELDS = "box_index int, class_id int, score double, x1 double, y1 double, x2 double, y2 double"
FRAME_BOXES_SCHEMA = f"camera_id long, ts timestamp, boxes array<struct<{BOX_FIELDS}>>"
DETECTION_COLUMNS = ["camera_id", "ts", "box_index", "class_id", "score", "x1", "y1", "x2", "y2"]
TRACKED_COLUMNS = ["camera_id", "ts", "box_index", "class_id", "score", "track_id", "x1", "y1", "x2", "y2"]
PIECE_SCHEMA = "camera_id long, ts timestamp, box_index int, local_day date, piece long, is_own boolean, track long"

#: How far a box is off, how far a new person may walk from frame to frame, and how much that may change, in heights of the box.
BOX_ERROR, FIRST_SPEED, ACCELERATION = 0.05, 0.1, 0.01
#: Tracks are numbered within their piece; the piece's number goes before.
TRACKS_PER_PIECE, PIECES_PER_DAY = 1_000_000, 10_000

# A detector maps the bytes of several frames to the boxes of each: (class_id, score, x1, y1, x2, y2).
Detector = Callable[[list[bytes]], list[list[tuple]]]


def detect_objects(
    frames: DataFrame, make_detector: Callable[[], Detector], batch_frames: int = 16, profile: ResourceProfile | None = None
) -> DataFrame:
    """One row per frame with the detector's boxes (possibly none); frames without an image have none.

    The detector gets up to `batch_frames` images at a time.  `profile` asks for executors with what it needs, such as
    GPUs, for this stage alone.
    """
    ship_by_value(__name__, getattr(make_detector, "__module__", ""))

    def boxes_of(found: list[tuple]) -> list[dict]:
        names = ("class_id", "score", "x1", "y1", "x2", "y2")
        return [{"box_index": number, **dict(zip(names, (int(box[0]), *map(float, box[1:])), strict=True))} for number, box in enumerate(found)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = make_detector()
        for batch in batches:
            boxes: list[list[dict]] = [[] for _ in range(len(batch))]
            filmed = np.flatnonzero(batch["frame"].notna())
            for start in range(0, len(filmed), batch_frames):
                some = filmed[start : start + batch_frames]
                for at, found in zip(some, detect([bytes(batch["frame"].iloc[k]) for k in some]), strict=True):
                    boxes[at] = boxes_of(found)
            yield pd.DataFrame({"camera_id": batch["camera_id"], "ts": batch["ts"], "boxes": boxes})

    return frames.select("camera_id", "ts", "frame").mapInPandas(run, FRAME_BOXES_SCHEMA, profile=profile)


def boxes_to_detections(frame_boxes: DataFrame) -> DataFrame:
    """One row per box (frames without boxes give none)."""
    return frame_boxes.select("camera_id", "ts", F.explode("boxes").alias("b")).select(
        "camera_id", "ts", "b.box_index", "b.class_id", "b.score", "b.x1", "b.y1", "b.x2", "b.y2"
    )


def iou_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Intersection over union of every box of `a` with every box of `b` (x1, y1, x2, y2)."""
    low, high = np.maximum(a[:, None, :2], b[None, :, :2]), np.minimum(a[:, None, 2:], b[None, :, 2:])
    shared = np.clip(high - low, 0, None).prod(2)
    areas = [np.clip(boxes[:, 2:] - boxes[:, :2], 0, None).prod(1) for boxes in (a, b)]
    union = areas[0][:, None] + areas[1][None, :] - shared
    return np.where(union > 0, shared / np.where(union > 0, union, 1), 0.0)


def least_cost(cost: np.ndarray) -> list[tuple[int, int]]:
    """The pairs (row, column) that use each row and column once at the least total cost.

    Rows are placed one by one along the cheapest chain of moves that frees a column (the Hungarian method).
    """
    if cost.shape[0] > cost.shape[1]:
        return [(row, column) for column, row in least_cost(cost.T)]
    rows, columns = cost.shape
    row_price, column_price, holder = np.zeros(rows), np.zeros(columns), np.full(columns, -1)
    for new in range(rows):
        distance, before, reached = np.full(columns, np.inf), np.full(columns, -1), np.zeros(columns, bool)
        row, column, so_far = new, -1, 0.0
        while row >= 0:
            step = so_far + cost[row] - row_price[row] - column_price
            closer = ~reached & (step < distance)
            distance[closer], before[closer] = step[closer], column
            column = int(np.where(reached, np.inf, distance).argmin())
            so_far, reached[column] = distance[column], True
            row = holder[column]
        passed = np.flatnonzero(reached & (holder >= 0))
        row_price[new] += so_far
        row_price[holder[passed]] += so_far - distance[passed]
        column_price[passed] -= so_far - distance[passed]
        while column >= 0:
            holder[column] = holder[before[column]] if before[column] >= 0 else new
            column = before[column]
    return [(int(holder[column]), int(column)) for column in np.flatnonzero(holder >= 0)]


def best_overlaps(overlap: np.ndarray, least: float) -> list[tuple[int, int]]:
    """As many pairs that overlap by `least` or more as possible, and of these the ones that overlap most."""
    allowed = overlap >= least
    rows, columns = np.flatnonzero(allowed.any(1)), np.flatnonzero(allowed.any(0))
    if not len(rows):
        return []
    part = allowed[np.ix_(rows, columns)]
    cost = np.where(part, 1 - overlap[np.ix_(rows, columns)], 1.0 + min(part.shape))
    return [(int(rows[row]), int(columns[column])) for row, column in least_cost(cost) if part[row, column]]


class Tracks:
    """People being followed.  A filter for each side of a box's centre and size knows its place and speed."""

    def __init__(self) -> None:
        self.ids, self.seen = np.zeros(0, np.int64), np.zeros((0, 2))
        self.state, self.doubt = np.zeros((0, 4, 2)), np.zeros((0, 4, 2, 2))
        self.started = 0

    def keep(self, chosen: np.ndarray) -> None:
        self.ids, self.seen, self.state, self.doubt = (values[chosen] for values in (self.ids, self.seen, self.state, self.doubt))

    def move(self, frames: int) -> None:
        """Let everyone walk on as they did, and be less sure of it."""
        self.state[:, :, 0] += frames * self.state[:, :, 1]
        walked = np.array([[1, frames], [0, 1]])
        change = np.array([[frames**3 / 3, frames**2 / 2], [frames**2 / 2, frames]])
        self.doubt = walked @ self.doubt @ walked.T + (ACCELERATION * self.heights()[:, None, None, None]) ** 2 * change

    def heights(self) -> np.ndarray:
        return np.maximum(self.state[:, 3, 0], 1)

    def boxes(self) -> np.ndarray:
        centre, size = self.state[:, :2, 0], np.maximum(self.state[:, 2:, 0], 1)
        return np.hstack([centre - size / 2, centre + size / 2])

    def correct(self, at: np.ndarray, boxes: np.ndarray, now: np.ndarray) -> None:
        """Take in where the people numbered `at` were seen."""
        doubt = self.doubt[at]
        gain = doubt[..., 0] / (doubt[..., 0, 0] + (BOX_ERROR * self.heights()[at, None]) ** 2)[..., None]
        self.state[at] += gain * (centred(boxes) - self.state[at, :, 0])[..., None]
        self.doubt[at] = doubt - gain[..., None] * doubt[..., :1, :]
        self.seen[at] = now

    def start(self, boxes: np.ndarray, now: np.ndarray) -> np.ndarray:
        """Begin to follow people at new places; gives their numbers."""
        ids = self.started + 1 + np.arange(len(boxes))
        self.started += len(boxes)
        places = centred(boxes)
        doubt = np.zeros((len(boxes), 4, 2, 2))
        for kind, share in enumerate((BOX_ERROR, FIRST_SPEED)):
            doubt[:, :, kind, kind] = (share * np.maximum(places[:, 3:], 1)) ** 2
        self.ids, self.seen = np.append(self.ids, ids), np.vstack([self.seen, np.tile(now, (len(boxes), 1))])
        self.state = np.concatenate([self.state, np.stack([places, np.zeros_like(places)], 2)])
        self.doubt = np.concatenate([self.doubt, doubt])
        return ids


def centred(boxes: np.ndarray) -> np.ndarray:
    """Centre and size of boxes given by their corners."""
    return np.hstack([(boxes[:, :2] + boxes[:, 2:]) / 2, boxes[:, 2:] - boxes[:, :2]])


def follow(
    clock: np.ndarray, scores: np.ndarray, boxes: np.ndarray, high: float, low: float, least_overlap: float, lost_after: tuple[int, float]
) -> np.ndarray:
    """Track number of each box, 0 for none.

    `clock` has the frame number and the time in seconds of each box, in order; a track ends when either has gone on by
    more than `lost_after` since its person was seen.
    """
    found, tracks = np.zeros(len(boxes), np.int64), Tracks()
    if not len(clock):
        return found
    starts = np.flatnonzero(np.append(True, np.diff(clock[:, 0]) != 0))
    frame = 0
    for first, last in zip(starts, [*starts[1:], len(clock)], strict=True):
        now = clock[first]
        tracks.keep((now - tracks.seen <= lost_after).all(1))
        tracks.move(int(now[0]) - frame)
        frame, free = int(now[0]), np.arange(len(tracks.ids))
        own = np.arange(first, last)
        for sure, those in ((True, own[scores[own] >= high]), (False, own[(scores[own] >= low) & (scores[own] < high)])):
            pairs = np.array(best_overlaps(iou_matrix(tracks.boxes()[free], boxes[those]), least_overlap), int).reshape(-1, 2)
            at, seen = free[pairs[:, 0]], those[pairs[:, 1]]
            found[seen] = tracks.ids[at]
            tracks.correct(at, boxes[seen], now)
            free = np.setdiff1d(free, at)
            if sure:
                new = np.setdiff1d(those, seen)
                found[new] = tracks.start(boxes[new], now)
    return found


def assign_tracks(
    detections: DataFrame,
    frames: DataFrame | None = None,
    high: float = 0.5,
    low: float = 0.1,
    min_iou: float = 0.3,
    lost_frames: int = 30,
    lost_seconds: float = 10.0,
    classes: tuple = (0,),
    tz: str = DEFAULT_TZ,
    piece_minutes: int = 60,
    overlap_seconds: int = 60,
) -> DataFrame:
    """Detections with a track_id that is unique per camera and local day (null when unmatched).

    Boxes of other classes or without any area, and low-score boxes that continue no track, get no id.  Repeated boxes
    are dropped first.  A track ends when its person isn't seen for `lost_frames` or `lost_seconds`; `frames` (camera_id
    and ts) is needed to count those in which nobody was.  Pieces of `piece_minutes` give the same tracks
    as a whole day does, if `overlap_seconds` are enough for a tracker that starts anew to agree with one that didn't.
    """
    ship_by_value(__name__)
    piece_micros, overlap = piece_minutes * 60_000_000, overlap_seconds * 1_000_000
    rows = detections.select(*DETECTION_COLUMNS).dropDuplicates(["camera_id", "ts", "box_index"])
    micros = F.unix_micros("ts")
    piece = F.floor(micros / piece_micros)
    near_end = F.pmod(micros, F.lit(piece_micros)) >= piece_micros - overlap
    people = rows.where(F.col("class_id").isin(*classes) & (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")))
    if frames is not None:
        people = people.unionByName(frames.select("camera_id", "ts").distinct(), allowMissingColumns=True)
    people = people.withColumn("local_day", F.to_date(local_wall_clock(F.col("ts"), tz)))
    dealt = people.withColumn("piece", F.explode(F.when(near_end, F.array(piece, piece + 1)).otherwise(F.array(piece)))).withColumn("is_own", F.col("piece") == piece)

    def tracked(own: pd.DataFrame) -> pd.DataFrame:
        own = own.assign(frame=own["ts"].rank(method="dense"), seconds=(own["ts"] - own["ts"].min()).dt.total_seconds())
        own = own.dropna(subset="box_index").sort_values(["ts", "box_index"], ignore_index=True)
        clock, boxes = own[["frame", "seconds"]].to_numpy(), own[["x1", "y1", "x2", "y2"]].to_numpy(float)
        found = follow(clock, own["score"].to_numpy(), boxes, high, low, min_iou, (lost_frames, lost_seconds))
        return own[["camera_id", "ts", "box_index", "local_day", "piece", "is_own"]].assign(track=found)[found > 0]

    tracks = dealt.groupBy("camera_id", "local_day", "piece").applyInPandas(tracked, PIECE_SCHEMA).checkpoint()
    number = F.pmod("piece", F.lit(PIECES_PER_DAY)) * TRACKS_PER_PIECE + F.col("track")
    tracks = tracks.withColumn("track", number)
    own = tracks.where("is_own").select("camera_id", "ts", "box_index", "local_day", "track")
    joined = own.join(joined_tracks(tracks, near_end), ["camera_id", "local_day", "track"], "left")
    ids = joined.select("camera_id", "ts", "box_index", F.coalesce("first_track", "track").alias("track_id"))
    return rows.join(ids, ["camera_id", "ts", "box_index"], "left").select(*TRACKED_COLUMNS)


def joined_tracks(tracks: DataFrame, near_end) -> DataFrame:
    """camera_id, local_day, track and first_track of all tracks that go on from an earlier piece."""
    same_box = ["camera_id", "local_day", "ts", "box_index"]
    earlier = tracks.where(F.col("is_own") & near_end).select(*same_box, F.col("track").alias("earlier"))
    shared = tracks.where("not is_own").select(*same_box, "track").join(earlier, same_box)
    links = shared.groupBy("camera_id", "local_day", "track", "earlier").agg(F.max("ts").alias("ts"))
    # a track goes on from the one it shared its last box with, and only one goes on from each
    for side in ("track", "earlier"):
        latest = Window.partitionBy("camera_id", "local_day", side).orderBy(F.desc("ts"), "track", "earlier")
        links = links.withColumn("place", F.row_number().over(latest)).where("place = 1").drop("place")

    def chained(own: pd.DataFrame) -> pd.DataFrame:
        first: dict[int, int] = {}
        for track, before in own.sort_values("ts")[["track", "earlier"]].itertuples(index=False):
            first[track] = first.get(before, before)
        return own[["camera_id", "local_day", "track"]].assign(first_track=own["track"].map(first))

    return links.groupBy("camera_id", "local_day").applyInPandas(chained, "camera_id long, local_day date, track long, first_track long")
