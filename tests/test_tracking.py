import datetime as dt
from itertools import permutations

import numpy as np

from zoneflow.operators.tracking import assign_tracks, best_overlaps, detect_objects, follow, least_cost

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
BOXES = "camera_id long, ts timestamp, box_index int, class_id int, score double, x1 double, y1 double, x2 double, y2 double"
RULES = {"high": 0.5, "low": 0.1, "least_overlap": 0.3, "lost_after": (30, 10.0)}


def walk(people, frames, step=0.1):
    """Boxes, made up for the test, of people given by first x and speed in pixels a second; None where one isn't seen."""
    rows = []
    for number in range(frames):
        for person, (x, speed, hidden) in enumerate(people):
            if number not in hidden:
                left = x + speed * number * step
                rows.append((number, number * step, person, left, 100.0, left + 40, 200.0))
    return np.array(rows)


def tracks_by_person(rows, **rules):
    found = follow(rows[:, :2], np.full(len(rows), 0.9), rows[:, 3:], **(RULES | rules))
    return {person: set(found[rows[:, 2] == person]) for person in np.unique(rows[:, 2])}


def test_least_cost_equals_trying_all():
    chance = np.random.default_rng(1)
    for shape in [(1, 1), (3, 3), (2, 5), (5, 3), (4, 6)] * 20:
        cost = chance.integers(0, 9, shape).astype(float)
        narrow = cost if shape[0] <= shape[1] else cost.T
        best = min(sum(narrow[row, column] for row, column in enumerate(order)) for order in permutations(range(narrow.shape[1]), narrow.shape[0]))
        pairs = least_cost(cost)
        assert sum(cost[pair] for pair in pairs) == best
        assert len({row for row, _ in pairs}) == len({column for _, column in pairs}) == min(shape)


def test_more_pairs_go_before_more_overlap():
    assert sorted(best_overlaps(np.array([[0.9, 0.4], [0.5, 0.0]]), 0.3)) == [(0, 1), (1, 0)]
    assert best_overlaps(np.array([[0.2, 0.1]]), 0.3) == [] == best_overlaps(np.zeros((0, 3)), 0.3)


def test_people_who_cross_keep_their_tracks():
    found = tracks_by_person(walk([(0, 60, ()), (300, -60, ())], 60))
    assert [len(own) for own in found.values()] == [1, 1] and found[0] != found[1]
    hidden = range(23, 28)  # one walks behind the other
    found = tracks_by_person(walk([(0, 60, ()), (300, -60, hidden)], 60))
    assert [len(own) for own in found.values()] == [1, 1] and found[0] != found[1]


def test_tracks_end_when_no_one_is_seen():
    rows = walk([(0, 0, range(10, 25))], 40)
    assert len(tracks_by_person(rows)[0]) == 1
    assert len(tracks_by_person(rows, lost_after=(10, 10.0))[0]) == 2
    assert len(tracks_by_person(rows, lost_after=(30, 1.0))[0]) == 2


def test_unsure_boxes_continue_tracks_but_start_none():
    rows = walk([(0, 10, ())], 10)
    scores = np.where(np.arange(10) < 5, 0.9, 0.2)
    assert set(follow(rows[:, :2], scores, rows[:, 3:], **RULES)) == {1}
    assert set(follow(rows[:, :2], np.full(10, 0.2), rows[:, 3:], **RULES)) == {0}


def test_pieces_give_the_tracks_of_the_whole(spark):
    chance = np.random.default_rng(5)
    people = [(float(chance.uniform(0, 5000)), float(chance.uniform(-8, 8)), set(chance.integers(0, 1200, 100).tolist())) for _ in range(6)]
    rows = walk(people, 1200, 0.5)  # ten minutes
    made = [(1, START + dt.timedelta(seconds=row[1]), int(row[2]), 0, 0.9, *map(float, row[3:])) for row in rows]
    made += [(1, START, 50, 2, 0.9, 0.0, 0.0, 9.0, 9.0), made[0]]  # a thing, and a repeated box
    boxes = spark.createDataFrame(made, BOXES).repartition(3)

    def groups(piece_minutes):
        found = assign_tracks(boxes, piece_minutes=piece_minutes, overlap_seconds=20).toPandas()
        assert len(found) == len(made) - 1 and found.loc[found["class_id"] == 2, "track_id"].isna().all()
        return {frozenset(zip(own["ts"], own["box_index"], strict=True)) for _, own in found.dropna(subset="track_id").groupby("track_id")}

    whole = groups(60)
    assert groups(2) == whole and len(whole) >= 6


def test_tracks_age_over_frames_without_boxes(spark):
    times = [START + dt.timedelta(seconds=k / 10) for k in range(60)]
    made = [(1, times[k], 0, 0, 0.9, 10.0, 10.0, 50.0, 90.0) for k in (0, 1, 2, 57, 58, 59)]
    boxes, frames = spark.createDataFrame(made, BOXES), spark.createDataFrame([(1, ts) for ts in times], "camera_id long, ts timestamp")
    assert assign_tracks(boxes, frames).select("track_id").distinct().count() == 2
    assert assign_tracks(boxes, frames, lost_frames=60).select("track_id").distinct().count() == 1


def test_hours_in_which_nobody_was_seen(spark):
    times = [START + dt.timedelta(hours=k) for k in range(3)]
    boxes = spark.createDataFrame([(1, times[0], 0, 0, 0.9, 10.0, 10.0, 50.0, 90.0)], BOXES)
    frames = spark.createDataFrame([(camera, ts) for camera in (1, 2) for ts in times], "camera_id long, ts timestamp")
    assert [r["track_id"] is not None for r in assign_tracks(boxes, frames).collect()] == [True]


def test_detector_gets_batches_and_empty_frames_stay(spark):
    def make_detector():
        return lambda images: [[(0, len(images), 0, 0, 1, 1)] * len(image) for image in images]  # the score tells the batch's size

    frames = [(1, START + dt.timedelta(seconds=k), None if k == 3 else b"x" * (k % 3)) for k in range(11)]
    table = spark.createDataFrame(frames, "camera_id long, ts timestamp, frame binary").coalesce(1)
    rows = detect_objects(table, make_detector, batch_frames=4).orderBy("ts").collect()
    assert [len(r["boxes"]) for r in rows] == [0 if k == 3 else k % 3 for k in range(11)]
    assert [r["boxes"][0]["score"] for r in rows if r["boxes"]] == [4, 4, 4, 4, 4, 4, 2]
