import datetime as dt
import math

import numpy as np

from zoneflow.operators.mending import chosen_links, fragments, mend_tracks, possible_links

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
BOXES = "camera_id long, ts timestamp, box_index int, class_id int, score double, track_id long, x1 double, y1 double, x2 double, y2 double"


def best(options):
    """Most links, then least distance, by trying every choice; `options` has each fragment's possible successors."""
    def search(left, used):
        if not left:
            return 0, 0.0
        (own, *rest) = left
        found = [search(rest, used)]
        for successor, distance in own.items():
            if successor not in used:
                count, total = search(rest, used | {successor})
                found.append((count + 1, total + distance))
        return max(found, key=lambda one: (one[0], -one[1]))

    return search(list(options.values()), frozenset())


def test_links_are_the_best_of_all(spark):
    chance, rows, made = np.random.default_rng(12), [], {}
    for camera in range(1, 7):  # short walks at about the same place, made up for the test
        for track in range(9):
            start, x, speed = round(float(chance.uniform(0, 12)), 2), float(chance.uniform(0, 60)), float(chance.uniform(-20, 20))
            count = int(chance.integers(1, 6))
            points = [(start + 0.4 * k, x + speed * 0.4 * k) for k in range(count)]
            made[camera, track] = points
            rows += [(camera, START + dt.timedelta(seconds=at), 0, 0, 0.9, track, left, 0.0, left + 20, 80.0) for at, left in points]
    boxes = spark.createDataFrame(rows, BOXES)
    links = chosen_links(possible_links(fragments(boxes))).toPandas()

    def distance(one, other):
        (at, x), (next_at, next_x) = one[-1], other[0]
        speed = (x - one[0][1]) / (at - one[0][0]) if len(one) > 1 else 0.0
        passed = next_at - at
        off = abs(next_x - x - speed * passed)
        return off if 1e-9 < passed <= 2 + 1e-9 and off <= 40 else math.inf

    for camera in range(1, 7):
        own = {track: points for (where, track), points in made.items() if where == camera}
        options = {one: {other: distance(own[one], own[other]) for other in own if other != one and distance(own[one], own[other]) < math.inf} for one in own}
        found = links[links["camera_id"] == camera]
        total = sum(distance(own[one], own[other]) for one, other in zip(found["track_id"], found["next_track"], strict=True))
        assert found["track_id"].is_unique and found["next_track"].is_unique
        assert (len(found), round(total, 3)) == tuple(round(x, 3) for x in best(options))
    persons = mend_tracks(boxes).toPandas()
    assert len(persons) == len(made) and len(persons.drop_duplicates(["camera_id", "person_track_id"])) == len(made) - len(links)


def test_a_long_chain_has_one_person(spark):
    rows = [(1, START + dt.timedelta(seconds=3 * k / 2), 0, 0, 0.9, k, 10.0, 10.0, 30.0, 90.0) for k in range(11)]
    rows.append((1, START + dt.timedelta(seconds=60), 0, 0, 0.9, 3, 10.0, 10.0, 30.0, 90.0))
    found = {(r["track_id"], r["first_ts"].minute): r["person_track_id"] for r in mend_tracks(spark.createDataFrame(rows, BOXES)).collect()}
    assert found == {(k, START.minute): 0 for k in range(11)} | {(3, START.minute + 1): 3}
    assert mend_tracks(spark.createDataFrame([], BOXES)).count() == 0
