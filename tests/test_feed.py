import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from zoneflow.streaming.feed import piece_rows, read_feed, start_feed

START = dt.datetime(2026, 3, 2, 4, 59, 30)
EVENTS = "id long, zone_id long, track_id long, event string, ts timestamp, dwell_seconds double"


def made_events(count):
    """Events of two days made up for the test: late and repeated ones, odd words, and some without a zone or track."""
    chance = np.random.default_rng(8)
    rows = []
    for number in range(count):
        seconds = float(chance.choice([chance.uniform(0, 3600), chance.uniform(0, 172_800)]))
        late = float(chance.choice([0, 0, 0, chance.uniform(0, 86_400)]))
        event = str(chance.choice(["enter", "enter", "exit", "exit", "Enter"]))
        dwell = round(float(chance.uniform(1, 90)), 3) if event == "exit" and number % 3 else None
        zone, track = (None if chance.random() < 0.05 else int(chance.integers(1, most)) for most in (5, 12))
        rows.append((seconds + late, (zone, track, event, START + dt.timedelta(seconds=round(seconds, 1)), dwell)))
    return [(number, *row) for number, (_, row) in enumerate(sorted(rows, key=lambda row: row[0]))]


def rounded(changes):
    return sorted(map(str, changes.select("tick", "zone_id", "occupancy", F.round("avg_dwell_seconds_5m", 9)).collect()))


def test_events_of_a_few_days_share_few_pieces(spark):
    zones = spark.createDataFrame([(1, 60)], "zone_id long, ghost_timeout_minutes int")
    rows = [(k, 1, k, "enter", START + dt.timedelta(hours=k), None) for k in range(96)]
    assert piece_rows(spark.createDataFrame(rows, EVENTS), zones).select("piece").distinct().count() <= 4
