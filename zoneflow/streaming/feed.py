"""The live dashboard as a stream of changes: a row for every step at which a zone's snapshot changed.

Each zone's time is cut into pieces of two days.  A piece gets the events that fall into it and those from so
shortly before that they may still count in it, so it can work out its own steps alone.  Spark's state store holds its
events and the rows it has published.  A timer wakes it when event time reaches its next step, so people expire and
exits leave the trailing minutes without an event of their zone.  A late event changes the steps of its pieces, and
only rows that differ from those published before are sent out, or withdrawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from zoneflow.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND
from zoneflow.operators.events import is_enter, is_exit
from zoneflow.operators.levels import MICROS_PER_MINUTE, SNAPSHOT_SECONDS
from zoneflow.operators.live import DWELL_WINDOW_MINUTES
from zoneflow.shipping import ship_by_value

#: Every piece costs a call and a look into the state store in each micro-batch, so short ones take longer than their events do.
PIECE_HOURS = 48
STEP = SNAPSHOT_SECONDS * MICROS_PER_SECOND
DWELL_MICROS = DWELL_WINDOW_MINUTES * MICROS_PER_MINUTE
#: Dwell is added up in whole units of this many a second, so that taking it away again leaves nothing behind.
DWELL_UNITS = 10**15

EVENT = np.dtype([("track", "i8"), ("ts", "i8"), ("id", "i8"), ("stays", "i8"), ("exit", "?"), ("dwell", "f8")])
CHANGE = np.dtype([("tick", "i8"), ("people", "i8"), ("dwell", "f8")])
NO_TRACK = np.iinfo(np.int64).min
CHANGE_COLUMNS = "zone_id long, tick timestamp, occupancy long, avg_dwell_seconds_5m double, withdrawn boolean"


def changes_of_piece(events: np.ndarray, first: int, last: int) -> np.ndarray:
    """The state at every step from `first` up to `last` at which it changed; 0 people or an undefined dwell mean absent.

    `events` holds in `stays` for how long an enter counts, and 0 for all other rows.
    """
    events = events[np.lexsort((events["id"], events["ts"], events["track"]))]
    following = np.append(events["ts"][1:], 0)
    is_last = np.append(events["track"][1:] != events["track"][:-1], True)
    expires = events["ts"] + events["stays"]
    enters, exits = events["stays"] > 0, events["exit"]
    left = np.where(is_last, expires, np.minimum(expires, following))[enters]
    came, gone = -(-events["ts"][enters] // STEP), -(-left // STEP)
    came, gone = came[came < gone], gone[came < gone]
    told, old = -(-events["ts"][exits] // STEP), -(-(events["ts"][exits] + DWELL_MICROS) // STEP)
    units = np.array([int(round(x * DWELL_UNITS)) if np.isfinite(x) else 0 for x in events["dwell"][exits].tolist()], object)

    ticks, at = np.unique(np.concatenate([came, gone, told, old]), return_inverse=True)
    parts = np.split(at, np.cumsum([len(came), len(gone), len(told)]))
    people, reports, moved, dwell = (np.zeros(len(ticks), kind) for kind in (np.int64, np.int64, np.int64, object))
    for place, sign in ((parts[0], 1), (parts[1], -1)):
        np.add.at(people, place, sign)
    for place, sign in ((parts[2], 1), (parts[3], -1)):
        np.add.at(reports, place, sign)
        np.add.at(moved, place, 1)
        np.add.at(dwell, place, sign * units)
    chosen = np.flatnonzero(((people != 0) | (moved > 0)) & (ticks >= first) & (ticks < last))
    inside, counted, total = np.cumsum(people)[chosen], np.cumsum(reports)[chosen], np.cumsum(dwell)[chosen]
    found = np.zeros(len(chosen), CHANGE)
    found["tick"], found["people"] = ticks[chosen], inside
    found["dwell"] = [units / (number * DWELL_UNITS) if number else np.nan for units, number in zip(total.tolist(), counted.tolist(), strict=True)]
    return found


class PieceOfZone(StatefulProcessor):
    """Keeps one piece of a zone's time: its events, and what was published of it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("piece", "events binary, published binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for batch in rows:
            events = np.zeros(len(batch), EVENT)
            events["track"] = batch["track_id"].fillna(NO_TRACK) if batch["track_id"].isna().any() else batch["track_id"]
            for name in ("ts", "id", "stays", "exit", "dwell"):
                events[name] = batch[name]
            new.append(events)
        yield from self.publish(key, np.concatenate(new), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.publish(key, np.zeros(0, EVENT), timerValues)

    def publish(self, key, new: np.ndarray, timer_values) -> Iterator[pd.DataFrame]:
        """Add events, send what changed up to the present of event time, and sleep until the next step."""
        zone, piece = key
        kept = self.kept.get() if self.kept.exists() else (b"", b"")
        events = np.concatenate([np.frombuffer(kept[0], EVENT), new])
        published = np.frombuffer(kept[1], CHANGE)
        first, last = (-(-bound * PIECE_HOURS * MICROS_PER_HOUR // STEP) for bound in (piece, piece + 1))
        now = max(timer_values.getCurrentWatermarkInMs(), 0) * 1000 // STEP
        changes = changes_of_piece(events, first, last)
        due, later = changes[changes["tick"] <= now], changes[changes["tick"] > now]
        self.kept.update((events.tobytes(), due.tobytes()))
        if len(later):
            self.handle.registerTimer(int(later["tick"][0]) * STEP // 1000 - 1)  # timers fire after their time, not at it
        before = {row.tobytes() for row in published}
        sent = due[[row.tobytes() not in before for row in due]]
        gone = published[~np.isin(published["tick"], due["tick"])]
        if len(sent) or len(gone):
            yield changes_frame(zone, sent, withdrawn=False)
            yield changes_frame(zone, gone, withdrawn=True)


def changes_frame(zone: int, changes: np.ndarray, withdrawn: bool) -> pd.DataFrame:
    ticks = pd.to_datetime(changes["tick"] * STEP, unit="us", utc=True)
    people = pd.Series(changes["people"], dtype="Int64")
    return pd.DataFrame(
        {"zone_id": zone, "tick": ticks, "occupancy": people.where(people > 0), "avg_dwell_seconds_5m": changes["dwell"], "withdrawn": withdrawn}
    )


def piece_rows(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Events once for each piece of their zone's time in which they can count."""
    timeout = F.coalesce(F.col("ghost_timeout_minutes").cast("long") * MICROS_PER_MINUTE, F.lit(0))
    begins = F.unix_micros("ts")
    piece = PIECE_HOURS * MICROS_PER_HOUR
    counts_until = begins + F.greatest(timeout, F.lit(DWELL_MICROS)) + STEP  # its end shows at the step after it
    reached = F.sequence(F.floor(begins / piece), F.floor(counts_until / piece))
    return events.join(zones.select("zone_id", "ghost_timeout_minutes"), "zone_id", "left").select(
        "zone_id", F.explode(F.when(F.col("zone_id").isNotNull(), reached)).alias("piece"), "track_id", begins.alias("ts"), "id",
        F.when(is_enter(), timeout).otherwise(0).alias("stays"),
        (is_exit() & F.col("dwell_seconds").isNotNull()).alias("exit"), F.coalesce("dwell_seconds", F.lit(0.0)).alias("dwell"),
    )


def start_feed(events: DataFrame, zones: DataFrame, feed_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start writing the changes of the live snapshot below `feed_dir`, one folder for each micro-batch.

    Event time is the newest `ts` of all events, those without a zone included.  Events may come in any order and
    however late.
    """
    # The clock is a column of its own, which the pieces don't see, as Spark would drop late rows by it.
    clocked = events.withColumn("clock", F.col("ts")).withWatermark("clock", "0 seconds")
    changes = piece_rows(clocked, zones).groupBy("zone_id", "piece").transformWithStateInPandas(
        PieceOfZone(), outputStructType=CHANGE_COLUMNS, outputMode="Update", timeMode="EventTime"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{feed_dir}/batch_id={batch_id}")

    with state_store(events.sparkSession):
        query = changes.writeStream.foreachBatch(write_batch).outputMode("update")
        return query.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Let streams started within keep their state in RocksDB, which timers need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """tick, zone_id, occupancy and avg_dwell_seconds_5m of every change that still holds."""
    values = ["occupancy", "avg_dwell_seconds_5m", "withdrawn"]
    sent = spark.read.schema(f"{CHANGE_COLUMNS}, batch_id long").parquet(feed_dir)
    newest = sent.groupBy("tick", "zone_id").agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.where("not newest.withdrawn").select("tick", "zone_id", "newest.occupancy", "newest.avg_dwell_seconds_5m")


ship_by_value(__name__)
