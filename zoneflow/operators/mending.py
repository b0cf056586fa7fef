"""Joining the pieces of one person's walk where the tracker lost or switched the id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions import geometry
from zoneflow.operators.frames import PERSON_CLASS
from zoneflow.operators.tracking import least_cost
from zoneflow.shipping import ship_by_value

GAP_MICROS = 2_000_000
FRAGMENT = ["camera_id", "track_id", "first_ts"]
LINK_SCHEMA = "camera_id long, track_id long, first_ts timestamp, next_track long, next_first timestamp"


def fragments(detections: DataFrame) -> DataFrame:
    """Runs of boxes of one camera and track without a gap over two seconds, with where they begin and end and how fast they go."""
    people = detections.where((F.col("class_id") == PERSON_CLASS) & F.col("track_id").isNotNull())
    boxes = people.groupBy("camera_id", "track_id", "ts").agg(F.max(F.struct("box_index", "x1", "y1", "x2", "y2")).alias("box"))
    x, y = geometry.box_center(*(F.col(f"box.{side}") for side in ("x1", "y1", "x2", "y2")))
    boxes = boxes.select("camera_id", "track_id", F.unix_micros("ts").alias("at"), x.alias("x"), y.alias("y"), (F.col("box.y2") - F.col("box.y1")).alias("height"))
    in_time = Window.partitionBy("camera_id", "track_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_time) > GAP_MICROS, F.lit(True)).cast("int")
    runs = boxes.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time))
    place = F.struct("at", "x", "y", "height")
    found = runs.groupBy("camera_id", "track_id", "run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("boxes"))
    seconds = F.col("last.at") - F.col("first.at")
    speed = [F.when(seconds > 0, (F.col(f"last.{side}") - F.col(f"first.{side}")) / seconds).otherwise(0.0).alias(f"speed_{side}") for side in "xy"]
    return found.select("camera_id", "track_id", F.timestamp_micros("first.at").alias("first_ts"), F.timestamp_micros("last.at").alias("last_ts"), "boxes", "first", "last", *speed)


def possible_links(found: DataFrame) -> DataFrame:
    """Pairs of fragments of which the second may go on from the first, and how far off the prediction is.

    Fragments meet by camera and two-second slot, so only those near in time are ever compared.
    """
    slot = F.floor(F.col("last.at") / GAP_MICROS)
    ended = found.select("*", F.explode(F.array(slot, slot + 1)).alias("slot"))
    began = found.select(
        F.col("camera_id").alias("camera"), F.col("track_id").alias("next_track"), F.col("first_ts").alias("next_first"),
        F.col("first").alias("next"), F.floor(F.col("first.at") / GAP_MICROS).alias("next_slot"),
    )
    passed = F.col("next.at") - F.col("last.at")
    off = [F.col(f"next.{side}") - F.col(f"last.{side}") - F.col(f"speed_{side}") * passed for side in "xy"]
    pairs = ended.join(began, (F.col("camera") == F.col("camera_id")) & (F.col("next_slot") == F.col("slot")))
    pairs = pairs.withColumn("distance", F.sqrt(off[0] * off[0] + off[1] * off[1]))
    near = (passed > 0) & (passed <= GAP_MICROS) & (F.col("distance") <= F.col("last.height") / 2)
    return pairs.where(near).select(*FRAGMENT, "next_track", "next_first", F.col("last.at").alias("opens"), F.col("next.at").alias("closes"), "distance")


def chosen_links(links: DataFrame) -> DataFrame:
    """As many links as possible with each fragment going on at most once and being gone on from at most once; of these the shortest.

    Links that don't overlap in time share no end of a fragment, so each stretch of overlapping ones is solved alone.
    """
    in_time = Window.partitionBy("camera_id").orderBy("opens", "closes")
    so_far = F.max("closes").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("opens") > so_far, F.lit(True)).cast("int")
    stretches = links.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))

    def solved(own: pd.DataFrame) -> pd.DataFrame:
        ended, began = (own.groupby(names).ngroup().to_numpy() for names in (["track_id", "first_ts"], ["next_track", "next_first"]))
        distance = np.full((ended.max() + 1, began.max() + 1), np.inf)
        distance[ended, began] = own["distance"]
        possible = np.isfinite(distance)
        too_far = 1 + distance[possible].max() * min(distance.shape)  # costs more than any set of possible links
        pairs = {pair for pair in least_cost(np.where(possible, distance, too_far)) if possible[pair]}
        taken = [pair in pairs for pair in zip(ended.tolist(), began.tolist(), strict=True)]
        return own.loc[taken, [*FRAGMENT, "next_track", "next_first"]]

    return stretches.groupBy("camera_id", "stretch").applyInPandas(solved, LINK_SCHEMA)


def mend_tracks(detections: DataFrame) -> DataFrame:
    """Every fragment with the track and start of the first fragment of its person's walk.

    Chains are followed by doubling: in each round every fragment takes over how far back the one before it has come.
    """
    ship_by_value(__name__, "zoneflow.operators.tracking")
    found = fragments(detections).checkpoint()
    links = chosen_links(possible_links(found)).select(
        "camera_id", F.col("next_track").alias("track_id"), F.col("next_first").alias("first_ts"), F.struct("track_id", "first_ts").alias("before")
    ).checkpoint()
    reached = links
    while True:
        earlier = reached.select("camera_id", F.struct("track_id", "first_ts").alias("before"), F.col("before").alias("further"))
        stepped = reached.join(earlier, ["camera_id", "before"], "left")
        moved = stepped.where("further is not null").limit(1).count()
        if not moved:
            break
        reached = stepped.select(*FRAGMENT, F.coalesce("further", "before").alias("before")).checkpoint()
    return found.join(reached, FRAGMENT, "left").select(
        *FRAGMENT, "last_ts", "boxes",
        F.coalesce("before.track_id", "track_id").alias("person_track_id"), F.coalesce("before.first_ts", "first_ts").alias("person_first_ts"),
    )
