"""Small shared rules over the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTER = "enter"
EXIT = "exit"


def is_enter(event: Column | None = None) -> Column:
    """True only for the exact word 'enter'; null and other spellings are false."""
    event = F.col("event") if event is None else event
    return F.coalesce(event == F.lit(ENTER), F.lit(False))


def is_exit(event: Column | None = None) -> Column:
    """True only for the exact word 'exit'."""
    event = F.col("event") if event is None else event
    return F.coalesce(event == F.lit(EXIT), F.lit(False))


def event_delta(event: Column | None = None) -> Column:
    """+1 for an exact 'enter', -1 for anything else, null included."""
    return F.when(is_enter(event), F.lit(1)).otherwise(F.lit(-1))


def zoned(events: DataFrame) -> DataFrame:
    """Rows that name a zone; rows without one take part in no zone metric."""
    return events.where(F.col("zone_id").isNotNull())


def next_row_values(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Add next_<c> for each column c: the value on the next row of the same key
    in (ts, id) order, null on the key's last row.

    A key's rows are ordered within (key, UTC day) windows, and the last row
    of each day takes its successor from the first row of the key's next day
    with rows, found over the small (key, day) table.  No window therefore
    holds more than one day of one key, even for a key holding a large share
    of the log (such as the rows without a track id).
    """
    day = "_day"
    d = rows.withColumn(day, F.to_date("ts"))
    w = Window.partitionBy(*keys, day).orderBy("ts", "id")
    d = d.select("*", *[F.lead(c).over(w).alias(f"_in_day_{c}") for c in columns], F.lead("id").over(w).alias("_in_day_next"))
    firsts = d.groupBy(*keys, day).agg(F.min(F.struct("ts", "id", *[F.col(c).alias(f"v_{c}") for c in columns])).alias("first"))
    wd = Window.partitionBy(*keys).orderBy(day)
    nexts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(day).alias("_k_day"), F.lead("first").over(wd).alias("_next_first"))
    cond = [d[k].eqNullSafe(nexts[f"_k_{k}"]) for k in keys] + [d[day] == nexts["_k_day"]]
    joined = d.join(nexts, cond, "left")
    last_of_day = F.col("_in_day_next").isNull()
    out = joined.select(
        *rows.columns,
        *[
            F.when(last_of_day, F.col(f"_next_first.v_{c}")).otherwise(F.col(f"_in_day_{c}")).alias(f"next_{c}")
            for c in columns
        ],
    )
    return out
