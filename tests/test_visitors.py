import bisect
import statistics

from pyspark.sql import functions as F

from zoneflow.operators.rollups import visits
from zoneflow.operators.visitors import hour_summaries, update_summaries, weekly_visitors
from zoneflow.session import run_folder
from zoneflow.sources.tables import Tables


def check_weeks(found, events, zones):
    """Compare with exact counts and lengths, taken from the whole log."""
    week = F.to_date(F.date_trunc("week", F.col("ts") - F.expr("INTERVAL 5 HOURS")))
    date = F.to_date(F.col("ts") - F.expr("INTERVAL 5 HOURS"))
    placed = zones.select("zone_id", "tenant_id", F.col("camera_id").alias("camera"))
    events = events.drop("tenant_id")
    enters = events.where("event = 'enter' and track_id is not null").join(placed, "zone_id")
    people = enters.groupBy("tenant_id", week.alias("week")).agg(F.count_distinct("camera", "track_id", date).alias("people"))
    exact = {(r["tenant_id"], r["week"]): r["people"] for r in people.collect()}
    seconds = (F.unix_micros("exit_ts") - F.unix_micros("enter_ts")) / 1e6
    stays = visits(events).join(placed, "zone_id").withColumn("ts", F.col("enter_ts"))
    lengths = {(r["tenant_id"], r["week"]): r["all"] for r in stays.groupBy("tenant_id", week.alias("week")).agg(F.array_sort(F.collect_list(seconds)).alias("all")).collect()}
    rows = {(r["tenant_id"], r["week_start"]): r for r in found.collect()}
    assert rows.keys() == exact.keys() and rows
    for key, row in rows.items():
        assert abs(row["visitors"] - exact[key]) <= max(1, 0.03 * exact[key])
        known = lengths.get(key)
        if known is None:
            assert row["median_seconds"] is None
            continue
        below, above = bisect.bisect_left(known, row["median_seconds"]), len(known) - bisect.bisect_right(known, row["median_seconds"])
        assert max(below, above) <= 0.52 * len(known), statistics.median(known)


def test_summaries_follow_late_events(spark, small):
    tables, folder = Tables(spark, small), run_folder(spark, "visitors-test")
    number = F.xxhash64("id") % 3  # a third of all events arrives late
    events = tables.zone_events.withColumn("id", F.col("id") + F.when(number == 0, 10_000_000_000).otherwise(0))
    for log in (events.where("id < 10000000000"), events, events):
        found = weekly_visitors(update_summaries(spark, log, tables.zones, folder), tables.zones)
        check_weeks(found, log, tables.zones)
    # the same summaries as if all events had been there from the start
    shown = ["zone_id", "hour_ts", F.hll_sketch_estimate("people").alias("people"), F.kll_sketch_get_n_double("lengths").alias("visits")]
    stored = spark.read.parquet(f"{folder}/summaries").select(*shown)
    assert sorted(map(str, stored.collect())) == sorted(map(str, hour_summaries(events, tables.zones).select(*shown).collect()))


def test_a_late_event_changes_only_the_hours_it_touches(spark):
    # made up for the test: an enter at 10:00 with its exit at 13:00, and an enter at 11:30 that arrives late
    schema = "id long, zone_id long, track_id long, event string, ts timestamp"
    zones = spark.createDataFrame([(1, 7, 3)], "zone_id long, camera_id long, tenant_id long")
    rows = [(1, 1, 5, "enter", "10:00"), (2, 1, 5, "exit", "13:00"), (3, 1, 6, "enter", "20:00"), (4, 1, None, "enter", "21:00"), (5, 9, 5, "enter", "10:00"), (6, 1, 5, "enter", "11:30")]
    made = spark.createDataFrame(rows, "id long, zone_id long, track_id long, event string, time string")
    events = made.select("id", "zone_id", "track_id", "event", F.to_timestamp(F.concat(F.lit("2026-03-02 "), "time")).alias("ts"))
    folder = run_folder(spark, "visitors-test")
    assert update_summaries(spark, spark.createDataFrame([], schema), zones, folder).count() == 0

    def seen(log):
        stored = update_summaries(spark, log, zones, folder)
        week = weekly_visitors(stored, zones).first()
        hours = stored.select(F.hour("hour_ts"), F.kll_sketch_get_quantile_double("lengths", F.lit(0.5))).collect()
        return sorted(map(tuple, hours), key=str), week["visitors"], week["median_seconds"]

    assert seen(events.where("id < 6")) == ([(10, 10800.0), (20, None)], 2, 10800.0)
    assert seen(events) == ([(10, None), (11, 5400.0), (20, None)], 2, 5400.0)
