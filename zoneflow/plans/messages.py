"""Queue message jobs: parse and quarantine event messages, encode events and
frames as the producers' JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.sources import messages as msg
from zoneflow.sources.tables import Tables


def parse_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted queue messages as event rows, keyed by queue sequence."""
    return msg.parse_events(Tables(spark, tables_dir).event_messages, keep=["seq"])


def rejected_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused queue messages with the first reason that applies."""
    return msg.rejected_events(Tables(spark, tables_dir).event_messages, keep=["seq"])


def encode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event as the producer's JSON message."""
    return msg.encode_events(Tables(spark, tables_dir).zone_events)


def encode_frame_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored frame as the capture's JSON message."""
    return msg.encode_frames(Tables(spark, tables_dir).frames)


# Reference SQL (DuckDB): the accept/reject rule written with DuckDB's JSON
# functions, as an independent statement of the parser.
_CHECKED_SQL = r"""
    SELECT seq, value, keys, raw_tenant, raw_camera, raw_zone, raw_track, raw_event, raw_ts, raw_dwell,
           CASE WHEN NOT valid THEN 'not_json'
                WHEN NOT is_object THEN 'not_object'
                WHEN NOT (list_contains(keys, 'camera_id') AND list_contains(keys, 'zone_id') AND list_contains(keys, 'track_id')
                          AND list_contains(keys, 'event') AND list_contains(keys, 'ts')) THEN 'missing_key'
                WHEN ts IS NULL THEN 'bad_ts'
                WHEN (raw_tenant IS NOT NULL AND tenant IS NULL) OR (raw_camera IS NOT NULL AND camera IS NULL)
                  OR (raw_zone IS NOT NULL AND zone IS NULL) OR (raw_track IS NOT NULL AND track IS NULL)
                  OR (raw_dwell IS NOT NULL AND dwell IS NULL) THEN 'bad_number'
           END AS reason,
           tenant, camera, zone, track, ts, dwell
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(raw_tenant, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(raw_tenant) AS BIGINT) END AS tenant,
               CASE WHEN regexp_full_match(raw_camera, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(raw_camera) AS BIGINT) END AS camera,
               CASE WHEN regexp_full_match(raw_zone, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(raw_zone) AS BIGINT) END AS zone,
               CASE WHEN regexp_full_match(raw_track, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(raw_track) AS BIGINT) END AS track,
               CASE WHEN regexp_full_match(raw_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
                    THEN TRY_CAST(substr(raw_ts, 1, length(raw_ts) - 1) AS TIMESTAMP) END AS ts,
               TRY_CAST(raw_dwell AS DOUBLE) AS dwell
        FROM (
            SELECT seq, value, valid, is_object,
                   json_keys(obj) AS keys,
                   json_extract_string(obj, '$.tenant_id') AS raw_tenant,
                   json_extract_string(obj, '$.camera_id') AS raw_camera,
                   json_extract_string(obj, '$.zone_id') AS raw_zone,
                   json_extract_string(obj, '$.track_id') AS raw_track,
                   json_extract_string(obj, '$.event') AS raw_event,
                   json_extract_string(obj, '$.ts') AS raw_ts,
                   json_extract_string(obj, '$.dwell') AS raw_dwell
            FROM (
                SELECT seq, value, valid, coalesce(json_type(js) = 'OBJECT', false) AS is_object,
                       CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj
                FROM (SELECT seq, value, ok AS valid, CAST(CASE WHEN ok THEN value END AS JSON) AS js
                      FROM (
                          -- DuckDB also accepts bare nan and inf, which are not JSON.
                          SELECT seq, value,
                                 json_valid(value) AND NOT regexp_full_match(lower(trim(value)), '[+-]?(nan|inf|infinity)') AS ok
                          FROM event_messages
                      ))
            )
        )
    )
"""

PARSE_EVENT_MESSAGES_SQL = f"""
SELECT seq,
       CASE WHEN NOT list_contains(keys, 'tenant_id') THEN 1 ELSE tenant END AS tenant_id,
       camera AS camera_id, zone AS zone_id, track AS track_id, raw_event AS event, ts, dwell AS dwell_seconds
FROM ({_CHECKED_SQL}) WHERE reason IS NULL
"""

REJECTED_EVENT_MESSAGES_SQL = f"""
SELECT seq, value, reason FROM ({_CHECKED_SQL}) WHERE reason IS NOT NULL
"""
