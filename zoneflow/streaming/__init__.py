"""Structured Streaming forms of the ingest, rollup, live and frame jobs.

Each `start_*` function takes a streaming DataFrame and output locations and
returns the started query (or queries); each `read_*` function reads the
result the stream has written.  Checkpoints make every stream resumable:
stopped and restarted, it neither loses nor repeats rows.
"""
