"""zoneflow: zone occupancy and dwell-time analytics on Apache Spark.

Camera detections and polygonal zones become enter/exit events; the event log
becomes live occupancy, trailing dwell, threshold alerts, time-weighted hourly
rollups and weekly reports.  Every operator is a plain function from
DataFrames to DataFrames, so jobs compose them and Catalyst plans the whole.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
