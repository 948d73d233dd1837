"""ticktier: sensor time-series ingestion, rollup tiers and chart downsampling on Spark.

Sensors sample once a second and deliver sixty samples per minute.  The package
validates and stores those readings, keeps minute, hour, day and week
average/minimum/maximum tiers current as new and late data arrives, downsamples
series for charts with Largest-Triangle-Three-Buckets, and maintains the
time-partitioned Parquet tables that hold all of it.  Everything is expressed with
the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
