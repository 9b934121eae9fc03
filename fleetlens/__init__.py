"""fleetlens: vehicle telemetry analytics on Apache Spark.

Readings arrive as JSON messages on a topic (or as dropped JSON array
files). fleetlens decodes, validates and de-duplicates them, computes
per-vehicle-type metrics, hourly traffic by district and alert summaries,
loads them into a search store of typed tables, and answers the store's
searches, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
