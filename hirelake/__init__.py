"""Job-posting analytics on Apache Spark.

Raw API responses are ingested (bronze), transformed into one enriched row per posting (silver) and
aggregated for a dashboard (gold). Reports, streaming jobs and models share the same logic.
"""

__version__ = "0.2.0"
