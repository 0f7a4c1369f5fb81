"""Set-top-box quality telemetry analytics on Spark.

The package turns raw device report lines into typed message tables, routes
playback failures to their own feed, profiles quality metrics while honouring
their "unknown" markers, keeps soft cluster-membership tables for devices and
attribute values, and clusters reports with batch and streaming k-means.
Every job is a DataFrame plan: parsing, profiling, joins and model updates run
on the executors; only k-means models of k small vectors visit the driver.
"""

__version__ = "0.1.0"
