"""patronlens: customer-behaviour analytics on Spark.

Classifies movie reviews, flattens XML review activity logs, loads and types purchase
exports, stages dated Parquet snapshots and builds a star schema of customer spend and
review sentiment.  Every job is expressed with Spark's DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
