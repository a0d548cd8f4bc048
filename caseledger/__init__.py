"""caseledger: a Spark-native registry of incidents, operations and the people and
equipment involved.

The library loads raw feeds, repairs them by rule, checks keys, references and value
constraints, keeps an audit log of arrivals, applies bulk adjustments, and publishes
per-role views and success statistics.  Every job is a function from DataFrames (or a
folder of Parquet tables) to a DataFrame, built from Spark's own expressions so that
Catalyst can prune, push down and plan the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
