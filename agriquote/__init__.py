"""agriquote: a Spark-native engine for daily commodity price panels.

It lands raw quote snapshots, cleans and deduplicates them, loads a star
schema idempotently, and computes monthly trends, volume rankings, moving
averages, distribution summaries and outlier reports. Every operator is a
DataFrame -> DataFrame transformation built from Spark built-ins.
"""

__version__ = "0.1.0"
