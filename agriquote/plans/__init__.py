"""Jobs: read the stored tables of a folder, run operators, return results.

Each job takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<name>.parquet``.
"""
