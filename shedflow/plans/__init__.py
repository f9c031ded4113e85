"""Named queries. Each takes a SparkSession and a store path, and returns a DataFrame.

Queries never modify the store. A query that wraps a job runs the actual job, writes its output to a new
directory under ``spark.checkpoint.dir``, and returns rows from that output.
"""
