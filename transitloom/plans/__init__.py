"""Batch jobs.

Every job takes a Spark session and the folder of input tables and returns a DataFrame. Jobs that write
data also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
