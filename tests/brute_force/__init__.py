"""Naive single-machine reference implementations used to verify the results of the Spark jobs."""
