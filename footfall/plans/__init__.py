"""Predefined queries. Each takes a SparkSession and a site's input directory, and returns a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir` and return the job's
output. To set the output directory or other parameters, call the job or operator directly.
"""
