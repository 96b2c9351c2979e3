"""Ready-to-run taxi queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Queries that run a job do so in a scratch lakehouse and return the output written there.
"""
