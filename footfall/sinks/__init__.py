"""Sinks that store results as plain, immutable Parquet directories.

Streaming jobs write to the tables defined in `tables` and `logs`, and can forward their changes to a writer
such as the one in `published`. Batch jobs publish their output through `releases`.
"""
