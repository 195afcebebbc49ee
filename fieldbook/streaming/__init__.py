"""Incremental jobs that ingest Parquet files from landing folders.

Each call processes the files added since the previous call, updates a stored table and returns it.
Late data is always accepted, so no job sets a watermark. State is kept in Spark's state store when
it is one small row per key, and in Parquet when it is a history.
"""
