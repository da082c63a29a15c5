"""Streaming jobs that incrementally update tables as feed events and dump files arrive.

Each job takes streaming DataFrames and an output folder, and returns the running query. When restarted on
the same folder, it resumes with exactly-once semantics. Its outputs are the ``LiveTable`` constants
in the same module: ``PRODUCT_STATS.read(Store.open(spark, folder))`` reads the table as of the last completed batch.
"""
