"""Streaming jobs that incrementally update stored tables as rows arrive in the lab's tables.

Each module provides `start`, which returns the running queries, and a job that takes `(spark, data_dir, out_dir)`,
processes the data that has arrived since its last run, and returns the stored table. Late rows are never dropped, so
no job sets a watermark.
"""
