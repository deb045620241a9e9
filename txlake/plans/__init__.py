"""Batch jobs. Each reads lab tables from a directory, applies operators, writes its output and returns a DataFrame.

Every job takes `(spark, data_dir)`. Jobs that write output also take `out_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""
