"""Built-in jobs that run against a data directory. Each takes ``(spark, data_dir)`` and returns its result.

The directory contains the Parquet tables ``test_logs``, ``log_files``, ``log_feed``, ``error_taxonomy`` and
``reading_limits``; a job reads only the ones it needs. Jobs that write tables also accept ``output_dir``,
which defaults to a scratch directory that exists for the lifetime of the Spark application.
"""
