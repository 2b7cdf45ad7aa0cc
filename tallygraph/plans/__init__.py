"""Complete queries over a folder of input tables, and the file-to-file jobs.

Every query function has the signature ``(spark, folder) -> DataFrame`` where ``folder``
holds one Parquet dataset per input table (``<folder>/<table>.parquet``).
"""
