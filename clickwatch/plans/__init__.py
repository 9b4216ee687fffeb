"""End-to-end jobs over stored tables: each takes ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Jobs
that write (tables, sink folders, checkpoints) do so under the session's
``spark.checkpoint.dir``.
"""
