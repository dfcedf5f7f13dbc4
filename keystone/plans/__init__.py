"""Named jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Jobs that must store a
table write it under the session's shared folder (``spark.checkpoint.dir``) and return the
stored rows.
"""
