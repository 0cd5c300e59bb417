"""End-to-end jobs and the named queries built from them.

Each named query is a function of ``(spark, data_dir)``: it reads the
Parquet tables of ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a
DataFrame.  Jobs that write files take their output paths as arguments.
"""
