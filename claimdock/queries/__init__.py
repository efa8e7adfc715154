"""Named jobs and reports over a directory of exported tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The directory is treated as read-only: jobs
write their layers to scratch space and start from the exported tables without copying them.

Most modules have a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a
reference.
"""
