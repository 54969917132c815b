"""Every job and analysis, exposed as a function of `(spark, data_dir)` over a snapshot directory.

Queries that write use a new warehouse under `spark.checkpoint.dir`, so the snapshot is never modified
and queries are isolated from each other. Where a result can be expressed in plain SQL, a `*_SQL` constant
next to the query provides a brute-force DuckDB reference implementation, and the tests compare the two.
"""
