"""Predefined queries: functions of `(spark, data_dir)` that run one job or report end to end.

Queries read the tables in `hirelake.sources.dataset` and write only to a scratch directory.
Where a result can be expressed in SQL, a `*_SQL` constant next to the query holds the DuckDB
equivalent, and the tests check that both return the same rows.
"""
