"""Queries and whole jobs over the passenger, digit, page and upload tables.

Every query is a function of ``(spark, root)`` where ``root`` is the folder
holding the parquet tables; it returns a DataFrame and leaves collecting to
the caller. Jobs also write their result tables and a run report.
"""
