"""End-to-end jobs and the stored queries, one ``(spark, folder)`` function per
query, with DuckDB reference SQL for tests in the ``*_sql`` modules."""
