"""The retail analyses, each a function ``(spark, tables, ...) -> DataFrame``, and the jobs
built from them (dashboard pages, refresh, table checks)."""
