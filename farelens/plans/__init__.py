"""The reports.  Each module holds pure ``DataFrame -> DataFrame`` functions,
``run_*`` jobs that take ``(spark, tables_dir)`` and read the input tables of
that folder, and DuckDB SQL constants stating the same results for tests."""
