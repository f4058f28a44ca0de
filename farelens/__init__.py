"""farelens: flight-fare analytics as Spark DataFrame jobs.

The package turns a table of priced itinerary offers (plus airport lookups,
map-page route searches, chat questions, model responses and exported fare
files) into route, fare and travel-time reports.  Every job is a composition of
built-in Spark SQL expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``functions``  -- Column expressions (durations, geometry, text, JSON, dates).
* ``sources``    -- table readers with explicit schemas, JSON Lines and CSV readers.
* ``sinks``      -- JSON Lines, per-origin CSV and SQL text writers.
* ``operators``  -- reusable DataFrame steps: cleaning, exact means, lookups.
* ``plans``      -- the reports themselves, each with a ``run_*`` job taking
  ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the incremental reports.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
