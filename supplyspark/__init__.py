"""supplyspark: supply-chain cleaning, star-schema loading and KPIs on Spark.

The package is layered:

* ``functions`` -- Column expressions (label rules, calendar parts, SLA flags).
* ``operators`` -- generic DataFrame operators (keep-first, dense keys,
  profiling, integrity checks, period windows).
* ``sources`` -- typed reads of the raw extracts, the table store that
  writes and re-reads tables all-or-nothing, CSV import and export.
* ``plans`` -- the supply-chain logic: cleaning, dimensions, facts and KPIs.
* ``streaming`` -- Structured Streaming versions of the landing jobs.
* ``jobs`` -- one function per runnable job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
