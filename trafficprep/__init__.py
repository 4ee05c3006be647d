"""Spark jobs that turn packet captures into flow tables, packet vectors and reports.

The package is a set of lazy ``DataFrame -> DataFrame`` operators (``operators``),
``Column -> Column`` helpers (``functions``), readers (``sources``), writers (``sinks``),
end-to-end jobs (``plans``) and incremental versions of them (``streaming``).  All work
runs inside the caller's ``SparkSession``; nothing is collected to the driver except
the small, size-checked class vocabulary.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
