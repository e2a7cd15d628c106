"""airledger: hourly air-quality readings on a geographic grid, processed with Spark.

The package turns archived lookup responses into a typed readings table, merges new
readings insert-only, plans backfills from coverage gaps, computes per-place statistics
for all time and each month, ranks places with a confidence-aware sort key and publishes
map-ready documents. Every step is a DataFrame transformation; I/O lives in ``sources``,
``sinks`` and the jobs in ``plans``.
"""

__version__ = "0.1.0"
