"""Household sensor and utility-meter analytics on Spark.

Subpackages:

* ``functions``: column expressions (days, times, exact sums);
* ``sources``: readers for readings, queue messages and event-log files;
* ``operators``: DataFrame operators (arrival-order scans, late routing,
  daily roll-ups, balances, the point store, delivery, quality views);
* ``plans``: jobs ``(spark, tables_dir) -> DataFrame`` and their writers;
* ``streaming``: Structured Streaming jobs with per-home state.
"""

__version__ = "0.1.0"
