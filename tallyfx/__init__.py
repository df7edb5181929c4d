"""tallyfx: currency position analytics on Spark.

The package turns a versioned log of currency trades and an official daily
position report into exact daily net open positions (NOP), reconciles the two,
raises position-limit, carry-forward and stale-position alerts behind a
cooldown, and keeps an append-only trade ledger with live and end-of-day
positions.

Layout:

* ``functions``  column expressions (exact money, dates, JSON, alert text)
* ``operators``  DataFrame -> DataFrame transforms, one concern per module
* ``sources``    declared schemas, table readers and the versioned table store
* ``plans``      whole jobs of ``(spark, source_dir)`` and their reference SQL
* ``streaming``  Structured Streaming jobs for the ledger, blotter and alerts
"""

__version__ = "0.1.0"
