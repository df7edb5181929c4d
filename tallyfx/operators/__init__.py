"""DataFrame -> DataFrame operators, grouped by concern.

* ``trades``      staging, newest versions, confirmed trades, flows, late impact
* ``positions``   snapshot staging, the calendar and the daily position chain
* ``reconcile``   snapshot and chain breaks, reconciliation and its summaries
* ``alerts``      limit, carry-forward and stale-position alerts, cooldown
* ``reports``     exposure, staleness, restatement and limit statistics
* ``quality``     assertions, blotter profile and schema drift
* ``merge``       incremental upsert of the confirmed-trades table
* ``ledger``      message validation, signed entries and ledger positions
"""
