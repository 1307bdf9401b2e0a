"""Double-entry ledger migration and checking on Apache Spark.

The package turns a chart of accounts and a journal of signed amounts into
normalised, flagged journal lines, transaction balance checks, account
balances, quality metrics with a pass/fail gate, and text and CSV outputs.
Every operator is a function from DataFrames to DataFrames built from Spark
built-ins, so Catalyst plans the work and executors do it; reads and writes
sit at the edges in ``ledgerlift.sources``.

Sub-packages:

* ``functions``  column expressions (date parsing, debit/credit split, names)
* ``operators``  DataFrame-to-DataFrame ledger operators
* ``sources``    ledger readers, CSV parsing and writing, stored tables
* ``plans``      whole jobs: the migration run, restart, report rendering
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
