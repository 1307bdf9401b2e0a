"""The ledger's rules as functions that SQL texts can call.

``register_rules`` adds them to the session as SQL functions, so Spark puts
their expressions into the plan of the calling query; no Python runs.

* ``ledger_time(text)``  the UTC instant that a raw date text denotes, or NULL
* ``ledger_date(text)``  its calendar date, or NULL
* ``ledger_debit(amount)``, ``ledger_credit(amount)``  the two sides of a signed amount

They give what ``functions.dates`` and ``functions.money`` give, never an
error, and don't depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]"
WHOLE_TEXT = rf"\A{DAY}([ T]{CLOCK}(:[0-5][0-9]([.][0-9]+)?)?(Z|[+-]{CLOCK})?)?\z"
OFFSET = rf"[+-]{CLOCK}\z"

# Parts of a text are taken by place, as WHOLE_TEXT fixes the places.
LEDGER_TIME = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ledger_time(raw STRING) RETURNS TIMESTAMP_NTZ
RETURN CASE WHEN rtrim(raw) RLIKE r'{WHOLE_TEXT}' THEN
  CAST(try_cast(left(raw, 10) AS DATE) AS TIMESTAMP_NTZ)
  + make_dt_interval(0,
      coalesce(try_cast(substr(raw, 12, 2) AS INT), 0),
      coalesce(try_cast(substr(raw, 15, 2) AS INT), 0),
      coalesce(try_cast(regexp_extract(raw, r'\\A.{{16}}:([0-9]{{2}}([.][0-9]{{1,6}})?)', 1) AS DECIMAL(18, 6)), 0))
  - CASE WHEN rtrim(raw) RLIKE r'.{{16}}.*{OFFSET}' THEN
      make_dt_interval(0, try_cast(left(right(rtrim(raw), 5), 2) AS INT), try_cast(right(rtrim(raw), 2) AS INT), 0)
      * CASE WHEN left(right(rtrim(raw), 6), 1) = '-' THEN -1 ELSE 1 END
    ELSE make_dt_interval(0, 0, 0, 0) END
END"""

RULES = (
    LEDGER_TIME,
    "CREATE OR REPLACE TEMPORARY FUNCTION ledger_date(raw STRING) RETURNS DATE RETURN CAST(ledger_time(raw) AS DATE)",
    "CREATE OR REPLACE TEMPORARY FUNCTION ledger_debit(amount DECIMAL(18, 2)) RETURNS DECIMAL(18, 2)"
    " RETURN CASE WHEN amount > 0 THEN amount ELSE 0 END",
    "CREATE OR REPLACE TEMPORARY FUNCTION ledger_credit(amount DECIMAL(18, 2)) RETURNS DECIMAL(18, 2)"
    " RETURN CASE WHEN amount < 0 THEN -amount ELSE 0 END",
)


def register_rules(spark: SparkSession) -> None:
    """Make the ledger's functions callable in this session's SQL."""
    for statement in RULES:
        spark.sql(statement)
