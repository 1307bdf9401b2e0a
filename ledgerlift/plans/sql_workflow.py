"""A migration written as SQL texts.

The user names outputs in order and gives a query for each, over the stored
tables ``accounts`` and ``journal_entries``. The ledger's own rules are
functions in these queries (see ``functions.sql_rules``). Each result is
written as CSV under its name. A failing query stops the run: what earlier
queries wrote stays, and its own and later outputs keep their old state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.sql_rules import register_rules
from ledgerlift.operators.membership import materialize
from ledgerlift.plans.migration import publish
from ledgerlift.session import join_path
from ledgerlift.sources.csv_io import write_csv
from ledgerlift.sources.tables import load_if_absent

LINES = """
lines AS (
  SELECT j.transaction_id, ledger_date(j.transaction_date) AS transaction_date, j.account_number, a.account_name,
         ledger_debit(j.amount) AS debit_amount, ledger_credit(j.amount) AS credit_amount, a.known
  FROM journal_entries j LEFT JOIN (SELECT *, true AS known FROM accounts) a USING (account_number)
), flagged AS (
  SELECT * EXCEPT (known), if(known AND year(transaction_date) = 2024, 1, 0) AS is_valid_transaction FROM lines
)"""

TRANSFORMED = f"WITH {LINES} SELECT * FROM flagged"

VALIDATION = """
SELECT * FROM (
  SELECT transaction_id, CAST(sum(ledger_debit(amount)) AS DECIMAL(38, 2)) AS total_debits,
         CAST(sum(ledger_credit(amount)) AS DECIMAL(38, 2)) AS total_credits
  FROM journal_entries GROUP BY transaction_id
) WHERE total_debits <> total_credits ORDER BY transaction_id NULLS FIRST LIMIT 10"""

SUMMARY = f"""
WITH {LINES}, settled AS (
  SELECT transaction_id FROM flagged GROUP BY transaction_id HAVING sum(debit_amount - credit_amount) = 0
)
SELECT account_name, CAST(sum(debit_amount - credit_amount) AS DECIMAL(38, 2)) AS final_balance
FROM flagged LEFT SEMI JOIN settled USING (transaction_id)
WHERE is_valid_transaction = 1 GROUP BY account_name"""

QUERIES = (("transformed", TRANSFORMED), ("validation", VALIDATION), ("summary", SUMMARY))


def run_queries(
    spark: SparkSession, journal: DataFrame, accounts: DataFrame, out_dir: str, warehouse: str, queries: Sequence[tuple[str, str]] = QUERIES
) -> DataFrame:
    """Run the named queries in order, write each result to ``<out_dir>/<name>.csv`` and return the last one's rows.

    The tables are loaded when they aren't stored yet.
    """
    if not queries:
        raise ValueError("no queries to run")
    load_if_absent(spark, {"accounts": accounts, "journal_entries": journal}, warehouse)
    register_rules(spark)
    for name, query in queries:
        rows = materialize(spark.sql(query), name)
        publish(spark, lambda path: write_csv(rows, path), join_path(out_dir, f"{name}.csv"))
    return rows
