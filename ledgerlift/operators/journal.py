"""Normalising and flagging journal lines.

``transform_journal`` is the heart of the migration: every journal line is
joined (left) to the chart of accounts, its raw date text is read, its signed
amount is split into a debit and a credit, and it is flagged valid when its
date falls in the fiscal year and its account exists in the chart.

The chart has a fixed, small size, so it is broadcast after its row count is
checked; the journal is never shuffled for the join, which also keeps a hot
account (one account may carry a large share of all lines) from landing in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.dates import duckdb_date_sql, in_year, normalize_date
from ledgerlift.functions.money import credit, debit, total
from ledgerlift.schema import TRANSFORMED_COLUMNS
from ledgerlift.session import bounded_broadcast

FISCAL_YEAR = 2024
IN_CHART = "_in_chart"


def chart_side(accounts: DataFrame) -> DataFrame:
    """Chart rows with a marker column that is never NULL on a match.

    The marker, not the name, tells a match apart from no match, so an
    account whose name is NULL still counts as present.
    """
    chart = accounts.select("account_number", "account_name", F.lit(True).alias(IN_CHART))
    return bounded_broadcast(chart)


def enrich_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join of lines to the chart on ``account_number``.

    A line matching k chart rows appears k times; an unmatched or NULL
    account line appears once with NULL ``account_name``. Adds the marker
    column ``_in_chart`` (NULL when unmatched).
    """
    return lines.join(chart_side(accounts), on="account_number", how="left")


def validity_flag(txn_date: str = "transaction_date", year: int = FISCAL_YEAR):
    """1 when the normalised date is in ``year`` and the line matched the chart; else 0."""
    ok = in_year(F.col(txn_date), year) & F.col(IN_CHART).isNotNull()
    return F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int")


def transform_journal(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """One normalised, flagged row per journal line per matching chart row."""
    lines = journal.select("transaction_id", "transaction_date", "account_number", "amount")
    joined = enrich_accounts(lines, accounts)
    return joined.select(
        F.col("transaction_id"),
        normalize_date("transaction_date").alias("transaction_date"),
        F.col("account_number"),
        F.col("account_name"),
        debit("amount").alias("debit_amount"),
        credit("amount").alias("credit_amount"),
        F.col(IN_CHART),
    ).select(*TRANSFORMED_COLUMNS[:-1], validity_flag(year=year).alias("is_valid_transaction"))


def invalid_reason(year: int = FISCAL_YEAR):
    date_ok = in_year(F.col("transaction_date"), year)
    account_ok = F.col(IN_CHART).isNotNull()
    return (
        F.when(~date_ok & ~account_ok, F.lit("date_and_account"))
        .when(~date_ok, F.lit("date"))
        .when(~account_ok, F.lit("account"))
    )


def invalid_lines(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Transformed lines flagged invalid, with the reason they failed.

    ``date`` when the date is unreadable or outside the year, ``account``
    when no chart row matched, ``date_and_account`` when both fail.
    """
    lines = journal.select("transaction_id", "transaction_date", "account_number", "amount")
    joined = enrich_accounts(lines, accounts).select(
        "transaction_id",
        normalize_date("transaction_date").alias("transaction_date"),
        "account_number",
        "account_name",
        debit("amount").alias("debit_amount"),
        credit("amount").alias("credit_amount"),
        IN_CHART,
    )
    return joined.select(*TRANSFORMED_COLUMNS[:-1], invalid_reason(year).alias("invalid_reason")).where(
        F.col("invalid_reason").isNotNull()
    )


def invalid_line_reasons(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Count and amounts of invalid lines per failure reason."""
    return invalid_lines(journal, accounts, year).groupBy("invalid_reason").agg(
        F.count(F.lit(1)).alias("lines"),
        total("debit_amount").alias("debits"),
        total("credit_amount").alias("credits"),
    )


def valid_postings(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Journal rows whose date is in ``year`` and whose account is in the chart, each counted once.

    Unlike the left join of ``transform_journal``, a journal row matching
    several chart rows is kept once: the chart is reduced to its distinct
    account numbers and used as a (broadcast) semi-join. Adds ``txn_date``.
    """
    numbers = bounded_broadcast(accounts.select("account_number").distinct())
    dated = journal.withColumn("txn_date", normalize_date("transaction_date"))
    return dated.where(in_year(F.col("txn_date"), year)).join(numbers, "account_number", "left_semi")


# DuckDB SQL stating the same results, used as test oracles over views named
# after the ledger tables.
_DATE = duckdb_date_sql("j.transaction_date")
TRANSFORMED_CTE_SQL = f"""
dated AS (
  SELECT j.transaction_id, {_DATE} AS transaction_date, j.account_number, j.amount
  FROM journal_entries j
),
chart AS (SELECT account_number, account_name, 1 AS hit FROM accounts),
transformed_raw AS (
  SELECT d.transaction_id, d.transaction_date, d.account_number, c.account_name,
         CAST(CASE WHEN d.amount > 0 THEN d.amount ELSE 0 END AS DECIMAL(18,2)) AS debit_amount,
         CAST(CASE WHEN d.amount < 0 THEN -d.amount ELSE 0 END AS DECIMAL(18,2)) AS credit_amount,
         coalesce(year(d.transaction_date) = 2024, false) AS date_ok,
         c.hit IS NOT NULL AS account_ok
  FROM dated d LEFT JOIN chart c ON d.account_number = c.account_number
),
transformed AS (
  SELECT transaction_id, transaction_date, account_number, account_name, debit_amount, credit_amount,
         CASE WHEN date_ok AND account_ok THEN 1 ELSE 0 END AS is_valid_transaction
  FROM transformed_raw
)"""

TRANSFORM_JOURNAL_SQL = f"WITH {TRANSFORMED_CTE_SQL} SELECT * FROM transformed"

INVALID_LINES_SQL = f"""WITH {TRANSFORMED_CTE_SQL}
SELECT transaction_id, transaction_date, account_number, account_name, debit_amount, credit_amount,
       CASE WHEN NOT date_ok AND NOT account_ok THEN 'date_and_account'
            WHEN NOT date_ok THEN 'date' ELSE 'account' END AS invalid_reason
FROM transformed_raw WHERE NOT (date_ok AND account_ok)"""

INVALID_LINE_REASONS_SQL = f"""WITH {TRANSFORMED_CTE_SQL},
inv AS (
  SELECT debit_amount, credit_amount,
         CASE WHEN NOT date_ok AND NOT account_ok THEN 'date_and_account'
              WHEN NOT date_ok THEN 'date' ELSE 'account' END AS invalid_reason
  FROM transformed_raw WHERE NOT (date_ok AND account_ok)
)
SELECT invalid_reason, count(*) AS lines, sum(debit_amount) AS debits, sum(credit_amount) AS credits
FROM inv GROUP BY invalid_reason"""
