"""Balances over time: trial balance, monthly and daily balances, as-of balances,
and activity totals per day, batch and account.

Period balances count each valid journal row once (a row is valid when its
normalised date is in the fiscal year and its account is in the chart),
however many chart rows share its number. Lines are first aggregated per
(account, period) with partial aggregation; running balances are windows
over those few rows per account, never over raw lines, so a hot account
costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.dates import duckdb_date_sql, month_start, normalize_date, utc_date_of
from ledgerlift.functions.money import TOTAL, credit, debit, total
from ledgerlift.operators.journal import FISCAL_YEAR, valid_postings


def _signed(c: str = "amount"):
    return F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)


def trial_balance(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Debits, credits, net balance and line count per account number over valid lines."""
    valid = valid_postings(journal, accounts, year)
    return valid.groupBy("account_number").agg(
        total(debit("amount")).alias("debits"),
        total(credit("amount")).alias("credits"),
        (total(debit("amount")) - total(credit("amount"))).cast(TOTAL).alias("balance"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_account_balances(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Net movement and closing balance per account and month of the year."""
    valid = valid_postings(journal, accounts, year)
    monthly = valid.groupBy("account_number", month_start("txn_date").alias("month")).agg(
        total(_signed()).alias("movement")
    )
    upto = Window.partitionBy("account_number").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "account_number", "month", "movement", F.sum("movement").over(upto).cast(TOTAL).alias("closing_balance")
    )


def running_account_balance(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Daily movement, running balance and line count per account through the year."""
    valid = valid_postings(journal, accounts, year)
    daily = valid.groupBy("account_number", "txn_date").agg(
        total(_signed()).alias("day_movement"),
        F.count(F.lit(1)).alias("day_lines"),
    )
    upto = Window.partitionBy("account_number").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "account_number",
        "txn_date",
        "day_movement",
        F.sum("day_movement").over(upto).cast(TOTAL).alias("running_balance"),
        "day_lines",
    )


def account_balance_as_of(
    journal: DataFrame,
    accounts: DataFrame,
    as_of: dt.date = dt.date(2024, 6, 30),
    year: int = FISCAL_YEAR,
) -> DataFrame:
    """Balance and latest posting date per account from valid lines dated on or before ``as_of``."""
    valid = valid_postings(journal, accounts, year).where(F.col("txn_date") <= F.lit(as_of))
    return valid.groupBy("account_number").agg(
        total(_signed()).alias("balance"), F.max("txn_date").alias("last_date")
    )


def daily_journal_totals(journal: DataFrame) -> DataFrame:
    """Lines, debits, credits and transactions per normalised date (NULL for unreadable)."""
    dated = journal.select(
        normalize_date("transaction_date").alias("txn_date"), "transaction_id", "amount"
    )
    return dated.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("lines"),
        total(debit("amount")).alias("debits"),
        total(credit("amount")).alias("credits"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def top_accounts_by_activity(journal: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the largest gross posting volume (sum of absolute amounts)."""
    per_account = (
        journal.where(F.col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(
            total(F.abs(F.col("amount"))).alias("activity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    order = [F.desc("activity"), F.asc("account_number")]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_number",
        "activity",
        "lines",
    )


def batch_load_summary(journal: DataFrame) -> DataFrame:
    """Lines, transactions, load window and amounts per load batch."""
    return journal.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        total(debit("amount")).alias("debits"),
        total(credit("amount")).alias("credits"),
    )


def late_lines(journal: DataFrame, max_lag: int = 30) -> DataFrame:
    """Lines with a readable date loaded more than ``max_lag`` days after it, with ``month`` and ``lag_days``."""
    dated = journal.select(
        normalize_date("transaction_date").alias("txn_date"), "loaded_at", "amount"
    ).where(F.col("txn_date").isNotNull())
    lagged = dated.withColumn("lag_days", F.datediff(utc_date_of("loaded_at"), F.col("txn_date")))
    return lagged.where(F.col("lag_days") > max_lag).withColumn("month", month_start("txn_date"))


def late_loaded_lines(journal: DataFrame, max_lag: int = 30) -> DataFrame:
    """Per posting month: late lines, their absolute amount and the largest lag."""
    return late_summary(late_lines(journal, max_lag))


def late_summary(late: DataFrame) -> DataFrame:
    return late.groupBy("month").agg(
        F.count(F.lit(1)).alias("late_lines"),
        total(F.abs(F.col("amount"))).alias("late_amount"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


# DuckDB SQL stating the same results, used as test oracles.
_VALID_CTE_SQL = f"""
valid AS (
  SELECT j.*, {duckdb_date_sql('j.transaction_date')} AS txn_date FROM journal_entries j
  WHERE j.account_number IN (SELECT account_number FROM accounts)
),
v AS (SELECT * FROM valid WHERE year(txn_date) = 2024)"""

TRIAL_BALANCE_SQL = f"""WITH {_VALID_CTE_SQL}
SELECT account_number,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS debits,
       coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS credits,
       coalesce(sum(amount), 0) AS balance, count(*) AS lines
FROM v GROUP BY account_number"""

MONTHLY_ACCOUNT_BALANCES_SQL = f"""WITH {_VALID_CTE_SQL},
m AS (SELECT account_number, date_trunc('month', txn_date) AS month, coalesce(sum(amount), 0) AS movement
      FROM v GROUP BY 1, 2)
SELECT account_number, CAST(month AS DATE) AS month, movement,
       sum(movement) OVER (PARTITION BY account_number ORDER BY month) AS closing_balance
FROM m"""

RUNNING_ACCOUNT_BALANCE_SQL = f"""WITH {_VALID_CTE_SQL},
d AS (SELECT account_number, txn_date, coalesce(sum(amount), 0) AS day_movement, count(*) AS day_lines
      FROM v GROUP BY 1, 2)
SELECT account_number, txn_date, day_movement,
       sum(day_movement) OVER (PARTITION BY account_number ORDER BY txn_date) AS running_balance, day_lines
FROM d"""

ACCOUNT_BALANCE_AS_OF_SQL = f"""WITH {_VALID_CTE_SQL}
SELECT account_number, coalesce(sum(amount), 0) AS balance, max(txn_date) AS last_date
FROM v WHERE txn_date <= DATE '2024-06-30' GROUP BY account_number"""

DAILY_JOURNAL_TOTALS_SQL = f"""
SELECT txn_date, count(*) AS lines,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS debits,
       coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS credits,
       count(DISTINCT transaction_id) AS transactions
FROM (SELECT {duckdb_date_sql('j.transaction_date')} AS txn_date, transaction_id, amount FROM journal_entries j)
GROUP BY txn_date"""

TOP_ACCOUNTS_BY_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY activity DESC, account_number) AS INT) AS rank,
       account_number, activity, lines
FROM (SELECT account_number, coalesce(sum(abs(amount)), 0) AS activity, count(*) AS lines
      FROM journal_entries WHERE account_number IS NOT NULL GROUP BY account_number)
ORDER BY activity DESC, account_number LIMIT 20"""

BATCH_LOAD_SUMMARY_SQL = """
SELECT batch_id, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS debits,
       coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS credits
FROM journal_entries GROUP BY batch_id"""

LATE_LOADED_LINES_SQL = f"""
WITH d AS (
  SELECT {duckdb_date_sql('j.transaction_date')} AS txn_date, j.loaded_at, j.amount FROM journal_entries j
), l AS (
  SELECT txn_date, amount,
         date_diff('day', txn_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag_days
  FROM d WHERE txn_date IS NOT NULL
)
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS late_lines,
       coalesce(sum(abs(amount)), 0) AS late_amount, CAST(max(lag_days) AS INT) AS max_lag_days
FROM l WHERE lag_days > 30 GROUP BY 1"""


CLOSE_DAYS = 10


def period_close_check(journal: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Per posting month: can the period be signed off?

    A transaction belongs to the month of its earliest readable date (NULL
    month when none is readable); it is unbalanced when its raw debits and
    credits differ. A line belongs to the month of its own date and is late
    when it was loaded (UTC date) more than ``close_days`` days after the
    month's last day. ``closed`` holds when the month has no unbalanced
    transaction and no late line. Both sides are aggregated before they
    meet, so the final join is between two tables of one row per month.
    """
    dated = journal.select(
        "transaction_id", "amount", "loaded_at", normalize_date("transaction_date").alias("d")
    )
    per_txn = (
        dated.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min("d").alias("first_date"),
            total(debit("amount")).alias("dr"),
            total(credit("amount")).alias("cr"),
        )
        .groupBy(month_start("first_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("dr") != F.col("cr")).alias("unbalanced_transactions"),
        )
    )
    deadline = F.date_add(F.last_day("d"), close_days)
    per_line = dated.groupBy(month_start("d").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("d").isNotNull() & (utc_date_of("loaded_at") > deadline)).alias("late_lines"),
    )
    joined = per_line.join(per_txn, per_line["month"].eqNullSafe(per_txn["month"]), "full")
    month = F.coalesce(per_line["month"], per_txn["month"])
    unbalanced = F.coalesce(F.col("unbalanced_transactions"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        month.alias("month"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        unbalanced.alias("unbalanced_transactions"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        late.alias("late_lines"),
        ((unbalanced == 0) & (late == 0)).alias("closed"),
    )


PERIOD_CLOSE_CHECK_SQL = f"""
WITH d AS (
  SELECT j.transaction_id, j.amount, j.loaded_at, {duckdb_date_sql('j.transaction_date')} AS d
  FROM journal_entries j
), t AS (
  SELECT transaction_id, min(d) AS first_date,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS dr,
         sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS cr
  FROM d WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), pt AS (
  SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, count(*) AS transactions,
         count(*) FILTER (WHERE dr <> cr) AS unbalanced_transactions
  FROM t GROUP BY 1
), pl AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS lines,
         count(*) FILTER (WHERE d IS NOT NULL
           AND CAST(timezone('UTC', loaded_at) AS DATE) > last_day(d) + INTERVAL 10 DAY) AS late_lines
  FROM d GROUP BY 1
)
SELECT coalesce(pl.month, pt.month) AS month,
       CAST(coalesce(pt.transactions, 0) AS BIGINT) AS transactions,
       CAST(coalesce(pt.unbalanced_transactions, 0) AS BIGINT) AS unbalanced_transactions,
       CAST(coalesce(pl.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(pl.late_lines, 0) AS BIGINT) AS late_lines,
       coalesce(pt.unbalanced_transactions, 0) = 0 AND coalesce(pl.late_lines, 0) = 0 AS closed
FROM pl FULL JOIN pt ON pl.month IS NOT DISTINCT FROM pt.month"""
