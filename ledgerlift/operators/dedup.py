"""Repeated and re-sent journal lines, and possible double entries.

Exact repeats are dropped with a distinct over all columns. A line re-sent in
a later batch differs only in ``batch_id`` and ``loaded_at``; the first copy
loaded wins, chosen with a ``min`` over a (loaded_at, batch_id) struct, which
Spark aggregates partially, so a heavily repeated line never gathers in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.dates import duckdb_date_sql, normalize_date
from ledgerlift.schema import JOURNAL_COLUMNS

LINE_KEY = ["transaction_id", "line_number", "transaction_date", "account_number", "amount", "description"]


def journal_exact_dedup(journal: DataFrame) -> DataFrame:
    """One row per distinct journal row, comparing all columns (NULL equals NULL)."""
    return journal.select(*JOURNAL_COLUMNS).distinct()


def journal_resent_dedup(journal: DataFrame) -> DataFrame:
    """One copy of each line sent more than once: earliest ``loaded_at``, then smallest ``batch_id``."""
    first = journal.groupBy(*LINE_KEY).agg(F.min(F.struct("loaded_at", "batch_id")).alias("_first"))
    return first.select(
        *LINE_KEY, F.col("_first.batch_id").alias("batch_id"), F.col("_first.loaded_at").alias("loaded_at")
    ).select(*JOURNAL_COLUMNS)


def possible_duplicate_entries(journal: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of transactions posting the same amount to the same account within ``max_days``.

    A band join: one side is repeated once per day offset in
    ``[-max_days, max_days]`` so the match is an equi-join on (account,
    amount, day). No cross join is planned; only pairs that actually match
    are produced. Lines are reduced to distinct (transaction, account,
    amount, date) first, since repeats cannot add a match.
    """
    lines = (
        journal.where(
            F.col("transaction_id").isNotNull()
            & F.col("account_number").isNotNull()
            & F.col("amount").isNotNull()
            & (F.col("amount") != 0)
        )
        .select(
            "transaction_id",
            "account_number",
            "amount",
            normalize_date("transaction_date").alias("d"),
        )
        .where(F.col("d").isNotNull())
        .distinct()
    )
    left = lines.select(
        F.col("transaction_id").alias("first_id"), "account_number", "amount", F.col("d").alias("day")
    )
    offsets = F.sequence(F.lit(-max_days), F.lit(max_days))
    right = lines.select(
        F.col("transaction_id").alias("second_id"),
        "account_number",
        "amount",
        F.explode(F.transform(offsets, lambda o: F.date_add(F.col("d"), o))).alias("day"),
    )
    pairs = left.join(right, ["account_number", "amount", "day"]).where(
        F.col("first_id") < F.col("second_id")
    )
    shared = pairs.select("first_id", "second_id", "account_number", "amount").distinct()
    return shared.groupBy("first_id", "second_id").agg(F.count(F.lit(1)).alias("matches"))


# DuckDB SQL stating the same results, used as test oracles.
JOURNAL_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM journal_entries"

JOURNAL_RESENT_DEDUP_SQL = """
SELECT transaction_id, line_number, transaction_date, account_number, amount, description,
       arg_min(batch_id, (loaded_at, batch_id)) AS batch_id, min(loaded_at) AS loaded_at
FROM journal_entries
GROUP BY transaction_id, line_number, transaction_date, account_number, amount, description"""

POSSIBLE_DUPLICATE_ENTRIES_SQL = f"""
WITH l AS (
  SELECT DISTINCT transaction_id, account_number, amount, {duckdb_date_sql('j.transaction_date')} AS d
  FROM journal_entries j
  WHERE transaction_id IS NOT NULL AND account_number IS NOT NULL AND amount IS NOT NULL AND amount <> 0
), v AS (SELECT * FROM l WHERE d IS NOT NULL)
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id,
       count(DISTINCT (a.account_number, a.amount)) AS matches
FROM v a JOIN v b ON a.account_number = b.account_number AND a.amount = b.amount
 AND a.transaction_id < b.transaction_id AND abs(date_diff('day', a.d, b.d)) <= 3
GROUP BY 1, 2"""
