"""Checks of the chart of accounts against itself and against the journal.

The chart is small and fixed in size, but nothing about it is enforced: a
number can be listed twice, two numbers can share a name, names can differ
only by case or spacing, and journal lines can post to numbers the chart
lacks. These operators find each case before the migration runs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerlift.functions.money import credit, debit, total
from ledgerlift.session import bounded_broadcast


def duplicate_account_numbers(accounts: DataFrame) -> DataFrame:
    """Numbers listed more than once, with how many listings and distinct names."""
    return (
        accounts.groupBy("account_number")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("account_name").alias("names"),
        )
        .where(F.col("listings") >= 2)
    )


def shared_account_names(accounts: DataFrame) -> DataFrame:
    """Names (exact) held by two or more distinct account numbers."""
    return (
        accounts.where(F.col("account_name").isNotNull())
        .groupBy("account_name")
        .agg(
            F.count_distinct("account_number").alias("numbers"),
            F.min("account_number").alias("lowest_number"),
        )
        .where(F.col("numbers") >= 2)
    )


def canonical_name_text(name: str) -> str:
    """NFC form, outer white space removed, inner runs made one space, full case folding."""
    text = unicodedata.normalize("NFC", name)
    return " ".join(text.split()).casefold()


@pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Vectorised ``canonical_name_text`` over a batch of names (NULL stays NULL)."""
    return names.map(lambda s: None if s is None else canonical_name_text(s))


def account_name_variants(accounts: DataFrame) -> DataFrame:
    """Canonical names covering two or more distinct stored names."""
    named = accounts.where(F.col("account_name").isNotNull()).select(
        "account_number", "account_name"
    )
    # Canonicalise each distinct stored name once, not once per chart row.
    forms = named.select("account_name").distinct().withColumn(
        "canonical_name", canonical_name("account_name")
    )
    return (
        named.join(forms, "account_name")
        .groupBy("canonical_name")
        .agg(
            F.count_distinct("account_name").alias("variants"),
            F.count_distinct("account_number").alias("account_numbers"),
        )
        .where(F.col("variants") >= 2)
    )


def unused_accounts(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Chart numbers no journal line posts to, with their smallest non-NULL name."""
    used = journal.where(F.col("account_number").isNotNull()).select("account_number").distinct()
    chart = accounts.groupBy("account_number").agg(F.min("account_name").alias("account_name"))
    return chart.join(used, "account_number", "left_anti")


def orphan_account_lines(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Journal account numbers absent from the chart (and NULL), with their volume.

    The chart's distinct numbers are broadcast after a size check, so the
    journal is filtered in place; only the orphan lines are aggregated.
    """
    numbers = bounded_broadcast(accounts.select("account_number").distinct())
    orphans = journal.join(numbers, "account_number", "left_anti")
    return orphans.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        total(debit("amount")).alias("debits"),
        total(credit("amount")).alias("credits"),
    )


# DuckDB SQL stating the same results, used as test oracles.
DUPLICATE_ACCOUNT_NUMBERS_SQL = """
SELECT account_number, count(*) AS listings, count(DISTINCT account_name) AS names
FROM accounts GROUP BY account_number HAVING count(*) >= 2"""

SHARED_ACCOUNT_NAMES_SQL = """
SELECT account_name, count(DISTINCT account_number) AS numbers, min(account_number) AS lowest_number
FROM accounts WHERE account_name IS NOT NULL GROUP BY account_name
HAVING count(DISTINCT account_number) >= 2"""

UNUSED_ACCOUNTS_SQL = """
SELECT account_number, min(account_name) AS account_name FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM journal_entries j WHERE j.account_number = a.account_number)
GROUP BY account_number"""

ORPHAN_ACCOUNT_LINES_SQL = """
SELECT account_number, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS debits,
       coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS credits
FROM journal_entries j
WHERE account_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_number = j.account_number)
GROUP BY account_number"""
