"""Explaining differences: from journal totals to migrated balances, inside unbalanced transactions, and between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.dates import in_year, normalize_date
from ledgerlift.functions.money import TOTAL, credit, debit, total
from ledgerlift.operators.balances import unbalanced_transactions
from ledgerlift.operators.corrections import merge_corrections
from ledgerlift.operators.dedup import journal_resent_dedup
from ledgerlift.operators.journal import FISCAL_YEAR
from ledgerlift.operators.membership import flag_ids, id_set, keep_ids, materialize
from ledgerlift.session import bounded_broadcast


def migration_reconciliation(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Per account: how the journal's total becomes the migrated balance.

    A number listed k times in the chart counts its lines k times, which is
    what ``joined_extra`` adds. Each line then is part of an unbalanced
    transaction, invalid, or migrated. The chart is reduced to one row per
    number, so lines are weighted instead of multiplied.
    """
    listings = bounded_broadcast(accounts.groupBy("account_number").agg(F.count(F.lit(1)).alias("listings")))
    lines = journal.select(
        "transaction_id", "account_number", "amount", in_year(normalize_date("transaction_date"), year).alias("in_year")
    ).join(listings, "account_number", "left")
    lines = lines.withColumn("joined", (F.col("amount") * F.coalesce("listings", F.lit(1))).cast(TOTAL))
    unbalanced = lines.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(total("joined").alias("left_over"))
    lines = flag_ids(lines, unbalanced.where("left_over <> 0"), "transaction_id", "unbalanced", null_safe=False)

    apart = F.col("unbalanced") | F.col("transaction_id").isNull()
    valid = F.col("in_year") & F.col("listings").isNotNull()
    return lines.groupBy("account_number").agg(
        total("amount").alias("journal_amount"),
        (total("joined") - total("amount")).cast(TOTAL).alias("joined_extra"),
        total(F.when(apart, F.col("joined"))).alias("unbalanced_amount"),
        total(F.when(~apart & ~valid, F.col("joined"))).alias("invalid_amount"),
        total(F.when(~apart & valid, F.col("joined"))).alias("migrated_amount"),
    )


def unbalanced_triage(journal: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per unbalanced transaction: what remains of its difference after each possible repair.

    Only lines and corrections of unbalanced transactions are de-duplicated
    and merged, since neither step looks beyond a transaction.
    """
    difference = (F.col("total_debits") - F.col("total_credits")).cast(TOTAL).alias("difference")
    unbalanced = unbalanced_transactions(journal).where("transaction_id IS NOT NULL").select("transaction_id", difference)
    ids = id_set(unbalanced, "transaction_id", ["difference"])
    lines = materialize(keep_ids(journal, ids, "transaction_id", null_safe=False, prepared=True), "unbalanced-lines")
    fixes = keep_ids(corrections, ids, "transaction_id", null_safe=False, prepared=True)

    def left_over(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("transaction_id").agg(total("amount").alias(name))

    sized = keep_ids(lines, ids, "transaction_id", null_safe=False, carry=["difference"], prepared=True)
    repairs = sized.groupBy("transaction_id", "difference").agg(
        F.count_if(F.col("amount") == F.col("difference")).alias("removable_lines"),
        F.count_if(F.col("amount") * 2 == F.col("difference")).alias("reversed_lines"),
    )
    repairs = repairs.join(left_over(journal_resent_dedup(lines), "difference_deduplicated"), "transaction_id")
    repairs = repairs.join(left_over(merge_corrections(lines, fixes), "difference_corrected"), "transaction_id", "left")
    return repairs.select(
        "transaction_id",
        "difference",
        "difference_deduplicated",
        F.coalesce("difference_corrected", F.lit(0)).cast(TOTAL).alias("difference_corrected"),
        "removable_lines",
        "reversed_lines",
    )


def account_flows(journal: DataFrame) -> DataFrame:
    """Money moved between each pair of accounts in balanced transactions.

    Every credit is spread over the transaction's debits in proportion to
    their amounts. Lines are first summed per transaction and account, so a
    transaction of many lines pairs only its accounts.
    """
    posted = journal.where("transaction_id IS NOT NULL").groupBy("transaction_id", "account_number").agg(
        total(debit("amount")).alias("debits"), total(credit("amount")).alias("credits")
    )
    posted = materialize(posted, "postings")
    balanced = posted.groupBy("transaction_id").agg(F.sum("debits").alias("moved"), F.sum("credits").alias("credited"))
    balanced = balanced.where("moved = credited AND moved > 0").select("transaction_id", "moved")
    given = posted.where("credits > 0").select("transaction_id", F.col("account_number").alias("from_account"), "credits")
    taken = posted.where("debits > 0").select("transaction_id", F.col("account_number").alias("to_account"), "debits")
    flow = F.col("credits").cast("double") * F.col("debits").cast("double") / F.col("moved").cast("double")
    return balanced.join(given, "transaction_id").join(taken, "transaction_id").groupBy("from_account", "to_account").agg(
        F.sum(flow).alias("amount"), F.count(F.lit(1)).alias("transactions")
    )


# DuckDB SQL stating the same results over views named after the ledger tables.

ACCOUNT_FLOWS_SQL = """
WITH balanced AS (
  SELECT transaction_id, sum(greatest(amount, 0)) AS moved FROM journal_entries
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING sum(amount) = 0 AND moved > 0
), line_flows AS (
  SELECT c.account_number AS from_account, d.account_number AS to_account, transaction_id,
         -c.amount::DOUBLE * d.amount::DOUBLE / moved::DOUBLE AS flow
  FROM balanced JOIN journal_entries c USING (transaction_id) JOIN journal_entries d USING (transaction_id)
  WHERE c.amount < 0 AND d.amount > 0
)
SELECT from_account, to_account, round(sum(flow), 2) AS amount, count(DISTINCT transaction_id) AS transactions
FROM line_flows GROUP BY from_account, to_account"""
