"""Mending unbalanced transactions that have one evident repair.

Two repairs are evident. A line that lost its transaction id goes back into
the only transaction that lacks its amount, when it is also the only such line
for that transaction. A transaction with lines sent more than once keeps one
copy of each, if it balances then.

How many transactions a lost line fits is found by counting: those that lack
its amount on its date, less those that already have its line number. Where
one is left, the same difference of summed ids is its id. So lines and
transactions are never paired, however many share an amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.dates import normalize_date
from ledgerlift.operators.balances import unbalanced_transactions
from ledgerlift.operators.dedup import journal_resent_dedup
from ledgerlift.operators.membership import exclude_ids, id_set, keep_ids, materialize, small_side
from ledgerlift.schema import JOURNAL_COLUMNS

PLACE = ["missing", "date"]
MOVED, REDUCED = "lost line returned", "repeated lines dropped"


def _text(value: Column) -> Column:
    """A value as text, so that NULL equals NULL in a join."""
    return F.coalesce(value.cast("string"), F.lit(""))


def _placed(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"date": _text(normalize_date("transaction_date")), "line": _text(F.col("line_number"))})


def _lost(journal: DataFrame) -> Column:
    return F.col("transaction_id").isNull() & F.coalesce(F.col("amount") != 0, F.lit(False))


def returned_lines(journal: DataFrame, unbalanced_lines: DataFrame) -> DataFrame:
    """Lost lines that fit one transaction alone: ``missing`` (their amount), ``date``, ``line`` and ``returned_to``.

    ``unbalanced_lines`` are the lines of unbalanced transactions with the
    amount ``missing`` in theirs.
    """
    lost = _placed(journal.where(_lost(journal))).withColumn("missing", F.col("amount").cast("decimal(38,2)"))
    lost = materialize(lost.groupBy(*PLACE, "line").agg(F.count(F.lit(1)).alias("lost")), "lost-lines")
    waiting = lost.groupBy(*PLACE).agg(F.sum("lost").alias("waiting"))

    there = _placed(unbalanced_lines)
    dates = materialize(there.select("transaction_id", *PLACE).distinct().join(waiting, PLACE), "lacking")
    taken = there.select("transaction_id", "line").distinct().join(dates, "transaction_id").join(lost, [*PLACE, "line"])
    taken = materialize(taken.select("transaction_id", *PLACE, "line", "lost"), "taken-places")

    ids = F.sum(F.col("transaction_id").cast("decimal(38,0)"))
    lacking = dates.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"), ids.alias("ids"))
    having = taken.groupBy(*PLACE, "line").agg(F.count(F.lit(1)).alias("n_having"), ids.alias("ids_having"))
    fits = lost.join(lacking, PLACE).join(having, [*PLACE, "line"], "left")
    only = fits.where(F.col("n") - F.coalesce("n_having", F.lit(0)) == 1).select(
        *PLACE, "line", (F.col("ids") - F.coalesce("ids_having", F.lit(0))).cast("bigint").alias("returned_to")
    )
    offers = dates.select("transaction_id", F.col("waiting").alias("lines")).unionByName(
        taken.select("transaction_id", (-F.col("lost")).alias("lines"))
    )
    single = offers.groupBy(F.col("transaction_id").alias("returned_to")).agg(F.sum("lines").alias("lines")).where("lines = 1")
    return only.join(single.select("returned_to"), "returned_to").select(*PLACE, "line", "returned_to")


def mend_journal(journal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The journal with evident repairs made, and a log of them: ``transaction_id``, ``repair``.

    Lines without an id form no transaction, so they are never reduced.
    Everything without an evident repair stays as delivered.
    """
    unbalanced = unbalanced_transactions(journal).where("transaction_id IS NOT NULL")
    lacking = unbalanced.select("transaction_id", (F.col("total_credits") - F.col("total_debits")).cast("decimal(38,2)").alias("missing"))
    broken = keep_ids(journal.select(*JOURNAL_COLUMNS), lacking, "transaction_id", null_safe=False, carry=["missing"])
    broken = materialize(broken, "unbalanced-lines")

    returned = small_side(returned_lines(journal, broken), "returned-lines")
    moved = returned.select(F.col("returned_to").alias("transaction_id"))
    others = broken.join(moved, "transaction_id", "left_anti")
    once = journal_resent_dedup(others)
    balanced = once.groupBy("transaction_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("left")).where("left = 0")
    reduced = id_set(balanced, "transaction_id")

    lost = _placed(journal.where(_lost(journal))).withColumn("missing", F.col("amount").cast("decimal(38,2)"))
    lost = lost.join(returned, [*PLACE, "line"], "left").withColumn("transaction_id", F.col("returned_to"))
    kept = exclude_ids(journal.where(~_lost(journal)), reduced, "transaction_id", null_safe=False, prepared=True)
    single = keep_ids(once, reduced, "transaction_id", null_safe=False, prepared=True)
    mended = kept.select(*JOURNAL_COLUMNS).unionByName(lost.select(*JOURNAL_COLUMNS)).unionByName(single)
    log = moved.withColumn("repair", F.lit(MOVED)).unionByName(balanced.select("transaction_id", F.lit(REDUCED).alias("repair")))
    return mended, log


def balance_changes(before: DataFrame, after: DataFrame, old: str, new: str) -> DataFrame:
    """Every ``account_name`` of two account summaries with its balance in each; NULL names are one group."""
    sides = before.select("account_name", F.col("final_balance").alias(old), F.lit(None).cast("decimal(38,2)").alias(new)).unionByName(
        after.select("account_name", F.lit(None).cast("decimal(38,2)").alias(old), F.col("final_balance").alias(new))
    )
    return sides.groupBy("account_name").agg(F.max(old).alias(old), F.max(new).alias(new))
