"""Bringing a finished migration's account balances up to date.

The stored summary holds, per account name, its balance and the number of
lines behind it. An update looks only at transactions that new lines or new
corrections touch: what they added to the balances before is taken out, and
what they add now is put in. Untouched transactions, nearly all of a large
journal, are not computed again.

One more row, without lines, says up to which moment the summary covers the
journal. It lies in the same table, so balances and moment change together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.money import total
from ledgerlift.operators.balances import migrated_lines
from ledgerlift.operators.corrections import merge_corrections
from ledgerlift.operators.journal import transform_journal
from ledgerlift.operators.membership import id_set, keep_ids
from ledgerlift.operators.repairs import balance_changes
from ledgerlift.sources.tables import load_table, read_stored

TABLE = "account_balances"
AS_OF = dt.datetime(2024, 9, 30, tzinfo=dt.timezone.utc)
COLUMNS = ["account_name", "final_balance", "lines"]


def _balances(journal: DataFrame, corrections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance and number of lines per account name over the corrected journal."""
    lines = migrated_lines(transform_journal(merge_corrections(journal, corrections), accounts))
    balance = (total("debit_amount") - total("credit_amount")).cast("decimal(38,2)")
    return lines.groupBy("account_name").agg(balance.alias("final_balance"), F.count(F.lit(1)).alias("lines"))


def _store(spark: SparkSession, balances: DataFrame, until: Column, undated: bool, warehouse: str) -> None:
    """Replace the stored summary; readers see the old one or the new one."""
    moment = spark.range(1).select(
        F.lit(None).cast("string").alias("account_name"), F.lit(None).cast("decimal(38,2)").alias("final_balance"),
        F.lit(0).cast("bigint").alias("lines"), until.alias("until"), F.lit(undated).alias("undated"),
    )
    rows = balances.select(*COLUMNS, F.lit(None).cast("timestamp").alias("until"), F.lit(None).cast("boolean").alias("undated"))
    load_table(spark, rows.unionByName(moment), warehouse, TABLE)


def stored_balances(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored summary: ``account_name``, ``final_balance`` and ``lines``."""
    return read_stored(spark, warehouse, TABLE).where("lines > 0").select(*COLUMNS)


def _instant(moment: dt.datetime) -> Column:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // dt.timedelta(microseconds=1)))


def store_balances(journal: DataFrame, corrections: DataFrame, accounts: DataFrame, warehouse: str, as_of: dt.datetime = AS_OF) -> None:
    """Store the summary of the journal as it stood at ``as_of`` (with its time zone)."""
    until = _instant(as_of)
    then = _balances(journal.where(F.col("loaded_at") <= until), corrections.where(F.col("changed_at") <= until), accounts)
    _store(journal.sparkSession, then, until, False, warehouse)


def update_balances(journal: DataFrame, corrections: DataFrame, accounts: DataFrame, warehouse: str) -> DataFrame:
    """Take all lines and corrections since the stored moment into the stored summary; return what changed.

    Gives ``account_name``, ``old_balance`` and ``new_balance`` of every name
    whose balance differs or which only one summary has. Lines and corrections
    without a time count as new in the first update, and as known later. The
    chart must be the one that the summary was made with. Without new input
    nothing is written.
    """
    spark = journal.sparkSession
    stored = read_stored(spark, warehouse, TABLE)
    until, undated = stored.where("lines = 0").select(F.unix_micros("until"), "undated").first()
    known = lambda time: F.coalesce(F.col(time) <= F.timestamp_micros(F.lit(until)), F.lit(undated))

    new_ids = journal.where(~known("loaded_at")).select("transaction_id").unionByName(
        corrections.where(~known("changed_at")).select("transaction_id")
    )
    touched = id_set(new_ids.where("transaction_id IS NOT NULL").distinct(), "transaction_id")
    latest = journal.select(F.max("loaded_at").alias("t")).unionByName(corrections.select(F.max("changed_at").alias("t")))
    latest = latest.agg(F.unix_micros(F.max("t"))).first()[0]
    before = stored.where("lines > 0").select(*COLUMNS)
    if touched.ids.isEmpty():
        return balance_changes(before, before, "old_balance", "new_balance").where(F.lit(False))

    lines = keep_ids(journal, touched, "transaction_id", null_safe=False, prepared=True)
    changes = keep_ids(corrections, touched, "transaction_id", null_safe=False, prepared=True)
    was = _balances(lines.where(known("loaded_at")), changes.where(known("changed_at")), accounts)
    now = _balances(lines, changes, accounts)
    out = was.select("account_name", (-F.col("final_balance")).alias("final_balance"), (-F.col("lines")).alias("lines"))
    after = before.unionByName(out).unionByName(now).groupBy("account_name").agg(
        F.sum("final_balance").cast("decimal(38,2)").alias("final_balance"), F.sum("lines").alias("lines")
    )
    _store(spark, after.where("lines > 0"), F.timestamp_micros(F.lit(max(until, latest or until))), True, warehouse)
    changed = balance_changes(before, stored_balances(spark, warehouse), "old_balance", "new_balance")
    return changed.where(~F.col("old_balance").eqNullSafe(F.col("new_balance")))
