"""Balances along the chart's hierarchy, and the opening entry of the next ledger.

The tree lists every account and heading with the number of the node directly
above it. Who lies below whom is found by doubling: pairs of a node and a node
above it are joined with themselves until no new pair appears, so a tree of
depth d takes about log2(d) rounds. Loops need no special case, as every node
of a loop ends up above every other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.money import TOTAL, credit, debit, total
from ledgerlift.operators.journal import FISCAL_YEAR, valid_postings
from ledgerlift.operators.membership import materialize
from ledgerlift.operators.periods import trial_balance

CLOSED_TYPES = ("income", "expense")
# Types whose balances are usually credits, and so are stated with the opposite sign.
CREDIT_TYPES = ("liability", "equity", "income")


def _type(column: str = "account_type") -> Column:
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def nodes_above(tree: DataFrame) -> DataFrame:
    """Pairs ``node``, ``above``: every node with itself and with all nodes above it at any height."""
    numbers = tree.select(F.col("account_number").alias("above"))
    steps = tree.select(F.col("account_number").alias("node"), F.col("parent_number").alias("above")).join(numbers, "above", "left_semi")
    itself = numbers.select(F.col("above").alias("node"), "above")
    pairs = materialize(itself.unionByName(steps).distinct(), "above")
    known, found = 0, pairs.count()
    while found > known:
        higher = pairs.select(F.col("node").alias("above"), F.col("above").alias("_higher"))
        pairs = materialize(pairs.join(higher, "above").select("node", F.col("_higher").alias("above")).distinct(), "above")
        known, found = found, pairs.count()
    return pairs


def rollup_balances(journal: DataFrame, accounts: DataFrame, tree: DataFrame) -> DataFrame:
    """Per node of the tree: its own balance, that of all it stands above, and the latter with its type's usual sign."""
    own = tree.select("account_number", "account_type").join(
        trial_balance(journal, accounts).select("account_number", "balance"), "account_number", "left"
    )
    own = materialize(own.withColumn("own_balance", F.coalesce("balance", F.lit(0)).cast(TOTAL)).drop("balance"), "own-balances")
    below = nodes_above(tree).join(own.select(F.col("account_number").alias("node"), "own_balance"), "node")
    totals = below.groupBy(F.col("above").alias("account_number")).agg(F.sum("own_balance").cast(TOTAL).alias("total_balance"))
    stated = F.when(_type().isin(*CREDIT_TYPES), -F.col("total_balance")).otherwise(F.col("total_balance"))
    return own.join(totals, "account_number").select(
        "account_number", "own_balance", "total_balance", stated.cast(TOTAL).alias("stated_balance")
    )


def closed_accounts(tree: DataFrame) -> DataFrame:
    """Each node of the tree with ``closed``: whether its type ends with the year, as income and expenses do."""
    return tree.select("account_number", _type().isin(*CLOSED_TYPES).alias("closed"))


def opening_entry(journal: DataFrame, accounts: DataFrame, tree: DataFrame) -> DataFrame:
    """Lines that open the next ledger: balances carried forward, and one line without account for the year's result.

    Income and expense accounts are closed into the result, which is there
    even when it is 0; other accounts with a balance of 0 have no line.
    """
    balances = materialize(
        trial_balance(journal, accounts).join(closed_accounts(tree), "account_number", "left").select(
            "account_number", "balance", F.coalesce("closed", F.lit(False)).alias("closed")
        ),
        "closing-balances",
    )
    carried = balances.where(~F.col("closed") & (F.col("balance") != 0)).select("account_number", F.col("balance").alias("amount"))
    result = balances.where("closed").agg(F.coalesce(F.sum("balance"), F.lit(0)).cast(TOTAL).alias("amount"))
    return carried.unionByName(result.select(F.lit(None).cast("bigint").alias("account_number"), "amount"))


def open_items(
    journal: DataFrame, accounts: DataFrame, tree: DataFrame, closing: dt.date = dt.date(2024, 12, 31), year: int = FISCAL_YEAR
) -> DataFrame:
    """What is unsettled on each account carried forward, per posting date, with its age on the closing date.

    Debits and credits of an account settle each other, the oldest first, so
    what stays open are the latest postings of its larger side.
    ``posted_amount`` is that side's sum on the date and ``open_amount`` the
    part still open; debits are positive, credits negative. Settled accounts
    have no row.

    Lines are first added up per account and day, so an account's running
    total goes over a year's days at most, however many lines it has.
    """
    daily = valid_postings(journal, accounts, year).groupBy("account_number", "txn_date").agg(
        total(debit("amount")).alias("debits"), total(credit("amount")).alias("credits")
    )
    daily = daily.join(closed_accounts(tree).where("closed"), "account_number", "left_anti")
    account = Window.partitionBy("account_number")
    balance = F.sum(F.col("debits") - F.col("credits")).over(account)
    sign = F.signum(balance).cast("int")
    side, other = (F.when(sign > 0, F.col(a)).otherwise(F.col(b)) for a, b in (("debits", "credits"), ("credits", "debits")))
    sided = daily.select("account_number", "txn_date", sign.alias("sign"), side.alias("posted"), other.alias("settling"))
    upto = account.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unsettled = F.sum("posted").over(upto) - F.sum("settling").over(account)
    left = sided.where("sign <> 0").withColumn("open", F.least(F.col("posted"), unsettled)).where("open > 0")
    return left.select(
        "account_number",
        "txn_date",
        (F.col("posted") * F.col("sign")).cast(TOTAL).alias("posted_amount"),
        (F.col("open") * F.col("sign")).cast(TOTAL).alias("open_amount"),
        F.date_diff(F.lit(closing), "txn_date").alias("age_days"),
    )
