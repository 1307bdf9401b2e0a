"""Approximate statistics and sampling for audit planning.

* distinct transactions per account: HyperLogLog++ sketches merged across
  tasks, made exact for accounts whose estimate is small;
* amount quantiles per account: Spark's ``percentile_approx`` sketch, which
  returns amounts that occur in the data with a bounded rank error;
* heavy accounts: exact counts per account (one partially aggregated pass)
  compared with the table's row count;
* whole-transaction sample: a seeded hash of the transaction id decides, so
  every line of a chosen transaction is kept without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.money import MONEY
from ledgerlift.operators.membership import materialize

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Below this estimate a count is recomputed exactly.
EXACT_BELOW = 1000
# Rank accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_transactions_per_account(journal: DataFrame) -> DataFrame:
    """Estimated distinct transactions per account (exact when small), with exact line counts."""
    lines = journal.where(
        F.col("account_number").isNotNull() & F.col("transaction_id").isNotNull()
    ).select("account_number", "transaction_id")
    est = lines.groupBy("account_number").agg(
        F.approx_count_distinct("transaction_id", DISTINCT_RSD).alias("sketch"),
        F.count(F.lit(1)).alias("lines"),
    )
    small = est.where(F.col("sketch") < EXACT_BELOW).select("account_number")
    exact_small = (
        lines.join(small, "account_number", "left_semi")
        .groupBy("account_number")
        .agg(F.count_distinct("transaction_id").alias("exact"))
    )
    return est.join(exact_small, "account_number", "left").select(
        "account_number",
        F.coalesce(F.col("exact"), F.col("sketch")).cast("bigint").alias("est_transactions"),
        "lines",
    )


def approx_amount_quantiles(journal: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of signed amounts per account."""
    lines = journal.where(F.col("account_number").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("account_number").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "account_number",
        "lines",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def approx_heavy_accounts(journal: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts (NULL included) holding at least ``share`` of all journal rows."""
    # One pass over the journal: per-account counts (partially aggregated) are
    # written once; the table's row count is their sum, one number for the driver.
    counts = materialize(journal.groupBy("account_number").agg(F.count(F.lit(1)).alias("est_lines")), "heavy")
    total_rows = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(share * total_rows))


def transaction_sample(journal: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All lines of a reproducible random sample of transactions (each chosen with probability ``fraction``)."""
    # A seeded 64-bit hash of the id, mapped to [0, 1): independent per
    # transaction, identical for all its lines and for every run.
    bits = F.xxhash64(F.col("transaction_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return journal.where(F.col("transaction_id").isNotNull() & (u < F.lit(fraction)))


# DuckDB SQL stating exact counterparts, used as test oracles where the
# result is exact.
APPROX_HEAVY_ACCOUNTS_SQL = """
SELECT account_number, count(*) AS est_lines FROM journal_entries GROUP BY account_number
HAVING count(*) >= 0.01 * (SELECT count(*) FROM journal_entries)"""
