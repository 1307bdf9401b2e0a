"""Anomaly scores and orphan-account suggestions against brute force and held-out accuracy."""

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from ledgerlift.operators import audit
from ledgerlift.schema import ACCOUNTS, JOURNAL
from ledgerlift.sources.ledger import read_accounts, read_journal


def _rows(spark, amounts_by_account, memo="PO-1 supplies", date="2024-03-05"):
    rows, n = [], 0
    for acct, amounts in amounts_by_account.items():
        for a in amounts:
            n += 1
            rows.append((n, 1, date, acct, Decimal(a), memo, 1, dt.datetime(2024, 3, 6)))
    return spark.createDataFrame(rows, JOURNAL)


def test_outlier_amount_scores_highest(spark):
    j = _rows(spark, {1: ["10.00", "11.00", "9.00", "10.50", "9.50", "5000.00"], 2: ["1.00", "2.00", "3.00"]})
    a = spark.createDataFrame([(1, "Cash"), (2, "Fees")], ACCOUNTS)
    got = audit.amount_anomaly_lines(j, a).orderBy(F.desc("anomaly_score")).collect()
    assert got[0].amount == Decimal("5000.00")
    assert "round_amount" in got[0].flags
    assert got[0].anomaly_score > got[1].anomaly_score


def test_amount_z_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = duckdb.connect().execute(
        f"SELECT account_number, amount FROM read_parquet('{folder}/journal_entries.parquet') "
        "WHERE account_number IS NOT NULL AND amount IS NOT NULL"
    ).fetchall()
    by_acct = defaultdict(list)
    for acct, amt in rows:
        by_acct[acct].append(float(amt))

    def lower_median(xs):
        xs = sorted(xs)
        return xs[(len(xs) - 1) // 2]

    stats = {}
    for acct, xs in by_acct.items():
        med = lower_median(xs)
        stats[acct] = (med, lower_median([abs(x - med) for x in xs]))
    scored = audit.amount_anomaly_lines(read_journal(spark, folder), read_accounts(spark, folder))
    sample = scored.where(F.col("amount").isNotNull() & F.col("account_number").isNotNull()).limit(2000).collect()
    for r in sample:
        med, mad = stats[r.account_number]
        want = abs(float(r.amount) - med) / max(mad * 1.4826, 0.01)
        assert abs(r.amount_z - want) <= 1e-3 * max(1.0, want)
    assert scored.count() == read_journal(spark, folder).count()


def test_suggestions_learn_a_real_signal(spark):
    # Made-up memos: the memo word decides the account.
    rows, n = [], 0
    words = {10: "rent", 20: "payroll", 30: "freight"}
    for i in range(600):
        acct = [10, 20, 30][i % 3]
        n += 1
        rows.append((n, 1, "2024-02-01", acct, Decimal("5.00"), f"X-{i} {words[acct]}", 1, dt.datetime(2024, 2, 2)))
    for i, acct in enumerate([10, 20, 30] * 10):
        n += 1
        rows.append((n, 1, "2024-02-01", 900 + acct, Decimal("5.00"), f"Y-{i} {words[acct]}", 1, dt.datetime(2024, 2, 2)))
    j = spark.createDataFrame(rows, JOURNAL)
    a = spark.createDataFrame([(10, "Rent"), (20, "Payroll"), (30, "Freight")], ACCOUNTS)
    got = audit.orphan_account_suggestion(j, a).collect()
    assert len(got) == 30
    assert all(r.suggested_account == r.account_number - 900 for r in got)


def test_suggestions_see_past_a_busy_account(spark):
    # Made-up memos: account 10 has most lines of either word, but only account 20 has both at once.
    memos = [(10, "supplies")] * 900 + [(10, "freight")] * 30 + [(10, "harbour")] * 30
    memos += [(20, "freight harbour")] * 25 + [(30, "rent")] * 5
    memos += [(910, "supplies"), (920, "freight harbour"), (930, "rent")]
    when = dt.datetime(2024, 2, 2)
    rows = [(i, 1, "2024-02-01", acct, Decimal("5.00"), f"1 {memo}", 1, when) for i, (acct, memo) in enumerate(memos)]
    a = spark.createDataFrame([(10, "Stock"), (20, "Freight"), (30, "Rent")], ACCOUNTS)
    got = audit.orphan_account_suggestion(spark.createDataFrame(rows, JOURNAL), a).collect()
    assert {r.account_number: r.suggested_account for r in got} == {910: 10, 920: 20, 930: 30}


def test_held_out_accuracy_not_below_majority(spark, data_root):
    folder = f"{data_root}/sf0.01"
    j = read_journal(spark, folder).where(F.col("account_number").isNotNull())
    keyed = j.withColumn("_row", F.xxhash64("transaction_id", "line_number", "batch_id"))
    held = keyed.where(F.pmod("_row", F.lit(10)) == 0)
    train = keyed.where(F.pmod("_row", F.lit(10)) != 0)
    pred = audit.suggest_accounts(train, held.dropDuplicates(["_row"]))
    scored = pred.join(held.dropDuplicates(["_row"]).select("_row", "account_number"), "_row")
    accuracy = scored.agg(F.avg((F.col("suggested_account") == F.col("account_number")).cast("double"))).first()[0]
    majority = audit.majority_account(train)
    baseline = held.agg(F.avg((F.col("account_number") == majority).cast("double"))).first()[0]
    assert accuracy >= 0.9 * baseline


def test_accounts_of_a_line_are_weighed_without_a_shuffle(spark):
    when = dt.datetime(2024, 2, 2)
    rows = [(i, 1, "2024-02-01", acct, Decimal("5.00"), "rent", 1, when) for i, acct in enumerate([10, 20, 910])]
    a = spark.createDataFrame([(10, "Rent"), (20, "Fees")], ACCOUNTS)
    plan = audit.orphan_account_suggestion(spark.createDataFrame(rows, JOURNAL), a)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("account_number#" in line for line in shuffles)
