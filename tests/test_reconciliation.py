"""Hierarchy balances, the opening entry, reconciliation, triage, flows and CSV files as inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlift import jobs
from ledgerlift.operators import hierarchy, journal, reconciliation
from ledgerlift.plans.migration import migrate_csv_files
from ledgerlift.schema import ACCOUNT_TREE, CORRECTIONS, JOURNAL
from ledgerlift.sources.csv_io import read_csv_dates, write_csv
from ledgerlift.sources.ledger import read_accounts, read_journal
from micro import accounts_df, journal_df
from oracle import rows_of_spark, rows_of_sql


def test_rollup_covers_everything_below_even_in_loops(spark):
    # 10 is above 1 and 2; 3 and 20 are above each other; 4's parent does not exist.
    rows = [(10, None, " Asset"), (1, 10, None), (2, 10, "LIABILITY "), (3, 20, "expense"), (20, 3, "income"), (4, 99, None)]
    tree = spark.createDataFrame(rows, ACCOUNT_TREE)
    found = {r.account_number: r for r in hierarchy.rollup_balances(journal_df(spark), accounts_df(spark), tree).collect()}
    own = {n: r.own_balance for n, r in found.items()}
    assert own == {10: 0, 1: Decimal("177.30"), 2: Decimal("-145.00"), 3: Decimal("-0.30"), 20: 0, 4: 0}
    assert found[10].total_balance == Decimal("32.30")
    assert found[2].stated_balance == Decimal("145.00")
    assert found[3].total_balance == found[20].total_balance == Decimal("-0.30")
    assert (found[3].stated_balance, found[20].stated_balance) == (Decimal("-0.30"), Decimal("0.30"))


def test_opening_entry_closes_income_and_expense(spark):
    tree = spark.createDataFrame([(1, None, "asset"), (2, None, " Income"), (3, None, "EXPENSE")], ACCOUNT_TREE)
    entry = hierarchy.opening_entry(journal_df(spark), accounts_df(spark), tree)
    assert {r.account_number: r.amount for r in entry.collect()} == {1: Decimal("177.30"), None: Decimal("-145.30")}


def test_triage_finds_the_single_repair(spark):
    day = dt.datetime(2024, 8, 1)
    line = lambda t, n, amount, batch=1: (t, n, "2024-01-01", n, Decimal(amount), "memo", batch, day)
    rows = [
        line(1, 1, "10"), line(1, 1, "10", 2), line(1, 2, "-10"),  # a line sent twice
        line(2, 1, "10"), line(2, 2, "-9"),  # corrected below
        line(3, 1, "10"), line(3, 2, "10"),  # one line with the wrong sign
        line(4, 1, "10"), line(4, 2, "-10"),
    ]
    fixes = [(1, 2, 2, "upsert", "2024-01-01", 2, Decimal("-10"), "memo", day)]
    found = reconciliation.unbalanced_triage(spark.createDataFrame(rows, JOURNAL), spark.createDataFrame(fixes, CORRECTIONS))
    assert sorted(map(tuple, found.collect())) == [
        (1, 10, 0, 10, 2, 0), (2, 1, 1, 0, 0, 0), (3, 20, 20, 20, 0, 2),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flows_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = {r[:2]: r[2:] for r in rows_of_spark(jobs.account_flows(spark, path))}
    wanted = {r[:2]: r[2:] for r in rows_of_sql(path, reconciliation.ACCOUNT_FLOWS_SQL)}
    assert found.keys() == wanted.keys()
    assert all(found[k][1] == wanted[k][1] and abs(found[k][0] - wanted[k][0]) < 0.011 for k in found)


def test_migration_from_two_csv_files(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    columns = ["amount", "transaction_id", "account_number", "transaction_date"]
    files = write_csv(read_journal(spark, folder).select(*columns), f"{scratch}/j.csv"), write_csv(read_accounts(spark, folder), f"{scratch}/a.csv")
    summary = migrate_csv_files(spark, *files, f"{scratch}/out", f"{scratch}/warehouse")
    # Empty names are missing ones in CSV.
    wanted = jobs.account_summary(spark, folder).groupBy(F.nullif("account_name", F.lit(""))).agg(F.sum("final_balance"))
    assert {r[0]: r[1] for r in summary.collect()} == {r[0]: r[1] for r in wanted.collect()}
    assert spark.read.text(f"{scratch}/out/report.txt").count() > 0


def test_csv_dates_are_instants_and_text_stays(spark, scratch):
    # Made-up lines with the marks that CSV has to quote.
    texts = [' "a", b\r\nc ', "NA", "NA ", None, "é"]
    days = ["2024-01-02T03:04:05+01:00", "2024-01-02", "01/02/2024", None, "2024-01-02 10:00"]
    df = spark.createDataFrame(list(zip(days, texts)), "transaction_date string, description string")
    schema = df.schema
    back = read_csv_dates(spark, write_csv(df, f"{scratch}/x.csv"), ["transaction_date"], schema).collect()
    assert {r.description for r in back} == {' "a", b\r\nc ', "NA ", None, "é"}
    assert {r.transaction_date for r in back} == {
        dt.datetime(2024, 1, 2, 2, 4, 5), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 10), None,
    }
    with pytest.raises(ValueError, match="posted_on"):
        read_csv_dates(spark, f"{scratch}/x.csv", ["posted_on"], schema)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_items_equal_oldest_first_settlement(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    running = jobs.trial_balance(spark, path).collect()
    entry = {r.account_number: r.amount for r in jobs.opening_journal(spark, path).collect() if r.account_number is not None}
    items = jobs.open_items(spark, path).collect()
    opened = {}
    for r in items:
        opened[r.account_number] = opened.get(r.account_number, 0) + r.open_amount
        assert 0 < r.open_amount / r.posted_amount <= 1
        assert r.age_days == (dt.date(2024, 12, 31) - r.txn_date).days
    assert opened == entry and len(running) > len(entry) > 0
    # Settle each account's sides line by line in plain Python.
    postings = {}
    for r in journal.valid_postings(read_journal(spark, path), read_accounts(spark, path)).collect():
        if r.account_number in entry and r.amount:
            postings.setdefault(r.account_number, []).append((r.txn_date, r.amount))
    want = {}
    for number, lines in postings.items():
        sign = 1 if entry[number] > 0 else -1
        settling = -sum(sign * a for _, a in lines if a * sign < 0)
        posted = {}
        for day, amount in lines:
            if amount * sign > 0:
                posted[day] = posted.get(day, 0) + amount * sign
        for day in sorted(posted):
            paid = min(settling, posted[day])
            settling -= paid
            if posted[day] > paid:
                want[number, day] = (sign * posted[day], sign * (posted[day] - paid))
    assert {(r.account_number, r.txn_date): (r.posted_amount, r.open_amount) for r in items} == want
