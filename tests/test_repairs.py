"""Evident repairs of unbalanced transactions, and balances brought up to date."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from ledgerlift.functions.dates import normalize_date
from ledgerlift.operators import  repairs
from ledgerlift.plans import update
from ledgerlift.schema import CORRECTIONS, JOURNAL, JOURNAL_COLUMNS
from ledgerlift.sources.ledger import  read_journal


def mended_by_hand(rows):
    """The mended lines, comparing every lost line with every unbalanced transaction."""
    lines = defaultdict(list)
    for row in rows:
        lines[row.transaction_id].append(row)
    missing = {t: -sum(r.amount or 0 for r in of) for t, of in lines.items() if t is not None}
    missing = {t: m for t, m in missing.items() if m}
    lost = [i for i, r in enumerate(rows) if r.transaction_id is None and r.amount]
    fits = [
        (i, t) for i in lost for t, m in missing.items()
        if rows[i].amount == m and all(r.line_number != rows[i].line_number for r in lines[t]) and any(r.day == rows[i].day for r in lines[t])
    ]
    by_line, by_transaction = Counter(i for i, _ in fits), Counter(t for _, t in fits)
    moves = {i: t for i, t in fits if by_line[i] == by_transaction[t] == 1}
    reduced = {}
    for t in missing.keys() - set(moves.values()):
        once = {r[:6] for r in lines[t]}
        if sum(r[4] or 0 for r in once) == 0:
            reduced[t] = once
    kept = [(moves.get(i, r.transaction_id), *r[1:6]) for i, r in enumerate(rows) if r.transaction_id not in reduced]
    return Counter(kept + [r for once in reduced.values() for r in once]), len(moves), len(reduced)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mended_journal_matches_a_comparison_of_all(spark, data_root, folder):
    lines = read_journal(spark, f"{data_root}/{folder}")
    want, moved, reduced = mended_by_hand(lines.withColumn("day", normalize_date("transaction_date")).collect())
    mended, log = repairs.mend_journal(lines)
    assert Counter(tuple(r)[:6] for r in mended.collect()) == want
    kinds = Counter(r.repair for r in log.collect())
    assert (kinds[repairs.MOVED], kinds[repairs.REDUCED]) == (moved, reduced)


def test_only_evident_repairs_are_made(spark):
    day = dt.datetime(2024, 8, 1)
    line = lambda t, n, amount, date="2024-01-01", batch=1: (t, n, date, 1, Decimal(amount), "memo", batch, day)
    rows = [
        line(1, 1, "10"), line(None, 2, "-10"),  # goes back
        line(2, 1, "20"), line(3, 1, "20"), line(None, 2, "-20"),  # fits two transactions
        line(4, 1, "30"), line(None, 2, "-30"), line(None, 2, "-30", batch=2),  # two lines fit
        line(5, 1, "40"), line(None, 1, "-40"),  # the line number is taken
        line(6, 1, "50", None), line(None, 2, "-50", "no date"),  # both dates unreadable
        line(7, 1, "60"), line(7, 2, "-60"), line(7, 2, "-60", batch=2),  # sent twice
        line(8, 1, "70"), line(9, 1, "70"), line(9, 2, "0"), line(None, 2, "-70"),  # the other one has the line number
    ]
    mended, log = repairs.mend_journal(spark.createDataFrame(rows, JOURNAL))
    assert sorted(map(tuple, log.collect())) == [(1, repairs.MOVED), (6, repairs.MOVED), (7, repairs.REDUCED), (8, repairs.MOVED)]
    assert mended.count() == len(rows) - 1
    assert mended.columns == JOURNAL_COLUMNS


def test_mending_an_empty_journal(spark):
    mended, log = repairs.mend_journal(spark.createDataFrame([], JOURNAL))
    assert mended.count() == log.count() == 0
