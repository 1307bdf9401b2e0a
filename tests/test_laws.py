"""Laws that tie queries to each other, on the odd tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift import jobs
from ledgerlift.operators import corrections, journal, quality
from ledgerlift.sources.ledger import read_accounts, read_corrections, read_journal


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    return folder, read_journal(spark, folder), read_accounts(spark, folder), read_corrections(spark, folder)


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_state_as_of_late_instant_equals_merge(odd):
    _, j, _, c = odd
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert _bag(corrections.journal_state_as_of(j, c, late)) == _bag(corrections.merge_corrections(j, c))


def test_merge_is_idempotent(odd):
    _, j, _, c = odd
    once = corrections.merge_corrections(j, c)
    twice = corrections.merge_corrections(once, c)
    cols = corrections.KEY + corrections.VALUES
    assert _bag(twice, cols) == _bag(once, cols)


def test_counts_add_up(odd):
    _, j, a, _ = odd
    t = journal.transform_journal(j, a)
    m = quality.quality_metrics(t, quality.exclusion_ids(j)).first()
    assert journal.invalid_lines(j, a).count() == m.invalid_records
    reasons = journal.invalid_line_reasons(j, a).agg(F.sum("lines")).first()[0]
    assert reasons == m.invalid_records
    assert quality.clean_lines(t, quality.exclusion_ids(j)).count() == m.valid_records


def test_trial_balance_sums_valid_amounts(spark, odd):
    folder, j, a, _ = odd
    total = jobs.trial_balance(spark, folder).agg(F.sum("balance")).first()[0]
    valid = journal.valid_postings(j, a).agg(F.sum("amount")).first()[0]
    assert total == valid


def test_partition_write_keeps_every_row(spark, odd):
    folder, j, _, _ = odd
    assert jobs.journal_monthly_partition_write(spark, folder).agg(F.sum("lines")).first()[0] == j.count()
