"""Hand-checked expectations on the micro ledger."""

from decimal import Decimal

import pytest

from ledgerlift.operators import journal, quality
from ledgerlift.schema import require_columns
from micro import accounts_df, journal_df


def test_transform_flags(spark):
    t = journal.transform_journal(journal_df(spark), accounts_df(spark))
    rows = t.collect()
    assert len(rows) == 16
    assert sum(1 for r in rows if r.is_valid_transaction == 0) == 4
    for r in rows:
        assert r.debit_amount >= 0 and r.credit_amount >= 0
        assert r.debit_amount == 0 or r.credit_amount == 0
    nameless = [r for r in rows if r.account_number == 4]
    assert all(r.is_valid_transaction == 1 and r.account_name is None for r in nameless)


def test_quality_metrics_and_gate(spark):
    j = journal_df(spark)
    t = journal.transform_journal(j, accounts_df(spark))
    row = quality.quality_metrics(t, quality.exclusion_ids(j)).first()
    assert (row.total_records, row.valid_records, row.invalid_records) == (16, 9, 4)
    assert row.invalid_pct == 25.0 and row.passed is False
    with pytest.raises(quality.QualityGateError, match="25.00%"):
        quality.enforce_gate(row, 5.0)
    ok = quality.quality_metrics(t, quality.exclusion_ids(j), threshold_pct=25.0).first()
    assert ok.passed is True


def test_empty_journal_gives_no_metrics_row(spark):
    j = journal_df(spark, [])
    t = journal.transform_journal(j, accounts_df(spark))
    assert quality.quality_metrics(t, quality.exclusion_ids(j)).count() == 0


def test_required_columns(spark):
    t = journal.transform_journal(journal_df(spark), accounts_df(spark))
    with pytest.raises(ValueError, match="is_valid_transaction"):
        require_columns(t.drop("is_valid_transaction"), ["transaction_id", "is_valid_transaction"])
    with pytest.raises(ValueError, match="transaction_id"):
        quality.quality_metrics(t.drop("transaction_id"), quality.exclusion_ids(journal_df(spark)))


def test_invalid_reasons(spark):
    got = sorted(
        (r.transaction_id, r.invalid_reason)
        for r in journal.invalid_lines(journal_df(spark), accounts_df(spark)).collect()
    )
    assert got == [(3, "date"), (3, "date"), (4, "account"), (7, "date")]


def test_debit_minus_credit_is_amount(spark):
    from pyspark.sql import functions as F

    j = journal_df(spark)
    t = journal.transform_journal(j, accounts_df(spark))
    assert t.agg(F.sum(F.col("debit_amount") - F.col("credit_amount"))).first()[0] == j.agg(F.sum("amount")).first()[0]
