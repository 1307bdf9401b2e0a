"""Accounts suggested for postings of earlier years."""

import pytest

from ledgerlift import jobs
from ledgerlift.schema import ACCOUNTS, POSTINGS
from ledgerlift.sources.ledger import read_accounts


@pytest.fixture(scope="module")
def reviewed(spark, data_root):
    return jobs.posting_account_review(spark, f"{data_root}/sf0.01").toPandas()


def test_suggestions_are_mostly_right_and_surer_ones_more_often(spark, data_root, reviewed):
    chart = read_accounts(spark, f"{data_root}/sf0.01").toPandas()["account_number"]
    known = reviewed[reviewed["account_number"].isin(chart)]
    right = known["account_number"] == known["suggested_account"]
    sure = known["confidence"] > known["confidence"].median()
    assert right.mean() > 0.7
    assert right[sure].mean() > right[~sure].mean() + 0.2
    assert reviewed["suggested_account"].isin(chart).all()
    assert reviewed["confidence"].between(0, 1).all()
