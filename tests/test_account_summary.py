"""The account summary against a calculation in plain Python."""

from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlift import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balances_of_valid_lines_in_balanced_transactions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    lines = jobs.transform_journal(spark, path).collect()
    off = defaultdict(Decimal)
    for line in lines:
        off[line.transaction_id] += (line.debit_amount or 0) - (line.credit_amount or 0)
    balances = defaultdict(Decimal)
    for line in lines:
        if line.transaction_id is not None and not off[line.transaction_id] and line.is_valid_transaction:
            balances[line.account_name] += (line.debit_amount or 0) - (line.credit_amount or 0)
    assert {r.account_name: r.final_balance for r in jobs.account_summary(spark, path).collect()} == dict(balances)
