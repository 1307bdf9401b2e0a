"""Membership in id sets too large to broadcast gives the rows that a small set gives."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift import jobs
from ledgerlift.operators.membership import exclude_ids, flag_ids, id_set, keep_ids


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("with_null", [True, False])
def test_bitmap_changes_no_result(spark, null_safe, with_null):
    lines = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, F.col("id") % 7_000).cast("int").alias("k"), "id")
    ids = spark.range(0, 9_000, 9).select(F.col("id").alias("k"), (F.col("id") * 2).alias("double"))
    if with_null:
        ids = ids.unionByName(spark.createDataFrame([(None, -1)], "k long, double long"))
    small, large = id_set(ids, "k", ["double"]), id_set(ids, "k", ["double"], limit_rows=10)
    assert small.slots is None and large.slots is not None
    for same in (
        lambda s: exclude_ids(lines, s, "k", null_safe, prepared=True),
        lambda s: keep_ids(lines, s, "k", null_safe, prepared=True),
        lambda s: keep_ids(lines, s, "k", null_safe, ["double"], prepared=True),
    ):
        assert _rows(same(small)) == _rows(same(large))
    plain = [id_set(ids, "k", limit_rows=n) for n in (10**6, 10)]
    flagged = [flag_ids(lines, s, "k", "there", null_safe, prepared=True) for s in plain]
    assert _rows(flagged[0]) == _rows(flagged[1])


def test_few_lines_move_for_a_million_ids(spark):
    # Every tenth id is in the set; hardly any other line may be taken for one of them.
    large = id_set(spark.range(0, 10_000_000, 10).withColumnRenamed("id", "k"), "k")
    assert large.slots is not None
    outside, possible = large.split(spark.range(0, 1_000_000).withColumnRenamed("id", "k"), "k")
    assert 100_000 <= possible.count() < 180_000
    assert outside.where("k % 10 = 0").count() == 0


def test_balanced_transactions_equal_a_plain_sum(spark, data_root):
    """Lines joined to a chart that lists some numbers twice count once for each listing."""
    folder = f"{data_root}/odd"
    totals = {}
    for r in jobs.transform_journal(spark, folder).collect():
        debit, credit = totals.get(r.transaction_id, (0, 0))
        totals[r.transaction_id] = debit + r.debit_amount, credit + r.credit_amount
    want = {(k, d, c) for k, (d, c) in totals.items() if d == c}
    assert set(map(tuple, jobs.balanced_transactions(spark, folder).collect())) == want
