"""A stored journal into which batches of corrections are merged."""

import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerlift.operators.corrections import merge_corrections
from ledgerlift.schema import CORRECTIONS, JOURNAL
from ledgerlift.sources import merged_table
from ledgerlift.sources.ledger import read_corrections, read_journal


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_table_equals_all_batches_so_far(spark, scratch, data_root):
    journal, feed = (read(spark, f"{data_root}/sf0.001") for read in (read_journal, read_corrections))
    merged_table.create_merged_table(journal, scratch, rows_per_part=500)
    # Batches by a hash, so that older corrections often arrive after newer ones of the same line.
    batch = F.pmod(F.xxhash64("correction_id"), F.lit(4))
    for n in range(4):
        merged_table.merge_batch(feed.where(batch == n), scratch, n)
        so_far = merge_corrections(journal, feed.where(batch <= n))
        assert _rows(merged_table.read_merged_table(spark, scratch)) == _rows(so_far)
    # A batch delivered again and a second start change nothing.
    merged_table.merge_batch(feed.where(batch == 1), scratch, 1)
    merged_table.create_merged_table(journal.limit(1), scratch)
    assert _rows(merged_table.read_merged_table(spark, scratch)) == _rows(so_far)


def test_batch_rewrites_only_its_parts_and_counts_only_whole(spark, scratch):
    lines = [(n, 1, "2024-01-01", 5, None, None, 1, None) for n in range(200)]
    # Made-up corrections: a line deleted, then an older change of it, and one of a line without a number.
    change = lambda n, line, kind, day: (n + day, n, line, kind, "2024-02-02", 6, None, None, None if day is None else f"2024-01-0{day}")
    columns = ", ".join(f"{f.name} {'string' if f.name == 'changed_at' else f.dataType.simpleString()}" for f in CORRECTIONS)
    made = lambda *rows: spark.createDataFrame(list(rows), columns).withColumn("changed_at", F.to_timestamp("changed_at"))
    merged_table.create_merged_table(spark.createDataFrame(lines, JOURNAL), scratch, rows_per_part=10)
    merged_table.merge_batch(made(change(7, 1, "delete", 3)), scratch, 0)
    second = next(f for f in os.listdir(scratch) if f.startswith("0-of-21-"))
    assert len([f for f in os.listdir(f"{scratch}/{second}") if f.startswith("_part=")]) == 1
    merged_table.merge_batch(made(change(7, 1, "upsert", 2), change(8, None, "upsert", 1)), scratch, 1)
    rows = merged_table.read_merged_table(spark, scratch)
    assert rows.where("transaction_id = 7").count() == 0
    assert rows.where("transaction_id = 8").count() == 2 and rows.count() == 200
    # Without the mark of a complete write, the batch doesn't count.
    last = next(f for f in os.listdir(scratch) if f.startswith("1-of-21-"))
    os.rename(f"{scratch}/{last}/_SUCCESS", f"{scratch}/{last}/_stopped")
    assert merged_table.read_merged_table(spark, scratch).count() == 199


def test_small_batches_write_only_their_corrections(spark, scratch, data_root):
    journal, feed = (read(spark, f"{data_root}/sf0.001") for read in (read_journal, read_corrections))
    merged_table.create_merged_table(journal, scratch, rows_per_part=500)
    few = feed.where("correction_id % 3 = 0")
    merged_table.merge_batch(few, scratch, 0)
    (written,) = (f for f in os.listdir(scratch) if f.startswith("0-of-"))
    assert 0 < spark.read.parquet(f"{scratch}/{written}").count() <= few.count()
    # So many corrections that their parts are rewritten, with the earlier ones applied.
    many = journal.selectExpr(
        "100000000 + row_number() OVER (ORDER BY transaction_id, line_number) AS correction_id", "transaction_id", "line_number",
        "'delete' AS change_type", "transaction_date", "account_number", "amount", "description", "timestamp'2020-01-01' AS changed_at",
    ).where("correction_id % 4 = 0").select(*feed.columns)
    merged_table.merge_batch(many, scratch, 1)
    (written,) = (f for f in os.listdir(scratch) if f.startswith("1-of-"))
    assert spark.read.parquet(f"{scratch}/{written}").count() > many.count()
    assert _rows(merged_table.read_merged_table(spark, scratch)) == _rows(merge_corrections(journal, few.unionByName(many)))


def test_empty_journal_and_batch(spark, scratch):
    merged_table.create_merged_table(spark.createDataFrame([], JOURNAL), scratch)
    merged_table.merge_batch(spark.createDataFrame([], CORRECTIONS), scratch, 0)
    assert merged_table.read_merged_table(spark, scratch).count() == 0
