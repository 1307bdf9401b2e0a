"""Streaming jobs: stopped part-way and restarted, they end equal to the batch jobs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift.operators import corrections, journal, quality
from ledgerlift.operators.dedup import journal_exact_dedup
from ledgerlift.sources import export_files
from ledgerlift.sources.ledger import read_accounts, read_corrections, read_csv_lines, read_journal
from ledgerlift.streaming import ledger as streams
from oracle import rows_of_spark


def _same(a, b):
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def _land(df, path, key, files=5):
    df.repartition(files, key).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/odd"
    return read_journal(spark, folder), read_accounts(spark, folder), folder


def test_transform_trial_dedup_late(spark, scratch, tables):
    from ledgerlift.operators import periods

    j, a, _ = tables
    landing = _land(j, f"{scratch}/landing", F.col("batch_id"))
    streams.stream_transform_journal(spark, landing, a, f"{scratch}/t", stop_after_batches=2)
    _same(streams.stream_transform_journal(spark, landing, a, f"{scratch}/t"), journal.transform_journal(j, a))
    _same(streams.stream_trial_balance(spark, landing, a, f"{scratch}/tb"), periods.trial_balance(j, a))
    streams.stream_journal_dedup(spark, landing, f"{scratch}/d", stop_after_batches=2)
    _same(streams.stream_journal_dedup(spark, landing, f"{scratch}/d"), journal_exact_dedup(j))
    _same(streams.stream_late_line_monitor(spark, landing, f"{scratch}/l"), periods.late_loaded_lines(j))


def test_corrections_upsert(spark, scratch, tables):
    j, _, folder = tables
    c = read_corrections(spark, folder)
    landing = _land(c, f"{scratch}/landing", F.to_date("changed_at"))
    streams.stream_corrections_upsert(spark, landing, j, f"{scratch}/out", stop_after_batches=2)
    _same(streams.stream_corrections_upsert(spark, landing, j, f"{scratch}/out"), corrections.merge_corrections(j, c))


def test_csv_ingest_loads_each_file_once(spark, scratch, tables):
    _, _, folder = tables
    lines = read_csv_lines(spark, folder)
    landing = _land(lines, f"{scratch}/landing", F.col("file_name"))
    streams.stream_csv_ingest(spark, landing, f"{scratch}/out", stop_after_batches=2)
    # The same files delivered again under new file names are skipped.
    lines.repartition(3, "file_name").write.mode("append").parquet(landing)
    loaded, bad = streams.stream_csv_ingest(spark, landing, f"{scratch}/out")
    want_ok, want_bad = export_files.load_export_files(lines)
    _same(loaded, want_ok)
    assert bad.count() == want_bad.count()


def test_daily_totals_under_watermark(spark, scratch, tables):
    j, _, _ = tables
    landing = _land(j, f"{scratch}/landing", F.col("batch_id"))
    got = streams.stream_daily_totals_watermark(spark, landing, f"{scratch}/out").collect()
    assert got and all(r.lines > 0 for r in got)
    days = [r.txn_date for r in got]
    assert len(days) == len(set(days))


def test_watermark_closes_days_and_drops_late_lines(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from ledgerlift.schema import JOURNAL

    def batch(rows):
        # Made-up journal lines for the watermark test.
        return spark.createDataFrame(
            [(i, 1, d, 1, Decimal(a), None, 1, dt.datetime(2024, 6, 1)) for i, (d, a) in enumerate(rows)], JOURNAL
        )

    landing = f"{scratch}/landing"
    batch([("2024-01-01", "10.00"), ("2024-01-01", "-4.00")]).coalesce(1).write.parquet(landing)
    import time

    time.sleep(1.1)
    # Day 6 moves the watermark (3 days behind) past the end of day 1; day 1
    # closes in the next micro-batch (day 7), so the day-1 line after it is late.
    for day in ("2024-01-06", "2024-01-07"):
        batch([(day, "7.00")]).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    batch([("2024-01-01", "99.00")]).coalesce(1).write.mode("append").parquet(landing)
    got = {r.txn_date: (r.lines, r.debits, r.credits) for r in
           streams.stream_daily_totals_watermark(spark, landing, f"{scratch}/out").collect()}
    assert got == {dt.date(2024, 1, 1): (2, Decimal("10.00"), Decimal("4.00"))}


BACKLOG_JOBS = {
    "dedup": lambda spark, landing, accounts, out: streams.stream_journal_dedup(spark, landing, out),
    "balance": lambda spark, landing, accounts, out: streams.stream_transaction_balance(spark, landing, out),
    "trial": lambda spark, landing, accounts, out: streams.stream_trial_balance(spark, landing, accounts, out),
    "late": lambda spark, landing, accounts, out: streams.stream_late_line_monitor(spark, landing, out),
    "daily": lambda spark, landing, accounts, out: streams.stream_daily_totals_watermark(spark, landing, out),
    "summary": lambda spark, landing, accounts, out: streams.stream_account_summary(spark, landing, accounts, out),
    "quality": lambda spark, landing, accounts, out: streams.stream_quality_metrics(spark, landing, accounts, out),
    "transform": lambda spark, landing, accounts, out: streams.stream_transform_journal(spark, landing, accounts, out),
}


@pytest.mark.parametrize("job", BACKLOG_JOBS)
def test_backlog_of_files_takes_few_batches(spark, scratch, tables, job):
    j, a, _ = tables
    landing = f"{scratch}/landing"
    j.limit(200).repartition(20).write.parquet(landing)
    BACKLOG_JOBS[job](spark, landing, a, f"{scratch}/out")
    commits = [name for name in os.listdir(f"{scratch}/out/_checkpoint/commits") if name.isdigit()]
    # One more may follow without data, to close what a watermark has passed.
    assert 1 < len(commits) <= streams.MOST_BATCHES + 1
