"""The whole migration: passing, failing and empty runs, the report, and restarts."""

import glob
import os

import pytest

from ledgerlift import jobs
from ledgerlift.operators.quality import QualityGateError
from ledgerlift.plans import migration, report
from ledgerlift.session import shared_dir
from ledgerlift.sources.csv_io import read_csv_text
from ledgerlift.sources.ledger import read_accounts, read_journal
from micro import accounts_df, journal_df


def _outputs(out):
    return sorted(os.path.basename(p) for p in glob.glob(f"{out}/*") if not os.path.basename(p).startswith(("_", ".")))


def _report_text(out):
    parts = sorted(glob.glob(f"{out}/report.txt/part-*"))
    return "".join(open(p, encoding="utf-8").read() for p in parts).splitlines()


def test_passing_run_writes_all_outputs(spark, scratch):
    rows = migration.run_migration(
        spark, journal_df(spark), accounts_df(spark), f"{scratch}/out", f"{scratch}/wh", threshold_pct=25.0
    ).collect()
    assert rows[0].passed and rows[0].total_records == 16 and rows[0].valid_records == 9
    assert _outputs(f"{scratch}/out") == ["report.txt", "summary.csv", "transformed.csv", "validation.csv"]
    lines = _report_text(f"{scratch}/out")
    assert lines[0] == "=== Data Migration Valid Transactions Report ==="
    assert lines[2:5] == ["Total records processed: 16", "Valid records after filtering: 9", "Invalid percentage: 25.00%"]
    assert lines[6] == "=== Transformed Transactions ==="
    assert lines[7].split() == ["transaction_id", "transaction_date", "account_number", "account_name", "debit_amount", "credit_amount"]
    clean = lines[8:17]
    assert [l.split()[0] for l in clean] == sorted([l.split()[0] for l in clean], key=int)
    assert lines[17] == "" and lines[18] == "=== Validation Transactions ==="
    assert lines[19].split() == ["transaction_id", "total_debits", "total_credits"]
    assert [l.split() for l in lines[20:]] == [["NULL", "7.00", "0.00"], ["2", "50.00", "40.00"]]


def test_failing_gate_keeps_csvs_and_writes_no_report(spark, scratch):
    with pytest.raises(QualityGateError, match=r"25\.00% invalid"):
        migration.run_migration(spark, journal_df(spark), accounts_df(spark), f"{scratch}/out", f"{scratch}/wh")
    assert _outputs(f"{scratch}/out") == ["summary.csv", "transformed.csv", "validation.csv"]


def test_empty_journal(spark, scratch):
    rows = migration.run_migration(
        spark, journal_df(spark, []), accounts_df(spark), f"{scratch}/out", f"{scratch}/wh"
    ).collect()
    assert rows == []
    assert _outputs(f"{scratch}/out") == ["summary.csv", "transformed.csv", "validation.csv"]


@pytest.mark.parametrize("stop_after", ["load", "transformed", "validation", "summary", "report"])
def test_restart_gives_one_run_outputs(spark, scratch, data_root, stop_after):
    folder = f"{data_root}/sf0.001"
    j, a = read_journal(spark, folder), read_accounts(spark, folder)
    once = migration.run_migration(spark, j, a, f"{scratch}/once", f"{scratch}/wh1", threshold_pct=10.0)
    want = {r.output_name: r.row_count for r in migration.output_counts(spark, f"{scratch}/once").collect()}
    got = migration.restart_after_stop(spark, j, a, f"{scratch}/out", f"{scratch}/wh2", stop_after, threshold_pct=10.0)
    assert {r.output_name: r.row_count for r in got.collect()} == want
    assert want["report"] == 8 + once.first().valid_records + 3 + want["validation"]


def test_restart_with_failing_gate_has_no_report(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    j, a = read_journal(spark, folder), read_accounts(spark, folder)
    got = migration.restart_after_stop(spark, j, a, f"{scratch}/out", f"{scratch}/wh", "validation")
    assert sorted(r.output_name for r in got.collect()) == ["summary", "transformed", "validation"]


def test_report_job_fails_with_the_gate(spark, data_root):
    for job in (jobs.quality_report_text, jobs.quality_report):
        with pytest.raises(QualityGateError):
            job(spark, f"{data_root}/sf0.001")


def test_report_lines_are_numbered_in_written_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = set(glob.glob(f"{_shared(spark)}/quality-*"))
    lines = [r.line_text for r in jobs.quality_report_text(spark, folder).orderBy("line_no").collect()]
    (out,) = set(glob.glob(f"{_shared(spark)}/quality-*")) - before
    assert lines == _report_text(out)
    clean, listed = jobs.clean_lines(spark, folder), jobs.balance_validation(spark, folder).collect()
    rows = sorted(clean.collect(), key=lambda r: [(v is not None, v) for v in r])
    squeezed = lambda row: "".join("".join("NULL" if v is None else str(v) for v in row).split())
    assert ["".join(l.split()) for l in lines[8 : 8 + len(rows)]] == [squeezed(r) for r in rows]
    assert ["".join(l.split()) for l in lines[11 + len(rows) :]] == [squeezed(r) for r in listed]


def test_long_reports_are_compressed_and_read_back_the_same(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    lines = lambda: [r.line_text for r in jobs.quality_report_text(spark, folder).orderBy("line_no").collect()]
    plain = lines()
    monkeypatch.setattr(report, "PLAIN_BYTES", 1 << 10)
    monkeypatch.setattr(report, "PART_BYTES", 1 << 20)
    before = set(glob.glob(f"{_shared(spark)}/quality-*"))
    assert lines() == plain
    (out,) = set(glob.glob(f"{_shared(spark)}/quality-*")) - before
    parts = glob.glob(f"{out}/report.txt/part-*")
    assert len(parts) > 4 and all(p.endswith(".txt.gz") for p in parts)
    assert sum(map(os.path.getsize, parts)) < sum(map(len, plain)) / 5


def test_a_task_sorts_a_bounded_number_of_report_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(report, "TASK_LINES", 100)
    clean = spark.range(3000).selectExpr("(id * 7) % 3000 AS transaction_id", "'same name' AS account_name")
    listed = spark.createDataFrame([(5, 1)], "transaction_id long, total_debits int")
    metrics = {"total_records": 3000, "valid_records": 3000, "invalid_records": 0, "invalid_pct": 0.0}
    report.write_report(spark, metrics, clean, listed, f"{scratch}/report.txt")
    parts = [open(p).read().splitlines() for p in sorted(glob.glob(f"{scratch}/report.txt/part-*"))]
    assert max(map(len, parts)) < 400
    lines = [line for part in parts for line in part]
    assert [int(line.split()[0]) for line in lines[8:3008]] == list(range(3000)) and len(lines) == 3012


def _shared(spark):
    return shared_dir(spark).removeprefix("file:")


@pytest.mark.parametrize("job,output", [
    ("transform_journal", "output-*/transformed.csv"),
    ("balance_validation", "output-*/validation.csv"),
    ("account_summary", "output-*/summary.csv"),
    ("invalid_lines", "invalid-lines-*"),
    ("journal_exact_dedup", "distinct-journal-*"),
    ("journal_resent_dedup", "first-sent-journal-*"),
    ("corrections_merge", "corrected-journal-*"),
    ("journal_csv_load", "export-load-*/quarantine"),
])
def test_jobs_write_their_outputs(spark, data_root, job, output):
    folder, pattern = f"{data_root}/sf0.001", f"{_shared(spark)}/{output}"
    before = set(glob.glob(pattern))
    rows = getattr(jobs, job)(spark, folder).count()
    (path,) = set(glob.glob(pattern)) - before
    if job == "journal_csv_load":
        rows = csv_rejects = jobs.csv_file_summary(spark, folder).agg({"rejected": "sum"}).first()[0]
        assert csv_rejects > 0
    stored = read_csv_text(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    assert stored.count() == rows


def test_rerun_keeps_replaced_outputs_aside(spark, scratch):
    for _ in range(2):
        migration.run_migration(
            spark, journal_df(spark), accounts_df(spark), f"{scratch}/out", f"{scratch}/wh", threshold_pct=25.0
        )
    assert _outputs(f"{scratch}/out") == ["report.txt", "summary.csv", "transformed.csv", "validation.csv"]
    assert len(os.listdir(f"{scratch}/out/_replaced")) == 4
    counts = {r.output_name: r.row_count for r in migration.output_counts(spark, f"{scratch}/out").collect()}
    assert counts["transformed"] == 16
