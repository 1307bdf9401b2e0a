"""The whole migration as one Spark application, and its safe restart.

Steps, in order:

1. load the chart and the journal into stored tables, each only when absent;
2. ``transformed``: every line normalised and flagged, written as CSV;
3. ``validation``: the first unbalanced transactions of the raw journal, CSV;
4. ``summary``: balances per account name over valid lines of balanced
   transactions, CSV;
5. the quality gate over the transformed lines: the run fails when the share
   of invalid lines is above the threshold, after the three CSV outputs are
   written and before any report is written;
6. ``report``: the text report, only when the gate passes.

Every output is computed from the stored tables, never from a partly written
file. Each output is written to a fresh sibling folder and renamed into place,
so an output is replaced whole or not at all; with table loads skipped when a
completed table exists, rerunning after a stop at any point gives exactly the
outputs of one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from ledgerlift.operators.balances import account_summary, first_listed, unbalanced_transactions
from ledgerlift.operators.journal import FISCAL_YEAR, transform_journal
from ledgerlift.operators.membership import id_set, materialize
from ledgerlift.operators.quality import (
    THRESHOLD_PCT,
    clean_lines,
    QualityGateError,
    enforce_gate,
    quality_metrics,
)
from ledgerlift.plans.report import write_report
from ledgerlift.schema import ACCOUNTS, JOURNAL
from ledgerlift.session import join_path, make_dirs, path_exists, rename_path, spread
from ledgerlift.sources.csv_io import NULL_TOKENS, read_csv, read_csv_text, write_csv
from ledgerlift.sources.tables import load_if_absent, read_stored

OUTPUTS = {"transformed": "transformed.csv", "validation": "validation.csv", "summary": "summary.csv", "report": "report.txt"}
# The columns of the journal that a migration reads.
POSTING = StructType([JOURNAL[c] for c in ("transaction_id", "transaction_date", "account_number", "amount")])
SUMMARY = StructType([StructField("account_name", StringType()), StructField("final_balance", DecimalType(38, 2))])
METRICS_SCHEMA = StructType(
    [
        StructField("total_records", LongType()),
        StructField("valid_records", LongType()),
        StructField("invalid_records", LongType()),
        StructField("invalid_pct", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)


class MigrationStopped(RuntimeError):
    """Raised by a step hook to stop a run part-way (used to exercise restarts)."""


def publish(spark: SparkSession, write: Callable[[str], object], final_path: str) -> str:
    """Write an output next to ``final_path`` and swap it in by rename.

    Readers see the old output or the new one, never a mix. A replaced
    output is moved, not deleted, to ``_replaced/<name>-<token>`` beside it
    (Spark readers skip folders starting with ``_``), so an earlier run's
    data is never removed.
    """
    token = uuid.uuid4().hex[:12]
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    fresh = join_path(parent, f"_writing-{name}-{token}")
    write(fresh)
    if path_exists(spark, final_path):
        replaced = join_path(parent, "_replaced")
        make_dirs(spark, replaced)
        rename_path(spark, final_path, join_path(replaced, f"{name}-{token}"))
    rename_path(spark, fresh, final_path)
    return final_path


def run_migration(
    spark: SparkSession,
    journal: DataFrame,
    accounts: DataFrame,
    out_dir: str,
    warehouse: str,
    threshold_pct: float = THRESHOLD_PCT,
    year: int = FISCAL_YEAR,
    validation_limit: int = 10,
    exclusion_limit: int | None = None,
    replace_tables: bool = False,
    after_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the migration; returns the one-row metrics frame (no row for an empty journal).

    Raises ``QualityGateError`` when the gate fails, after the CSV outputs are
    written and without writing a report.
    """
    step = after_step or (lambda name: None)
    load_if_absent(spark, {"accounts": accounts, "journal_entries": journal}, warehouse, replace_tables)
    step("load")
    stored_journal = read_stored(spark, warehouse, "journal_entries", POSTING.names)
    stored_accounts = read_stored(spark, warehouse, "accounts", ["account_number", "account_name"])

    # Written once to the shared folder and reused by every later step, so the
    # join and the date parsing run once per migration instead of four times.
    transformed = materialize(
        spread(transform_journal(stored_journal, stored_accounts, year), stored_journal), "transformed"
    )
    publish(spark, lambda p: write_csv(transformed, p), join_path(out_dir, OUTPUTS["transformed"]))
    step("transformed")

    # One computation serves the listing, the exclusion of unbalanced lines and the report.
    unbalanced = materialize(unbalanced_transactions(stored_journal), "unbalanced")
    validation = materialize(first_listed(unbalanced, validation_limit), "validation")
    publish(spark, lambda p: write_csv(validation, p), join_path(out_dir, OUTPUTS["validation"]))
    step("validation")

    summary = account_summary(transformed)
    publish(spark, lambda p: write_csv(summary, p), join_path(out_dir, OUTPUTS["summary"]))
    step("summary")

    report_path = join_path(out_dir, OUTPUTS["report"])
    metrics = report_if_passed(spark, transformed, unbalanced, validation, report_path, threshold_pct, exclusion_limit)
    step("report")
    return metrics


def migrate_csv_files(
    spark: SparkSession, journal_path: str, accounts_path: str, out_dir: str, warehouse: str, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Run the migration from two CSV files with headers, replacing the stored tables; returns the account summary.

    Columns are found by name. Empty, ``NA`` and ``null`` fields are NULL; an
    amount that is no number fails the load. The quality gate is that of
    ``run_migration``.
    """
    journal = read_csv(spark, journal_path, POSTING, NULL_TOKENS)
    accounts = read_csv(spark, accounts_path, ACCOUNTS, NULL_TOKENS)
    run_migration(spark, journal, accounts, out_dir, warehouse, threshold_pct, replace_tables=True)
    return read_csv(spark, join_path(out_dir, OUTPUTS["summary"]), SUMMARY)


def report_if_passed(
    spark: SparkSession,
    transformed: DataFrame,
    unbalanced: DataFrame,
    validation: DataFrame,
    path: str,
    threshold_pct: float = THRESHOLD_PCT,
    exclusion_limit: int | None = None,
) -> DataFrame:
    """Measure the transformed lines and write the text report at ``path``; returns the one-row metrics frame.

    Lines of ``unbalanced`` transactions, or of the first ``exclusion_limit``
    of them, don't count as clean. ``validation`` is the listing that the
    report shows. Raises ``QualityGateError`` when the gate fails, leaving ``path`` as it
    was. An empty journal gives no row and no report.
    """
    left_out = unbalanced if exclusion_limit is None else first_listed(unbalanced, exclusion_limit)
    excluded = id_set(left_out, "transaction_id")
    rows = quality_metrics(transformed, excluded, threshold_pct, prepared=True).collect()
    if rows:
        enforce_gate(rows[0], threshold_pct)
        clean = clean_lines(transformed, excluded, prepared=True)
        publish(spark, lambda p: write_report(spark, rows[0], clean, validation, p), path)
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def output_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per output present in ``out_dir``: data rows (CSV) or lines (report)."""
    counts = []
    for name, file_name in OUTPUTS.items():
        path = join_path(out_dir, file_name)
        if not path_exists(spark, path):
            continue
        if name == "report":
            n = spark.read.text(path).count()
        else:
            n = read_csv_text(spark, path).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def restart_after_stop(
    spark: SparkSession,
    journal: DataFrame,
    accounts: DataFrame,
    out_dir: str,
    warehouse: str,
    stop_after: str,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Run the migration, stop it after step ``stop_after``, run it again; return the output counts."""

    def stop(name: str) -> None:
        if name == stop_after:
            raise MigrationStopped(name)

    try:
        run_migration(spark, journal, accounts, out_dir, warehouse, threshold_pct, after_step=stop)
    except MigrationStopped:
        pass
    try:
        run_migration(spark, journal, accounts, out_dir, warehouse, threshold_pct)
    except QualityGateError:
        pass
    return output_counts(spark, out_dir)