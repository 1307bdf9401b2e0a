"""Ready-to-run ledger jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding ``accounts``,
``journal_entries``, ``journal_corrections`` and ``journal_csv_lines`` (one
``<name>.parquet`` each), reads the whole tables it needs and returns the
result as a lazy DataFrame. Jobs with an output of their own (tables, CSV
files, quarantined lines, the report) write it under a new folder of the
session's shared folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.dates import coerce_timestamp, normalize_date
from ledgerlift.operators import (
    approx,
    audit,
    balances,
    chart,
    corrections,
    dedup,
    graph,
    hierarchy,
    journal,
    periods,
    postings,
    profile,
    quality,
    reconciliation,
    repairs,
)
from ledgerlift.operators.membership import materialize
from ledgerlift.plans import migration, report, update
from ledgerlift.plans import sql_workflow as sql_workflow_plan
from ledgerlift.schema import JOURNAL, JOURNAL_COLUMNS, TRANSFORMED
from ledgerlift.session import join_path, new_work_dir
from ledgerlift.sources import csv_io, export_files, partitioned, tables
from ledgerlift.sources import csv_scan as csv_scan_source
from ledgerlift.sources.ledger import read_account_tree, read_accounts, read_corrections, read_csv_lines, read_journal, read_postings


def _inputs(spark: SparkSession, folder: str):
    return read_journal(spark, folder), read_accounts(spark, folder)


def _with_csv(df: DataFrame, file_name: str) -> DataFrame:
    """Compute ``df`` once, write it as CSV with a header and return the stored rows."""
    stored = materialize(df, "rows")
    csv_io.write_csv(stored, join_path(new_work_dir(df.sparkSession, "output"), file_name))
    return stored


# --- transform and balances -------------------------------------------------


def transform_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal line normalised, joined to its account and flagged; also written as CSV."""
    j, a = _inputs(spark, folder)
    return _with_csv(journal.transform_journal(j, a), "transformed.csv")


def balance_validation(spark: SparkSession, folder: str) -> DataFrame:
    """First ten unbalanced transactions of the raw journal, by id; also written as CSV."""
    return _with_csv(balances.balance_validation(read_journal(spark, folder)), "validation.csv")


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Final balance per account name over valid lines of balanced transactions; also written as CSV."""
    j, a = _inputs(spark, folder)
    return _with_csv(balances.account_summary(journal.transform_journal(j, a)), "summary.csv")


def transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Debits, credits and line count of every transaction."""
    return balances.transaction_totals(read_journal(spark, folder))


def unbalanced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbalanced transaction of the raw journal."""
    return balances.unbalanced_transactions(read_journal(spark, folder))


def balanced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions balanced after the join to the chart."""
    j, a = _inputs(spark, folder)
    return balances.balanced_transactions(journal.transform_journal(j, a))


def largest_unbalanced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty unbalanced transactions with the largest absolute difference."""
    return balances.largest_unbalanced_transactions(read_journal(spark, folder))


def unbalanced_line_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every unbalanced transaction, for investigation."""
    j, a = _inputs(spark, folder)
    return balances.unbalanced_line_detail(j, a)


def transaction_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Number of transactions per line count."""
    return balances.transaction_shape(read_journal(spark, folder))


def single_sided_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions posting only debits or only credits."""
    return balances.single_sided_transactions(read_journal(spark, folder))


def mixed_date_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose lines disagree on the date."""
    return balances.mixed_date_transactions(read_journal(spark, folder))


# --- quality -----------------------------------------------------------------


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics row at the default 5% threshold.

    Writes the text report when the gate passes and raises ``QualityGateError`` when it does not.
    """
    return _gated_report(spark, folder)[0]


def _gated_report(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The metrics row and the path of the report; an empty journal has neither."""
    j, a = _inputs(spark, folder)
    path = join_path(new_work_dir(spark, "quality"), "report.txt")
    transformed = materialize(journal.transform_journal(j, a), "transformed")
    unbalanced = materialize(balances.unbalanced_transactions(j), "unbalanced")
    listing = materialize(balances.first_listed(unbalanced, 10), "validation")
    return migration.report_if_passed(spark, transformed, unbalanced, listing, path), path


def invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid transformed lines with the reason each failed, stored as a table of their own."""
    j, a = _inputs(spark, folder)
    return materialize(journal.invalid_lines(j, a), "invalid-lines")


def invalid_line_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines and amounts per failure reason."""
    j, a = _inputs(spark, folder)
    return journal.invalid_line_reasons(j, a)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of transactions that are not unbalanced, without the flag."""
    j, a = _inputs(spark, folder)
    return quality.clean_lines(journal.transform_journal(j, a), quality.exclusion_ids(j))


# --- dates -------------------------------------------------------------------


def _distinct_date_texts(spark: SparkSession, folder: str) -> DataFrame:
    texts = read_journal(spark, folder).select(F.col("transaction_date").alias("raw_text"))
    more = read_corrections(spark, folder).select(F.col("transaction_date").alias("raw_text"))
    return texts.unionByName(more).where(F.col("raw_text").isNotNull()).distinct()


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text with the calendar date it denotes."""
    return _distinct_date_texts(spark, folder).select(
        "raw_text", normalize_date("raw_text").alias("txn_date")
    )


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text with the UTC instant it denotes."""
    return _distinct_date_texts(spark, folder).select(
        "raw_text", coerce_timestamp("raw_text").alias("txn_ts")
    )


# --- chart of accounts -------------------------------------------------------


def duplicate_account_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Chart numbers listed more than once."""
    return chart.duplicate_account_numbers(read_accounts(spark, folder))


def shared_account_names(spark: SparkSession, folder: str) -> DataFrame:
    """Chart names held by several numbers."""
    return chart.shared_account_names(read_accounts(spark, folder))


def account_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Chart names differing only in case, spacing or Unicode form."""
    return chart.account_name_variants(read_accounts(spark, folder))


def unused_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Chart accounts with no journal line."""
    j, a = _inputs(spark, folder)
    return chart.unused_accounts(j, a)


def orphan_account_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Journal account numbers missing from the chart, with their volume."""
    j, a = _inputs(spark, folder)
    return chart.orphan_account_lines(j, a)


# --- balances over time and activity ----------------------------------------


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Debits, credits and balance per account over valid lines."""
    j, a = _inputs(spark, folder)
    return periods.trial_balance(j, a)


def monthly_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly movement and closing balance per account."""
    j, a = _inputs(spark, folder)
    return periods.monthly_account_balances(j, a)


def running_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily running balance per account."""
    j, a = _inputs(spark, folder)
    return periods.running_account_balance(j, a)


def account_balance_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per account as of 2024-06-30."""
    j, a = _inputs(spark, folder)
    return periods.account_balance_as_of(j, a)


def daily_journal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and amounts per posting date, unreadable dates included."""
    return periods.daily_journal_totals(read_journal(spark, folder))


def top_accounts_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty accounts with the largest gross volume."""
    return periods.top_accounts_by_activity(read_journal(spark, folder))


def batch_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, load window and amounts per load batch."""
    return periods.batch_load_summary(read_journal(spark, folder))


def late_loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded more than 30 days after their date, per month."""
    return periods.late_loaded_lines(read_journal(spark, folder))


def journal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the journal."""
    return profile.column_profile(read_journal(spark, folder))


# --- repeats and corrections -------------------------------------------------


def journal_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The journal without exact repeated rows, stored as a new table."""
    return materialize(dedup.journal_exact_dedup(read_journal(spark, folder)), "distinct-journal")


def journal_resent_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The journal with re-sent lines kept once (first loaded), stored as a new table."""
    return materialize(dedup.journal_resent_dedup(read_journal(spark, folder)), "first-sent-journal")


def possible_duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction pairs posting the same amount to the same account within three days."""
    return dedup.possible_duplicate_entries(read_journal(spark, folder))


def corrections_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Winning correction per corrected line."""
    return corrections.corrections_latest(read_corrections(spark, folder))


def corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The journal with all corrections applied, stored as a new table."""
    merged = corrections.merge_corrections(read_journal(spark, folder), read_corrections(spark, folder))
    return materialize(merged, "corrected-journal")


def correction_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines corrected several times at the same instant."""
    return corrections.correction_conflicts(read_corrections(spark, folder))


def corrections_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections naming lines the journal does not have."""
    return corrections.corrections_orphans(read_journal(spark, folder), read_corrections(spark, folder))


def journal_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The journal as it stood at 2024-09-30 00:00 UTC."""
    return corrections.journal_state_as_of(read_journal(spark, folder), read_corrections(spark, folder))


def corrected_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Account summary after corrections are applied."""
    merged = corrections.merge_corrections(read_journal(spark, folder), read_corrections(spark, folder))
    return balances.account_summary(journal.transform_journal(merged, read_accounts(spark, folder)))


def repaired_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Balances per account name from the journal as delivered and with evident repairs made.

    The mended journal and the log of repairs are stored as tables of their own.
    """
    j, a = _inputs(spark, folder)
    mended, log = repairs.mend_journal(j)
    mended = materialize(mended, "mended-journal")
    materialize(log, "repairs")
    delivered, repaired = (balances.account_summary(journal.transform_journal(lines, a)) for lines in (j, mended))
    return repairs.balance_changes(delivered, repaired, "delivered_balance", "mended_balance")


def migration_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the account balances as of 2024-09-30, bring them up to date and return what changed."""
    inputs = read_journal(spark, folder), read_corrections(spark, folder), read_accounts(spark, folder)
    warehouse = new_work_dir(spark, "warehouse")
    update.store_balances(*inputs, warehouse)
    return materialize(update.update_balances(*inputs, warehouse), "changed-balances")


# --- approximate statistics, sampling and graph ------------------------------


def approx_distinct_transactions_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct transactions per account."""
    return approx.approx_distinct_transactions_per_account(read_journal(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles per account."""
    return approx.approx_amount_quantiles(read_journal(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding at least 1% of all lines."""
    return approx.approx_heavy_accounts(read_journal(spark, folder))


def transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of a 1% seeded sample of transactions."""
    return approx.transaction_sample(read_journal(spark, folder))


def account_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of accounts through shared transactions."""
    return graph.account_link_components(read_journal(spark, folder))


# --- stored tables, SQL and files --------------------------------------------


def _warehouse(spark: SparkSession) -> str:
    return new_work_dir(spark, "warehouse")


def ledger_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored chart and journal tables and return the stored journal."""
    j, a = _inputs(spark, folder)
    warehouse = _warehouse(spark)
    tables.load_table(spark, a, warehouse, "accounts")
    tables.load_table(spark, j, warehouse, "journal_entries")
    return tables.read_stored(spark, warehouse, "journal_entries", JOURNAL_COLUMNS)


def ledger_tables_load_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load each ledger table only when absent; a second call with a changed source keeps the stored rows."""
    j, a = _inputs(spark, folder)
    warehouse = _warehouse(spark)
    tables.load_if_absent(spark, {"accounts": a, "journal_entries": j}, warehouse)
    # The source now holds every row twice; the stored table must not change.
    tables.load_if_absent(spark, {"accounts": a, "journal_entries": j.unionByName(j)}, warehouse)
    return tables.read_stored(spark, warehouse, "journal_entries", JOURNAL_COLUMNS)


def journal_batch_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the journal batch by batch into a stored table; a repeated append adds nothing."""
    j = read_journal(spark, folder)
    warehouse = _warehouse(spark)
    tables.append_batches(spark, j, warehouse, "journal_batches", columns=JOURNAL_COLUMNS)
    tables.append_batches(spark, j, warehouse, "journal_batches", columns=JOURNAL_COLUMNS)
    return tables.read_batches(spark, warehouse, "journal_batches", JOURNAL)


# A user query over the stored tables: posting volume per chart account.
ACCOUNT_VOLUME_QUERY = """
SELECT j.account_number, count(*) AS lines, count(DISTINCT j.transaction_id) AS transactions,
       coalesce(sum(j.amount), 0) AS net_amount
FROM journal_entries j
WHERE j.account_number IN (SELECT account_number FROM accounts)
GROUP BY j.account_number"""


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger tables and run a user-written SQL query over them."""
    j, a = _inputs(spark, folder)
    warehouse = _warehouse(spark)
    tables.load_if_absent(spark, {"accounts": a, "journal_entries": j}, warehouse)
    return tables.sql_query(spark, ACCOUNT_VOLUME_QUERY)


def sql_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """The migration's three outputs by SQL texts that call the ledger's rules; returns the account summary."""
    j, a = _inputs(spark, folder)
    base = new_work_dir(spark, "sql-workflow")
    return sql_workflow_plan.run_queries(spark, j, a, join_path(base, "out"), join_path(base, "warehouse"))


def sql_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger tables, then create and fill a table of lines dated 2024 with a SQL statement."""
    j, a = _inputs(spark, folder)
    j = j.withColumn("txn_date", normalize_date("transaction_date"))
    warehouse = _warehouse(spark)
    tables.load_if_absent(spark, {"accounts": a, "journal_entries": j}, warehouse)
    target = tables.table_location(warehouse, "journal_2024").replace("'", "\\'")
    tables.sql_statement(spark, "DROP TABLE IF EXISTS journal_2024")
    tables.sql_statement(
        spark,
        f"CREATE TABLE journal_2024 USING parquet LOCATION '{target}' AS "
        "SELECT * EXCEPT (txn_date) FROM journal_entries WHERE year(txn_date) = 2024",
    )
    return spark.table("journal_2024")


def transformed_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transformed journal as CSV and return it read back by column name."""
    j, a = _inputs(spark, folder)
    path = join_path(new_work_dir(spark, "export"), "transformed.csv")
    csv_io.write_csv(journal.transform_journal(j, a), path)
    return csv_io.read_csv(spark, path, TRANSFORMED)


def journal_monthly_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the journal partitioned by posting month; return lines and amounts per partition."""
    path = join_path(new_work_dir(spark, "by-month"), "journal_by_month")
    partitioned.write_by_month(read_journal(spark, folder), path)
    return partitioned.partition_totals(spark, path)


def journal_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed journal rows parsed from the raw export files, stored beside a quarantine of rejected records."""
    out = new_work_dir(spark, "export-load")
    return export_files.store_export_files(read_csv_lines(spark, folder), join_path(out, "journal"), join_path(out, "quarantine"))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw export file and header column: its inferred type, filled fields and nulls."""
    return csv_scan_source.infer_columns(read_csv_lines(spark, folder))


def csv_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: header, physical lines, records, accepted and rejected."""
    return export_files.file_summary(read_csv_lines(spark, folder))


def csv_balance_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Unbalanced transactions among the accepted export records."""
    accepted, _ = export_files.load_export_files(read_csv_lines(spark, folder))
    return balances.unbalanced_transactions(accepted)


# --- the whole migration -----------------------------------------------------


def quality_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality report and return its numbered lines.

    An empty journal has no report and no lines; a failed gate raises ``QualityGateError``.
    """
    metrics, path = _gated_report(spark, folder)
    if metrics.isEmpty():
        return spark.createDataFrame([], report.REPORT_SCHEMA)
    return report.read_report(spark, path)


def migration_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole migration into a new output folder; returns the metrics row."""
    j, a = _inputs(spark, folder)
    base = new_work_dir(spark, "migration")
    return migration.run_migration(spark, j, a, join_path(base, "out"), join_path(base, "warehouse"))


def migration_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a migration after its summary output, rerun it, and count the outputs."""
    j, a = _inputs(spark, folder)
    base = new_work_dir(spark, "restart")
    return migration.restart_after_stop(
        spark, j, a, join_path(base, "out"), join_path(base, "warehouse"), stop_after="summary"
    )


# --- audit -------------------------------------------------------------------


def amount_anomaly_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal line scored for unusual amount, date, account and memo."""
    j, a = _inputs(spark, folder)
    return audit.amount_anomaly_lines(j, a)


def orphan_account_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Lines on unknown accounts with a chart account suggested from memo and amount."""
    j, a = _inputs(spark, folder)
    return audit.orphan_account_suggestion(j, a)


def posting_account_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting of earlier years with the account that its memo, party and amount point to."""
    return postings.suggest_posting_accounts(read_postings(spark, folder), read_accounts(spark, folder))


def period_close_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting month: transactions, unbalanced ones, lines, late lines and whether it can close."""
    return periods.period_close_check(read_journal(spark, folder))


def corrected_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics and gate verdict recomputed after the corrections feed is applied."""
    merged = corrections.merge_corrections(read_journal(spark, folder), read_corrections(spark, folder))
    transformed = journal.transform_journal(merged, read_accounts(spark, folder))
    return quality.quality_metrics(transformed, quality.exclusion_ids(merged))


# --- hierarchy, opening entry and reconciliation -------------------------------


def chart_rollup_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of every account and heading, with everything below it."""
    j, a = _inputs(spark, folder)
    return hierarchy.rollup_balances(j, a, read_account_tree(spark, folder))


def opening_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Opening entry of the next ledger, stored as a table."""
    j, a = _inputs(spark, folder)
    return materialize(hierarchy.opening_entry(j, a, read_account_tree(spark, folder)), "opening-journal")


def open_items(spark: SparkSession, folder: str) -> DataFrame:
    """Unsettled postings per account and date at the end of 2024, with their age."""
    j, a = _inputs(spark, folder)
    return hierarchy.open_items(j, a, read_account_tree(spark, folder))


def migration_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: how the journal's total becomes the migrated balance."""
    j, a = _inputs(spark, folder)
    return reconciliation.migration_reconciliation(j, a)


def unbalanced_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Per unbalanced transaction: which single repair would balance it."""
    return reconciliation.unbalanced_triage(read_journal(spark, folder), read_corrections(spark, folder))


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Money moved from each account to each other account in balanced transactions."""
    return reconciliation.account_flows(read_journal(spark, folder))
