"""Structured Streaming jobs over journal lines, corrections and export files
as they land in a folder.

Each job reads Parquet files from a landing folder with ``readStream`` (at
most ``max_files_per_trigger`` new files per micro-batch; by default one, or
more where many files lie in the folder), keeps its progress
in a checkpoint under ``out_dir``, and writes through an exactly-once sink, so
a stop at any point followed by a restart with the same ``out_dir`` loses
and doubles nothing. Static inputs (the chart of accounts, the stored
journal) are ordinary batch DataFrames joined to the stream.

Running totals use Spark's streaming aggregation state (update mode) and an
upsert log; results that depend on the final state of a transaction (account
summary, quality metrics) keep additive per-transaction deltas and resolve
them when read. Every function returns the job's current result as a batch
DataFrame once the available input has been processed.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerlift.functions.dates import normalize_date
from ledgerlift.functions.money import TOTAL, credit, debit, total
from ledgerlift.operators.balances import TOTAL_COLUMNS
from ledgerlift.operators.journal import FISCAL_YEAR, transform_journal, valid_postings
from ledgerlift.operators.periods import late_lines, late_summary
from ledgerlift.operators.quality import METRIC_COLUMNS, THRESHOLD_PCT
from ledgerlift.schema import CORRECTIONS, CSV_LINES, JOURNAL, JOURNAL_COLUMNS, TRANSFORMED_COLUMNS
from ledgerlift.session import join_path, path_exists
from ledgerlift.sources import export_files, merged_table
from ledgerlift.streaming.sinks import epoch_sink, latest_by_key, write_epoch


# Micro-batches that the files of a landing folder are dealt into, unless told otherwise.
MOST_BATCHES = 8
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk) unless the session already chose a provider.

    Per-transaction and de-duplication state grows with the ledger, beyond
    what executor memory holds at scale.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default) and not spark.sparkContext.getConf().contains(STATE_PROVIDER_KEY):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def files_per_batch(spark: SparkSession, path: str, schema) -> int:
    """How many files a micro-batch takes so that the whole folder needs ``MOST_BATCHES`` at most.

    Every micro-batch opens and commits all state, whatever it reads, so one
    file at a time would take longer with every file of a backlog.
    """
    try:
        files = len(spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException:  # nothing has landed yet
        files = 0
    return max(1, -(-files // MOST_BATCHES))


def read_landing(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, a few files per micro-batch."""
    use_disk_state(spark)
    if max_files_per_trigger is None:
        max_files_per_trigger = files_per_batch(spark, path, schema)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def run(writer: DataStreamWriter, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Run a streaming query over the available input.

    By default it processes everything available and stops. With
    ``stop_after_batches`` it is stopped after that many micro-batches, as an
    interrupted run would be; a later call resumes from the checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if stop_after_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while q.isActive:
            done = {p["batchId"] for p in q.recentProgress if p["numInputRows"] > 0}
            if len(done) >= stop_after_batches:
                break
            status = q.status
            if not status["isDataAvailable"] and not status["isTriggerActive"] and q.lastProgress is not None:
                break
            time.sleep(0.2)
    finally:
        q.stop()


def _ckpt(out_dir: str) -> str:
    return join_path(out_dir, "_checkpoint")


# --- lines ---------------------------------------------------------------------


def stream_transform_journal(
    spark: SparkSession, landing: str, accounts: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None, year: int = FISCAL_YEAR,
) -> DataFrame:
    """Transform lines as they land and append them to a Parquet sink; returns the sink's rows."""
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    sink = join_path(out_dir, "transformed")
    writer = transform_journal(lines, accounts, year).writeStream.format("parquet").option("path", sink)
    run(writer.outputMode("append"), _ckpt(out_dir), stop_after_batches)
    return spark.read.parquet(sink).select(*TRANSFORMED_COLUMNS)


def stream_journal_dedup(
    spark: SparkSession, landing: str, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> DataFrame:
    """Pass each distinct journal row once (state keeps the rows already passed)."""
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    sink = join_path(out_dir, "deduplicated")
    writer = lines.dropDuplicates(JOURNAL_COLUMNS).writeStream.format("parquet").option("path", sink)
    run(writer.outputMode("append"), _ckpt(out_dir), stop_after_batches)
    return spark.read.parquet(sink).select(*JOURNAL_COLUMNS)


# --- running totals --------------------------------------------------------------


def stream_transaction_balance(
    spark: SparkSession, landing: str, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> DataFrame:
    """Running debit/credit totals and line count per transaction, with a balanced flag."""
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    totals = lines.groupBy("transaction_id").agg(
        total(debit("amount")).alias("total_debits"),
        total(credit("amount")).alias("total_credits"),
        F.count(F.lit(1)).alias("line_count"),
    )
    log = join_path(out_dir, "totals_log")
    run(totals.writeStream.outputMode("update").foreachBatch(epoch_sink(log)), _ckpt(out_dir), stop_after_batches)
    current = latest_by_key(spark.read.parquet(log), ["transaction_id"])
    return current.select(
        *TOTAL_COLUMNS, "line_count", (F.col("total_debits") == F.col("total_credits")).alias("balanced")
    )


def stream_trial_balance(
    spark: SparkSession, landing: str, accounts: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None, year: int = FISCAL_YEAR,
) -> DataFrame:
    """Trial balance per account kept current from valid lines as they land."""
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    valid = valid_postings(lines, accounts, year)
    totals = valid.groupBy("account_number").agg(
        total(debit("amount")).alias("debits"),
        total(credit("amount")).alias("credits"),
        F.count(F.lit(1)).alias("lines"),
    )
    log = join_path(out_dir, "accounts_log")
    run(totals.writeStream.outputMode("update").foreachBatch(epoch_sink(log)), _ckpt(out_dir), stop_after_batches)
    current = latest_by_key(spark.read.parquet(log), ["account_number"])
    return current.select(
        "account_number", "debits", "credits",
        (F.col("debits") - F.col("credits")).cast(TOTAL).alias("balance"), "lines",
    )


def stream_late_line_monitor(
    spark: SparkSession, landing: str, out_dir: str, max_lag: int = 30,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> DataFrame:
    """Late lines per posting month, counted as lines land (no line is dropped for lateness)."""
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    per_month = late_summary(late_lines(lines, max_lag))
    log = join_path(out_dir, "months_log")
    run(per_month.writeStream.outputMode("update").foreachBatch(epoch_sink(log)), _ckpt(out_dir), stop_after_batches)
    return latest_by_key(spark.read.parquet(log), ["month"]).select(
        "month", "late_lines", "late_amount", "max_lag_days"
    )


def stream_daily_totals_watermark(
    spark: SparkSession, landing: str, out_dir: str, delay: str = "3 days",
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> DataFrame:
    """Daily totals by posting date, emitted once a day closes under the watermark.

    Event time is the normalised date (UTC midnight). A day's row is written
    when the watermark (latest date seen minus ``delay``) passes its end;
    lines for a day already closed are dropped, as are unreadable dates.
    """
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    dated = lines.select(
        F.timestamp_seconds(F.unix_date(normalize_date("transaction_date")).cast("bigint") * 86400).alias("event_ts"),
        "amount",
    ).where(F.col("event_ts").isNotNull())
    daily = (
        dated.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            total(debit("amount")).alias("debits"),
            total(credit("amount")).alias("credits"),
        )
        .select(
            F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("txn_date"),
            "lines", "debits", "credits",
        )
    )
    sink = join_path(out_dir, "daily")
    run(daily.writeStream.format("parquet").option("path", sink).outputMode("append"), _ckpt(out_dir), stop_after_batches)
    return spark.read.parquet(sink)


# --- results that depend on each transaction's final state ----------------------


def stream_account_summary(
    spark: SparkSession, landing: str, accounts: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None, year: int = FISCAL_YEAR,
) -> DataFrame:
    """Account summary kept current while lines land; transactions may become (un)balanced later.

    Each micro-batch adds its per-transaction totals and its per-(transaction,
    name) valid net amounts to two logs; the summary resolves them when read,
    so a transaction's lines enter or leave the summary as its balance changes.
    """
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    totals_log, nets_log = join_path(out_dir, "txn_totals"), join_path(out_dir, "name_nets")

    def write(batch: DataFrame, epoch_id: int) -> None:
        t = transform_journal(batch, accounts, year)
        write_epoch(
            t.groupBy("transaction_id").agg(
                total("debit_amount").alias("d"), total("credit_amount").alias("c")
            ),
            totals_log, epoch_id,
        )
        write_epoch(
            t.where((F.col("is_valid_transaction") == 1) & F.col("transaction_id").isNotNull())
            .groupBy("transaction_id", "account_name")
            .agg((total("debit_amount") - total("credit_amount")).cast(TOTAL).alias("net")),
            nets_log, epoch_id,
        )

    run(lines.writeStream.foreachBatch(write), _ckpt(out_dir), stop_after_batches)
    totals = spark.read.parquet(totals_log).groupBy("transaction_id").agg(
        F.sum("d").alias("d"), F.sum("c").alias("c")
    )
    unbalanced = totals.where((F.col("d") != F.col("c")) & F.col("transaction_id").isNotNull())
    nets = spark.read.parquet(nets_log).join(unbalanced.select("transaction_id"), "transaction_id", "left_anti")
    return nets.groupBy("account_name").agg(F.sum("net").cast(TOTAL).alias("final_balance"))


def stream_quality_metrics(
    spark: SparkSession, landing: str, accounts: DataFrame, out_dir: str,
    threshold_pct: float = THRESHOLD_PCT,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None, year: int = FISCAL_YEAR,
) -> DataFrame:
    """Quality metrics and gate verdict over all lines landed so far.

    Valid lines of a transaction count only if the transaction is balanced in
    the raw journal at read time, even when they arrived before it became
    unbalanced.
    """
    lines = read_landing(spark, landing, JOURNAL, max_files_per_trigger)
    log = join_path(out_dir, "txn_quality")

    def write(batch: DataFrame, epoch_id: int) -> None:
        raw = batch.groupBy("transaction_id").agg(
            total(debit("amount")).alias("d"), total(credit("amount")).alias("c"),
            F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("invalid"),
            F.lit(0).cast("bigint").alias("valid"),
        )
        t = transform_journal(batch, accounts, year)
        joined = t.groupBy("transaction_id").agg(
            F.lit(0).cast(TOTAL).alias("d"), F.lit(0).cast(TOTAL).alias("c"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_valid_transaction") == 0).alias("invalid"),
            F.count_if(F.col("is_valid_transaction") == 1).alias("valid"),
        )
        write_epoch(raw.unionByName(joined), log, epoch_id)

    run(lines.writeStream.foreachBatch(write), _ckpt(out_dir), stop_after_batches)
    per_txn = spark.read.parquet(log).groupBy("transaction_id").agg(
        F.sum("d").alias("d"), F.sum("c").alias("c"), F.sum("rows").alias("rows"),
        F.sum("invalid").alias("invalid"), F.sum("valid").alias("valid"),
    )
    agg = per_txn.agg(
        F.sum("rows").alias("total_records"),
        F.sum(F.when(F.col("d") == F.col("c"), F.col("valid")).otherwise(0)).alias("valid_records"),
        F.sum("invalid").alias("invalid_records"),
    )
    pct = F.try_divide(F.col("invalid_records") * F.lit(100.0), F.col("total_records"))
    return agg.where(F.col("total_records") > 0).select(
        F.col("total_records").cast("bigint"), F.col("valid_records").cast("bigint"),
        F.col("invalid_records").cast("bigint"), pct.cast("double").alias("invalid_pct"),
        (pct <= F.lit(float(threshold_pct))).alias("passed"),
    ).select(*METRIC_COLUMNS)


# --- corrections and export files -------------------------------------------------


def stream_corrections_upsert(
    spark: SparkSession, landing: str, journal: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> DataFrame:
    """Merge corrections into a stored copy of the journal as they land, and return the copy's rows.

    After every micro-batch the stored table holds the journal with all
    corrections so far; a batch writes its corrections, and rewrites parts of
    the table only once they hold many. A later batch never overrides a correction that
    wins over it (latest ``changed_at``, then larger ``correction_id``).
    """
    table = join_path(out_dir, "journal")
    merged_table.create_merged_table(journal, table)
    feed = read_landing(spark, landing, CORRECTIONS, max_files_per_trigger)
    merge = lambda batch, epoch_id: merged_table.merge_batch(batch, table, epoch_id)
    run(feed.writeStream.foreachBatch(merge), _ckpt(out_dir), stop_after_batches)
    return merged_table.read_merged_table(spark, table)


def stream_csv_ingest(
    spark: SparkSession, landing: str, out_dir: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load export files as they land; returns (loaded rows, quarantined records).

    A file already loaded in an earlier micro-batch is skipped if its lines
    are delivered again.
    """
    raw = read_landing(spark, landing, CSV_LINES, max_files_per_trigger)
    loaded, rejected, files = (join_path(out_dir, n) for n in ("loaded", "quarantine", "files"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        names = batch.select("file_name").distinct()
        if path_exists(spark, files):
            done = spark.read.parquet(files).where(F.col("epoch") != epoch_id).select("file_name")
            names = names.join(done, "file_name", "left_anti")
        todo = batch.join(names, "file_name", "left_semi")
        accepted, bad = export_files.load_export_files(todo)
        write_epoch(accepted, loaded, epoch_id)
        write_epoch(bad, rejected, epoch_id)
        write_epoch(names, files, epoch_id)

    run(raw.writeStream.foreachBatch(write), _ckpt(out_dir), stop_after_batches)
    return (
        spark.read.parquet(loaded).select(*export_files.LOADED_COLUMNS),
        spark.read.parquet(rejected).drop("epoch"),
    )