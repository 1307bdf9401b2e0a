"""The journal stored as a table partitioned by posting month.

The month is the first day of the month of the normalised date; lines whose
date is NULL or unreadable go to the NULL partition. Writes use dynamic
partition overwrite, so a rewrite replaces only the months it holds and
leaves the others alone. Readers that filter on ``month`` read only the
matching folders (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.dates import month_start, normalize_date
from ledgerlift.functions.money import total


def write_by_month(journal: DataFrame, path: str) -> str:
    """Write every journal row, unchanged, under ``month=`` partition folders.

    Rows are gathered by month to keep files few, and adaptive execution
    splits a large month between tasks.
    """
    dated = journal.withColumn("month", month_start(normalize_date("transaction_date")))
    (
        dated.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return path


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("month", F.col("month").cast("date"))


def partition_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per stored partition: lines and the sum of non-NULL amounts."""
    return read_by_month(spark, path).groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"), total("amount").alias("amount_total")
    )
