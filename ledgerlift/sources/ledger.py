"""Readers for the ledger tables stored as Parquet in one folder.

Each reader selects and casts the table's columns by name, so Parquet files
with extra or reordered columns still read correctly, and Catalyst prunes the
scan to the columns a query actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift import schema as S
from ledgerlift.session import join_path


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(read_table(spark, folder, "accounts"), S.ACCOUNTS)


def read_account_tree(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(read_table(spark, folder, "account_tree"), S.ACCOUNT_TREE)


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(read_table(spark, folder, "journal_entries"), S.JOURNAL)


def read_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(read_table(spark, folder, "journal_corrections"), S.CORRECTIONS)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(read_table(spark, folder, "journal_csv_lines"), S.CSV_LINES)


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(read_table(spark, folder, "posting_history"), S.POSTINGS)
