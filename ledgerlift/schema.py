"""Schemas of the ledger tables and column checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCOUNTS = StructType(
    [
        StructField("account_number", LongType()),
        StructField("account_name", StringType()),
    ]
)

JOURNAL = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("line_number", IntegerType()),
        StructField("transaction_date", StringType()),
        StructField("account_number", LongType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("description", StringType()),
        StructField("batch_id", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

ACCOUNT_TREE = StructType(
    [
        StructField("account_number", LongType()),
        StructField("parent_number", LongType()),
        StructField("account_type", StringType()),
    ]
)

CORRECTIONS = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("line_number", IntegerType()),
        StructField("change_type", StringType()),
        StructField("transaction_date", StringType()),
        StructField("account_number", LongType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("description", StringType()),
        StructField("changed_at", TimestampType()),
    ]
)

POSTINGS = StructType(
    [
        StructField("posting_id", LongType()),
        StructField("counterparty", StringType()),
        StructField("memo", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("account_number", LongType()),
    ]
)

CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", LongType()),
        StructField("line_text", StringType()),
    ]
)

TRANSFORMED = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("transaction_date", DateType()),
        StructField("account_number", LongType()),
        StructField("account_name", StringType()),
        StructField("debit_amount", DecimalType(18, 2)),
        StructField("credit_amount", DecimalType(18, 2)),
        StructField("is_valid_transaction", IntegerType()),
    ]
)

JOURNAL_COLUMNS = [f.name for f in JOURNAL.fields]
TRANSFORMED_COLUMNS = [f.name for f in TRANSFORMED.fields]
CLEAN_COLUMNS = TRANSFORMED_COLUMNS[:-1]


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "dataset") -> None:
    """Raise ``ValueError`` naming the first required column that ``df`` lacks.

    Only the schema is inspected; no Spark job runs.
    """
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ValueError(f"{what} needs a column {name}; it has {', '.join(df.columns)}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    require_columns(df, [f.name for f in schema.fields])
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
