"""Column profile of the journal before migration.

One small aggregation per column, unioned: each reads a single Parquet
column, so the whole profile reads the table about once. Distinct counts are
exact (text compared byte for byte); Spark plans them as a partial
de-duplication per value before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

def utc_wall_clock(ts: Column) -> Column:
    """An instant as a ``timestamp_ntz`` holding its UTC wall-clock time, whatever the session zone."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(1_000_000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    whole = F.timestamp_add("SECOND", seconds.cast("int"), epoch)
    return F.timestamp_add("MICROSECOND", (micros - seconds * F.lit(1_000_000)).cast("int"), whole)


def _as_text(col: Column, data_type) -> Column:
    if isinstance(data_type, TimestampType):
        return F.date_format(utc_wall_clock(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    # Decimals print with their scale (two places for money), integers plainly.
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, smallest and largest value as text."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        parts.append(
            df.select(c).agg(
                F.count(F.lit(1)).alias("rows_total"),
                (F.count(F.lit(1)) - F.count(c)).alias("nulls"),
                F.count_distinct(c).alias("distinct_values"),
                F.min(c).alias("lo"),
                F.max(c).alias("hi"),
            ).select(
                F.lit(field.name).alias("column_name"),
                "rows_total",
                "nulls",
                "distinct_values",
                _as_text(F.col("lo"), field.dataType).alias("min_text"),
                _as_text(F.col("hi"), field.dataType).alias("max_text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duck_text(c: str, kind: str) -> str:
    if kind == "timestamp":
        return f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({c} AS VARCHAR)"


# DuckDB SQL stating the journal profile, used as a test oracle.
_JOURNAL_KINDS = [
    ("transaction_id", "int"), ("line_number", "int"), ("transaction_date", "text"),
    ("account_number", "int"), ("amount", "decimal"), ("description", "text"),
    ("batch_id", "int"), ("loaded_at", "timestamp"),
]
JOURNAL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows_total, count(*) - count({c}) AS nulls,"
    f" count(DISTINCT {c}) AS distinct_values, {_duck_text(f'min({c})', k)} AS min_text,"
    f" {_duck_text(f'max({c})', k)} AS max_text FROM journal_entries"
    for c, k in _JOURNAL_KINDS
)
