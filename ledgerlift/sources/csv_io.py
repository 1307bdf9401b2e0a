"""CSV outputs and generic CSV scans.

Written CSV has a header line, doubles quotes inside quoted fields, keeps
outer spaces (quoting such fields), writes dates as ``yyyy-MM-dd`` and
decimals with their scale. Reading back selects columns by header name, so
the column order of a file does not matter, and casts them to the wanted
types; ``multiLine`` keeps quoted line breaks inside one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from ledgerlift.functions.dates import coerce_timestamp
from ledgerlift.schema import require_columns
from ledgerlift.sources.csv_scan import read_large_csv

# Fields that stand for a missing value in delivered files.
NULL_TOKENS = ("", "NA", "null")

# A written part file has at most so many rows. Files with quoted line breaks
# are best read whole, one task each, so they are kept small enough for that.
ROWS_PER_FILE = 100_000

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# Characters that force a field to be quoted: delimiter, quote, line breaks,
# and white space at either end.
NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'


def csv_field(col, data_type) -> "F.Column":
    """One CSV field: text form of the value, quoted (quotes doubled) when needed; NULL as nothing."""
    if isinstance(data_type, DateType):
        return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(""))
    if not isinstance(data_type, StringType):
        # Numbers never hold a delimiter, quote, line break or outer space.
        return F.coalesce(col.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    formatted = F.when(col.rlike(NEEDS_QUOTES) | (col == ""), quoted).otherwise(col)
    return F.coalesce(formatted, F.lit(""))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, replacing what is at ``path``; returns the path.

    Each line is built with built-in expressions, so the quoting rule is
    exactly RFC 4180 plus quoting of outer white space. Lines are written with
    the text writer, which begins a new part file after ``ROWS_PER_FILE`` rows
    of a partition; the first row of each file, known by its position in
    ``monotonically_increasing_id``, carries the header line. An empty frame
    gives a header-only file.
    """
    header = ",".join(df.columns)
    line = F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in df.schema.fields])
    out = df.coalesce(1) if single_file else df
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    first_in_file = position == 0 if single_file else position % ROWS_PER_FILE == 0
    text = F.when(first_in_file, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    writer = out.select(text.alias("value")).write.mode("overwrite").option("encoding", "UTF-8")
    writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).text(path)
    if not _has_content(df.sparkSession, path):
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(path)
    return path


def _has_content(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(
        st.getLen() > 0 and not st.getPath().getName().startswith(("_", "."))
        for st in fs.listStatus(jpath)
    )


def read_csv_text(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Scan CSV files with a header, every column as text.

    Spark's own reader takes one task for each file with quoted line breaks,
    so files larger than one task's share are read in byte ranges instead.
    """
    share = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    df = read_large_csv(spark, path) if (largest or 0) > share else spark.read.options(**READ_OPTIONS).csv(path)
    for token in null_tokens:
        df = df.select(*[F.when(F.col(c) == token, None).otherwise(F.col(c)).alias(c) for c in df.columns])
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Scan CSV files and return the schema's columns, taken by header name and cast."""
    text = read_csv_text(spark, path, null_tokens)
    require_columns(text, [f.name for f in schema.fields], path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan CSV files with a header, inferring column types (for ad-hoc files)."""
    return spark.read.options(**{**READ_OPTIONS, "inferSchema": "true"}).csv(path)


def read_csv_dates(
    spark: SparkSession, path: str, date_columns: list[str], schema: StructType, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Scan CSV files by header, reading the named columns as UTC instants and the others by ``schema``.

    An unreadable date is NULL. A date column that the files lack is an error.
    """
    text = read_csv_text(spark, path)
    require_columns(text, [*date_columns, *schema.names], path)

    def column(name: str, data_type) -> "F.Column":
        if name in date_columns:
            return coerce_timestamp(name).alias(name)
        return F.when(~F.col(name).isin(*null_tokens), F.col(name)).cast(data_type).alias(name)

    return text.select(*[column(f.name, f.dataType) for f in schema.fields])
