"""Writing the migration report as text, and reading it back as numbered lines.

Layout: a title, the three metrics, the clean lines (valid lines of
transactions that are not unbalanced, without the flag) and the unbalanced
listing, each table under its heading with a header line. Columns are
right-aligned to the widest value, so nothing is truncated; money shows two
decimals, dates ``YYYY-MM-DD``, NULL a fixed token, and line breaks in names
become spaces.

Everything stays distributed: column widths come from one aggregate (one
small row to the driver), and one range-partitioned sort puts the lines in
order. The text is written as ordered part files, never collected.

One long name widens every line, so a long report is mostly spaces. Above
``PLAIN_BYTES`` its part files are gzipped; Spark reads them like plain ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

NULL_TOKEN = "NULL"
# Longer reports than this, which no editor opens, are compressed.
PLAIN_BYTES = 256 << 20
# Length of a part file's text, as one task reads a compressed file whole.
PART_BYTES = 128 << 20
# Clean lines that one task sorts and renders, on average.
TASK_LINES = 100_000
# Up to so many ranges Spark writes rows straight to their range's file; with more, a task holds all its rows first.
MOST_RANGES = 200
TITLE = "=== Data Migration Valid Transactions Report ==="
CLEAN_HEADING = "=== Transformed Transactions ==="
VALIDATION_HEADING = "=== Validation Transactions ==="
REPORT_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line_text", StringType())])


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, DecimalType):
        text = F.format_string(f"%.{dtype.scale}f", c) if dtype.scale != 2 else c.cast("string")
    elif isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = F.translate(c.cast("string"), "\r\n", "  ")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def column_widths(df: DataFrame) -> list[int]:
    """Width of each column: its longest text value or its name, from one aggregate."""
    cols = df.columns
    row = df.agg(*[F.max(F.length(_as_text(df, c))).alias(f"w{i}") for i, c in enumerate(cols)]).first()
    return [max(len(c), (row[f"w{i}"] or 0)) for i, c in enumerate(cols)]


def header_line(columns: list[str], widths: list[int]) -> str:
    return " ".join(c.rjust(w) for c, w in zip(columns, widths))


def aligned_line(df: DataFrame, widths: list[int]):
    """The row's values as text, each right-aligned to its column's width."""
    return F.concat_ws(" ", *[F.lpad(_as_text(df, c), w, " ") for c, w in zip(df.columns, widths)])


def fixed_width(df: DataFrame) -> tuple[str, DataFrame]:
    """(header line, frame with ``line_text`` plus the original columns) with aligned columns."""
    widths = column_widths(df)
    return header_line(df.columns, widths), df.select(*df.columns, aligned_line(df, widths).alias("line_text"))


def _head(metrics_row) -> list[str]:
    return [
        TITLE,
        "",
        f"Total records processed: {metrics_row['total_records']}",
        f"Valid records after filtering: {metrics_row['valid_records']}",
        f"Invalid percentage: {metrics_row['invalid_pct']:.2f}%",
        "",
        CLEAN_HEADING,
    ]


def write_report(spark: SparkSession, metrics_row, clean: DataFrame, validation: DataFrame, path: str) -> str:
    """Write the report as UTF-8 text, in line order across ordered part files.

    One range-partitioned sort orders every line by (section, position, the
    clean line's columns); the clean lines' text is rendered after the sort,
    so the sort's sampling pass reads only the typed columns. The number
    of ranges follows that of the lines, so that a task's memory hardly grows
    with the report.
    """
    head = _head(metrics_row)
    widths = column_widths(clean)
    head.append(header_line(clean.columns, widths))
    val_header, val_text = fixed_width(validation)
    cols = clean.columns
    keyed_schema = StructType(
        [StructField("_s", LongType()), StructField("_i", LongType())]
        + [StructField(c, clean.schema[c].dataType) for c in cols]
        + [StructField("fixed_text", StringType())]
    )
    fixed = [(0, i, *([None] * len(cols)), t) for i, t in enumerate(head)]
    fixed += [(2, i, *([None] * len(cols)), t) for i, t in enumerate(["", VALIDATION_HEADING, val_header])]
    body = clean.select(
        F.lit(1).cast("bigint").alias("_s"), F.lit(0).cast("bigint").alias("_i"), *cols,
        F.lit(None).cast("string").alias("fixed_text"),
    )
    listing = val_text.select(
        F.lit(3).cast("bigint").alias("_s"),
        F.row_number().over(Window.orderBy(F.asc_nulls_first("transaction_id"))).cast("bigint").alias("_i"),
        *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in cols],
        F.col("line_text").alias("fixed_text"),
    )
    keyed = spark.createDataFrame(fixed, keyed_schema).unionByName(body).unionByName(listing)
    order = [F.col("_s"), F.col("_i"), *[F.asc_nulls_first(c) for c in cols]]
    line = F.coalesce(F.col("fixed_text"), aligned_line(clean, widths))
    line_length = sum(w + 1 for w in widths)
    packed = metrics_row["valid_records"] * line_length > PLAIN_BYTES
    count = min(MOST_RANGES, 1 + metrics_row["valid_records"] // TASK_LINES)
    ranges = keyed.repartitionByRange(count, *order)
    writer = ranges.sortWithinPartitions(*order).select(line.alias("line_text")).write.mode("overwrite")
    writer.options(compression="gzip" if packed else "none", maxRecordsPerFile=PART_BYTES // line_length + 1).text(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report as ``line_no``, from 1, and ``line_text``.

    Lines are numbered within each block of a file that Spark reads at once;
    the lines of all blocks before it are then added.
    """
    place = ["file", "block"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line_text"),
    )
    # One row per block.
    blocks = lines.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(*place, F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy(*place).orderBy("at"))
    return lines.join(blocks, place).select(number.cast("bigint").alias("line_no"), "line_text")
