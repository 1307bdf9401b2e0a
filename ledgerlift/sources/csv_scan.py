"""Scanning CSV without a schema, and CSV files too large for one task.

``infer_columns`` looks at raw export files (one row per physical line) before
anyone has written a schema. Every field votes for the narrowest type that it
fits, and votes combine by taking the widest, so Spark adds them up in any
order and before it shuffles them. ``typed_records`` then gives the records of
a file as rows of those types.

``read_large_csv`` reads files that Spark splits into byte ranges, many tasks
a file. A range may begin inside a quoted field, which only what stands before
it can tell, so each range is read under both assumptions and a small table of
all ranges then says which one holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.session import bounded_broadcast
from ledgerlift.sources.export_files import (
    CHUNK_LINES,
    NULL_TOKENS,
    QUOTED,
    UNQUOTED,
    header_lines,
    physical_lines,
    records_of,
    with_record_starts,
)

# From the narrowest type to the widest.
TYPES = ("bigint", "double", "string")
WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"
NUMBER = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?+ *\z"
# A field behind its comma: closed quotes and what follows them, a quote left open, or plain text.
ANY_FIELD = rf',({QUOTED}[^,]*+|"[^"]*+(?:""[^"]*+)*+\z|{UNQUOTED})'
IN_QUOTES = r'\A"([^"]*+(?:""[^"]*+)*+)'


def any_fields(text: Column) -> Column:
    """Fields of a CSV record of any form, as an array.

    A quote left open ends with the record, and text behind a closing quote belongs to the field.
    """

    def value(field: Column) -> Column:
        inner = F.regexp_extract(field, IN_QUOTES, 1)
        unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.substr(field, F.length(inner) + 3))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(ANY_FIELD), F.lit(1)), value)


def _records(csv_lines: DataFrame, multi_line: bool, chunk_lines: int, open_text: Column) -> DataFrame:
    lines = physical_lines(csv_lines, chunk_lines).where("line_number > 1")
    if multi_line:
        records = records_of(lines.where("record_start > 1"), open_text)
    else:
        records = lines.where(F.trim("text") != "").withColumnRenamed("text", "record_text")
    return records.select("file_name", "line_number", any_fields(F.col("record_text")).alias("fields"))


def infer_columns(
    csv_lines: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS, multi_line: bool = True, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """One row per file and header column with its inferred type, filled fields and nulls.

    A field that equals a null token exactly is null, as is one that a short
    record lacks; fields beyond the header's are ignored. A type fits when all
    filled fields of the column in that file are such numbers, spaces around
    them allowed. Columns without filled fields are strings. With
    ``multi_line`` off every physical line is a record of its own.
    """
    heads = header_lines(csv_lines).select("file_name", any_fields(F.col("text")).alias("names"))
    # A line of an open quote matters only by its quotes and its break: a field with a break is text anyway.
    open_text = F.when(F.col("text").contains('"'), F.col("text")).otherwise("")
    records = _records(csv_lines, multi_line, chunk_lines, open_text)
    places = F.transform(F.sequence(F.lit(0), F.size("names") - 1), lambda i: F.get("fields", i))
    cells = records.join(bounded_broadcast(heads), "file_name").select("file_name", F.posexplode(places).alias("at", "field"))
    whole = F.col("field").rlike(WHOLE_NUMBER) & F.trim("field").try_cast("bigint").isNotNull()
    vote = F.when(whole, 0).when(F.col("field").rlike(NUMBER), 1).otherwise(2)
    filled = F.coalesce(~F.col("field").isin(*null_tokens), F.lit(False))
    tallies = cells.groupBy("file_name", "at").agg(
        F.max(F.when(filled, vote)).alias("vote"), F.count_if(filled).alias("filled"), F.count_if(~filled).alias("nulls")
    )
    columns = heads.select("file_name", F.posexplode("names").alias("at", "column_name"))
    kind = F.element_at(F.array(*map(F.lit, TYPES)), F.coalesce("vote", F.lit(len(TYPES) - 1)) + 1)
    return columns.join(tallies, ["file_name", "at"], "left").select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        "column_name",
        kind.alias("column_type"),
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
    )


def typed_records(
    csv_lines: DataFrame, file_name: str, null_tokens: tuple[str, ...] = NULL_TOKENS, multi_line: bool = True, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """The records of one file as rows, with the header's column names and the inferred types."""
    lines = csv_lines.where(F.col("file_name") == file_name)
    columns = infer_columns(lines, null_tokens, multi_line, chunk_lines).orderBy("position").collect()
    records = _records(lines, multi_line, chunk_lines, F.col("text"))

    def value(column) -> Column:
        field = F.get("fields", F.lit(column.position - 1))
        filled = F.when(~field.isin(*null_tokens), field)
        return (filled if column.column_type == "string" else F.trim(filled).cast(column.column_type)).alias(column.column_name)

    return records.select(*map(value, columns))


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with one header, every column as text, each file read by as many tasks as it has splits.

    Quoted fields keep their line breaks, commas and doubled quotes. Empty
    fields are null, quoted or not. A record with more or fewer fields than
    the header fails the read, as does a file with another header.
    """
    source = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("line_number"),
        F.col("value").alias("text"),
    )
    plain = F.regexp_replace(F.regexp_replace("text", r"\A\x{FEFF}", ""), r"\r\z", "")
    first = source.where("chunk = 0").select(plain.alias("text"), any_fields(plain).alias("names")).first()
    if first is None:
        raise ValueError(f"no header in {path}")
    in_range = Window.partitionBy("file_name", "chunk").orderBy("line_number")
    heads = (F.col("chunk") == 0) & F.lag("line_number").over(in_range).isNull()
    other = F.concat(F.lit("another header in "), F.col("file_name"))
    same = F.when(plain == first.text, F.lit(False)).otherwise(F.raise_error(other).cast("boolean"))
    lines = source.withColumn("heads", heads).where(~F.col("heads") | same).drop("heads")
    records = records_of(with_record_starts(lines), F.col("text"))
    text = F.regexp_replace("record_text", r"\r\z", "")
    fields = F.transform(any_fields(text), lambda field: F.nullif(field, F.lit("")))
    wrong = F.concat(F.lit("wrong number of fields in "), F.col("file_name"), F.lit(": "), F.left("record_text", F.lit(200)))
    checked = F.when(F.size("fields") == len(first.names), F.col("fields")).otherwise(F.raise_error(wrong).cast("array<string>"))
    rows = records.withColumn("fields", fields).select(checked.alias("fields"))
    return rows.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(first.names)])
