"""Parsing raw journal export files held one physical line per row.

Input rows are (file_name, line_number, line_text). Each file starts with a
header naming its columns, in any order, with an optional ``description``.
Records follow CSV quoting rules, so a quoted field may hold commas, doubled
quotes and line breaks, and one record can span several physical lines.

How the work is spread:

* A physical line continues the previous record when that one's last field is
  quoted and still open. A quote opens a field only at its start, so for each
  line two patterns tell in which state it ends, from either state before it.
  The states, and each line's record start, are running aggregates over the
  file's lines, computed per chunk of lines with a small carry table per chunk,
  so a huge file is spread over many tasks.
* Lines are grouped per record (usually one or two lines) and the record's
  text is split into fields by one pattern.
* Each record is matched with its file's header (broadcast when the number of
  files is proven small), fields are taken by header name, typed and checked.

A record is accepted when its field count equals the header's, ids are empty
or integers, and the amount is empty or a plain decimal with at most two
decimal places. Empty, ``NA`` and ``null`` fields read as NULL. Rejected
records are kept with a reason, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.money import MONEY
from ledgerlift.operators.membership import materialize
from ledgerlift.session import bounded_broadcast

NULL_TOKENS = ("", "NA", "null")
REQUIRED = ("transaction_id", "transaction_date", "account_number", "amount")
LOADED_COLUMNS = [
    "file_name",
    "line_number",
    "transaction_id",
    "transaction_date",
    "account_number",
    "amount",
    "description",
]
INTEGER = r"\A-?[0-9]+\z"
# Patterns for text with a comma put in front, so that every field follows one.
# They never backtrack, which keeps very long fields safe.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED = r'(?!")[^,]*+'
FIELD = f",({QUOTED}|{UNQUOTED})"
# Whole fields, then a quoted one that is not closed.
LEFT_OPEN = rf'\A(?:,(?:{QUOTED}[^,]*+|{UNQUOTED}))*+,"[^"]*+(?:""[^"]*+)*+\z'
# Physical lines per chunk of the running scan for open quotes.
CHUNK_LINES = 100_000
# A plain decimal whose places beyond the second are all zero.
PLAIN_DECIMAL = r"\A-?(?:[0-9]+(?:\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)\z"


def with_fields(records: DataFrame, text: str, name: str) -> DataFrame:
    """``records`` with the array ``name``: the fields of the CSV record ``text``.

    It is NULL when the text is not one well-formed record, that is when
    something stands between a closing quote and the next comma.
    """
    found = records.withColumn("_found", F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)))
    covered = F.aggregate("_found", F.lit(0), lambda n, field: n + F.length(field) + 1)
    inner = lambda field: F.substring(field, F.lit(2), F.length(field) - 2)
    plain = lambda field: F.when(field.startswith('"'), F.replace(inner(field), F.lit('""'), F.lit('"'))).otherwise(field)
    return found.withColumn(name, F.when(covered == F.length(text) + 1, F.transform("_found", plain))).drop("_found")


def _with_open_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``rows`` with ``open0`` and ``open1``: 1 where a quoted field is open before the row, else 0.

    ``open0`` holds if none is open before the first row of ``keys``, ``open1``
    if one is. ``end0`` and ``end1`` give the state after a row in the same
    way. A row either settles the state, keeps it or turns it around, so the
    state is that of the last settling row, turned as often as rows since then do.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    turn = F.when((F.col("end0") == 1) & (F.col("end1") == 0), 1).otherwise(0)
    rows = rows.withColumn("_turns", F.sum(turn).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    settled = F.when(F.col("end0") == F.col("end1"), (F.col("end0") + F.col("_turns")) % 2)
    rows = rows.withColumn("_settled", F.last(settled, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1)))
    state = {f"open{first}": (F.coalesce("_settled", F.lit(first)) + F.col("_turns") - turn) % 2 for first in (0, 1)}
    return rows.withColumns(state).drop("_turns", "_settled")


def _end(first: int) -> Column:
    """State after a row, from the state before it."""
    return F.when(F.col(f"open{first}") == 0, F.col("end0")).otherwise(F.col("end1"))


def physical_lines(csv_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines with BOM (first line) and trailing carriage return removed, with the records they belong to."""
    chunk = F.floor((F.col("line_number") - 1) / F.lit(chunk_lines))
    text = _clean_text(F.col("line_number"), F.col("line_text"))
    return with_record_starts(csv_lines.select("file_name", "line_number", text.alias("text"), chunk.alias("chunk")))


def with_record_starts(lines: DataFrame) -> DataFrame:
    """Lines of chunked files with the record that each belongs to.

    ``lines`` holds ``file_name``, ``chunk`` (rising along the file),
    ``line_number`` (rising within the chunk) and ``text``. Adds ``open_before`` (the line begins inside a quoted field),
    ``blank``, ``record_start`` (first physical line of the line's record) and
    ``open_start`` (first line of the record in whose quotes the file ends, if
    it does).

    The running aggregates (open quotes, last record start) are computed per
    chunk, under both possible states at the chunk's
    start, over one sort. A small per-chunk table then finds each chunk's real
    incoming state from the chunks before it, and one join picks the matching
    values. No task ever holds more than one chunk, however large a file is.
    """
    ends = lambda before: F.concat(F.lit(before), F.coalesce("text", F.lit(""))).rlike(LEFT_OPEN).cast("int")
    lines = lines.withColumns({"end0": ends(","), "end1": ends(',"')})
    lines = _with_open_before(lines, ["file_name", "chunk"], "line_number")
    upto = Window.partitionBy("file_name", "chunk").orderBy("line_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.coalesce(F.trim("text") != "", F.lit(False))
    # Record starts if the chunk begins outside quotes (start0) or inside them (start1).
    lines = lines.withColumns(
        {f"start{s}": F.max(F.when((F.col(f"open{s}") == 0) & filled, F.col("line_number"))).over(upto) for s in (0, 1)}
    )

    chunks = lines.groupBy("file_name", "chunk").agg(
        F.max_by(_end(0), "line_number").alias("end0"), F.max_by(_end(1), "line_number").alias("end1"),
        F.max("start0").alias("last0"), F.max("start1").alias("last1"),
    )
    # No field is open where a file begins.
    chunks = _with_open_before(chunks, ["file_name"], "chunk")
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    chunks = chunks.withColumn("last", F.when(F.col("open0") == 0, F.col("last0")).otherwise(F.col("last1")))
    chunks = chunks.select(
        "file_name",
        "chunk",
        F.col("open0").alias("carried"),
        F.last("last", ignorenulls=True).over(earlier).alias("start_carried"),
        F.when(F.max_by(_end(0), "chunk").over(whole) == 1, F.max_by("last", F.when(F.col("last").isNotNull(), F.col("chunk"))).over(whole)).alias("open_start"),
    )
    lines = lines.join(chunks, ["file_name", "chunk"])

    of_chunk = lambda name: F.when(F.col("carried") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))
    open_before = of_chunk("open") == 1
    return lines.select(
        "file_name",
        "chunk",
        "line_number",
        "text",
        open_before.alias("open_before"),
        (~open_before & ~filled).alias("blank"),
        F.coalesce(of_chunk("start"), F.col("start_carried")).alias("record_start"),
        "open_start",
    )


def _clean_text(line_number, line_text):
    text = F.regexp_replace(line_text, "\r$", "")
    return F.when(line_number == 1, F.regexp_replace(text, r"^\x{FEFF}", "")).otherwise(text)


def header_lines(csv_lines: DataFrame) -> DataFrame:
    """Each file's first line, read straight from the raw lines."""
    return csv_lines.where(F.col("line_number") == 1).select(
        "file_name", _clean_text(F.col("line_number"), F.col("line_text")).alias("text")
    )


def _headers(csv_lines: DataFrame) -> DataFrame:
    """Each file's header with its column names."""
    heads = with_fields(header_lines(csv_lines), "text", "names")
    return heads.select("file_name", F.col("text").alias("header"), F.transform("names", lambda n: F.trim(n)).alias("names"))


def records_of(lines: DataFrame, open_text: Column | None = None) -> DataFrame:
    """One row per record with its text, however long it is; ``lines`` as ``with_record_starts`` gives them.

    An unterminated quote makes the rest of its file one record. Its text is
    gathered only when ``open_text`` says what each of its lines adds.
    """
    body = lines.where(F.col("record_start").isNotNull() & ~F.col("blank"))
    unterminated = F.coalesce(F.col("record_start") == F.col("open_start"), F.lit(False))
    text = F.col("text") if open_text is None else F.when(unterminated, open_text).otherwise(F.col("text"))
    gathered = ~unterminated | F.lit(open_text is not None)
    grouped = body.groupBy("file_name", "record_start").agg(
        F.sort_array(F.collect_list(F.when(gathered, F.struct("chunk", "line_number", text.alias("text"))))).alias("parts"),
        F.max(unterminated).alias("unterminated"),
    )
    return grouped.select(
        "file_name",
        F.col("record_start").alias("line_number"),
        F.when(F.size("parts") > 0, F.array_join(F.transform("parts", lambda p: p["text"]), "\n")).alias("record_text"),
        "unterminated",
    )


def _field(name: str, padded: bool = False):
    """A field by header name; null tokens read as NULL, ``padded`` ones too for fields that are not text."""
    pos = F.array_position(F.col("names"), name)
    raw = F.get("fields", (pos - 1).cast("int"))
    return F.when((F.trim(raw) if padded else raw).isin(*NULL_TOKENS), F.lit(None)).otherwise(raw)


def parse_records(csv_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Every data record with its typed values, ``accepted`` flag and rejection ``reason``."""
    lines = physical_lines(csv_lines, chunk_lines)
    headers = bounded_broadcast(_headers(csv_lines))
    records = with_fields(records_of(lines.where("record_start > 1")), "record_text", "fields")
    joined = records.join(headers, "file_name", "left")
    tid, acct, amt = (_field(c, padded=True) for c in ("transaction_id", "account_number", "amount"))
    amount_text = F.trim(amt)
    reason = (
        F.when(F.col("names").isNull() | ~F.forall(F.array(*[F.lit(r) for r in REQUIRED]),
                                                     lambda r: F.array_contains(F.col("names"), r)),
               F.lit("header"))
        .when(F.col("fields").isNull(), F.lit("unparseable"))
        .when(F.size("fields") != F.size("names"), F.lit("field_count"))
        .when(tid.isNotNull() & ~(F.trim(tid).rlike(INTEGER) & F.trim(tid).try_cast("bigint").isNotNull()),
              F.lit("transaction_id"))
        .when(acct.isNotNull() & ~(F.trim(acct).rlike(INTEGER) & F.trim(acct).try_cast("bigint").isNotNull()),
              F.lit("account_number"))
        .when(
            amt.isNotNull()
            & ~(
                amount_text.rlike(PLAIN_DECIMAL)
                & amount_text.try_cast(MONEY).isNotNull()
            ),
            F.lit("amount"),
        )
    )
    return joined.select(
        "file_name",
        "line_number",
        "record_text",
        "header",
        F.trim(tid).try_cast("bigint").alias("transaction_id"),
        _field("transaction_date").alias("transaction_date"),
        F.trim(acct).try_cast("bigint").alias("account_number"),
        amount_text.try_cast(MONEY).alias("amount"),
        _field("description").alias("description"),
        reason.alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select(*LOADED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("file_name", "line_number", "reason", "record_text")


class RejectedRecordsError(ValueError):
    """Raised by a strict load when any record is rejected."""


def load_export_files(
    csv_lines: DataFrame, strict: bool = False, chunk_lines: int = CHUNK_LINES
) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined records). Strict mode fails on any rejection."""
    parsed = parse_records(csv_lines, chunk_lines)
    bad = quarantine(parsed)
    if strict:
        first = bad.limit(1).collect()
        if first:
            r = first[0]
            raise RejectedRecordsError(f"{r.file_name} line {r.line_number}: rejected ({r.reason})")
    return accepted_rows(parsed), bad


def store_export_files(csv_lines: DataFrame, journal_path: str, quarantine_path: str) -> DataFrame:
    """Parse the files once, store accepted rows and rejected records in new tables, and return the accepted rows."""
    rejected = F.when(~F.col("accepted"), F.col("record_text"))
    parsed = materialize(parse_records(csv_lines).withColumn("record_text", rejected).drop("header"), "parsed")
    accepted_rows(parsed).write.parquet(journal_path)
    quarantine(parsed).write.parquet(quarantine_path)
    return csv_lines.sparkSession.read.parquet(journal_path)


def file_summary(csv_lines: DataFrame) -> DataFrame:
    """Per file: header text, physical lines, records, accepted and rejected records."""
    physical = csv_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("physical_lines"))
    parsed = parse_records(csv_lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("accepted").alias("accepted"),
    )
    heads = _headers(csv_lines).select("file_name", "header")
    return (
        physical.join(heads, "file_name", "left")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            "header",
            "physical_lines",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
            (F.coalesce("records", F.lit(0)) - F.coalesce("accepted", F.lit(0))).cast("bigint").alias("rejected"),
        )
    )
