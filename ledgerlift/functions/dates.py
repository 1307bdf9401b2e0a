"""Reading the raw date text of journal lines.

Source systems send dates as text. A text denotes a date when, after its
trailing spaces are dropped, it is an ISO calendar date ``YYYY-MM-DD`` with a
two-digit month and day forming a real date, optionally followed by a space or
``T`` and a time ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.fraction``, which may
carry ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset. With an offset the instant is
converted to UTC before the calendar date is taken. Every other text (leading
spaces, ``DD/MM/YYYY``, unpadded parts, trailing junk, impossible dates, a
bare year, empty text) reads as NULL, never as an error.

All results are built on ``timestamp_ntz`` arithmetic, so the session time
zone never changes them, and every step is a JVM built-in that stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optional time with optional fraction, optional Z or +HH:MM offset.
# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 zone.
ISO_DATE_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _text(raw: Column | str) -> Column:
    col = F.col(raw) if isinstance(raw, str) else raw
    # Trailing spaces only; a leading space makes the text unreadable.
    return F.rtrim(col)


def _number(group: Column) -> Column:
    """A regex-validated digit group as int, 0 when the group is absent (no exception path)."""
    return F.when(group == "", F.lit(0)).otherwise(group.cast("int"))


def _timestamp_from_parts(p: Column) -> Column:
    """UTC ``timestamp_ntz`` from the eight ISO groups held in array ``p`` (empty when absent)."""
    year, month, dom = p[0].cast("int"), p[1].cast("int"), p[2].cast("int")
    hour, minute, second, fraction, zone = p[3], p[4], p[5], p[6], p[7]
    day = F.concat_ws("-", p[0], p[1], p[2])
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28))).when(
        month.isin(4, 6, 9, 11), F.lit(30)
    ).otherwise(F.lit(31))
    date_ok = (month >= 1) & (month <= 12) & (dom >= 1) & (dom <= month_days)
    time_ok = (_number(hour) <= 23) & (_number(minute) <= 59) & (_number(second) <= 59)
    is_offset = (zone != "") & (zone != "Z")
    zone_hours = F.when(is_offset, F.substring(zone, 2, 2).cast("int")).otherwise(F.lit(0))
    zone_minutes = F.when(is_offset, F.substring(zone, 5, 2).cast("int")).otherwise(F.lit(0))
    zone_ok = (zone_hours <= 23) & (zone_minutes <= 59)
    seconds = _number(hour) * 3600 + _number(minute) * 60 + _number(second)
    micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("int"))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (zone_hours * 3600 + zone_minutes * 60)
    ok = date_ok & time_ok & zone_ok
    midnight = F.when(ok, day).cast("date").cast("timestamp_ntz")
    local = F.timestamp_add("SECOND", seconds - offset, midnight)
    return F.when(ok, F.timestamp_add("MICROSECOND", micros, local))


def _full_form_timestamp(text: Column) -> Column:
    # One regex pass rewrites a matching text into its eight groups separated
    # by '|' (absent groups empty); the lambda binds that array once, so the
    # regex is not re-run for every group used.
    parts = F.split(F.regexp_replace(text, ISO_DATE_TIME, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|")
    bound = F.transform(F.array(parts), _timestamp_from_parts)[0]
    return F.when(text.rlike(ISO_DATE_TIME), bound)


def coerce_timestamp(raw: Column | str) -> Column:
    """The UTC instant a raw date text denotes, as ``timestamp_ntz``; NULL if unreadable.

    Midnight when there is no time, missing seconds as 0, the fraction kept
    (truncated) to microseconds, offsets and ``Z`` converted to UTC.
    """
    text = _text(raw)
    plain = text.try_cast("date").cast("timestamp_ntz")
    return F.when(text.rlike(PLAIN_DATE), plain).otherwise(_full_form_timestamp(text))


def normalize_date(raw: Column | str) -> Column:
    """The calendar date (UTC) a raw date text denotes, or NULL."""
    text = _text(raw)
    plain = text.try_cast("date").cast("timestamp_ntz")
    return F.when(text.rlike(PLAIN_DATE), plain).otherwise(_full_form_timestamp(text)).cast("date")


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")


def in_year(date_col: Column, year: int) -> Column:
    """True when the date is not NULL and falls in ``year``; never NULL."""
    return F.coalesce(F.year(date_col) == F.lit(year), F.lit(False))


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a ``timestamp`` (instant) column, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).try_cast("int"))


def _duck_group(t: str, idx: int) -> str:
    return f"regexp_extract(rtrim({t}, ' '), '{ISO_DATE_TIME}', {idx})"


def duckdb_timestamp_sql(t: str) -> str:
    """DuckDB SQL expression for the UTC instant a raw date text denotes (test oracle)."""
    g = {i: _duck_group(t, i) for i in range(1, 9)}
    day = f"try_cast({g[1]} || '-' || {g[2]} || '-' || {g[3]} AS DATE)"
    micros = (
        f"(coalesce(try_cast({g[4]} AS BIGINT), 0) * 3600000000"
        f" + coalesce(try_cast({g[5]} AS BIGINT), 0) * 60000000"
        f" + coalesce(try_cast({g[6]} AS BIGINT), 0) * 1000000"
        f" + coalesce(try_cast(rpad(substr({g[7]}, 1, 6), 6, '0') AS BIGINT), 0))"
    )
    offset = (
        f"(CASE WHEN {g[8]} IN ('', 'Z') THEN 0 ELSE"
        f" (CASE WHEN substr({g[8]}, 1, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (try_cast(substr({g[8]}, 2, 2) AS BIGINT) * 3600"
        f" + try_cast(substr({g[8]}, 5, 2) AS BIGINT) * 60) * 1000000 END)"
    )
    ok = (
        f"regexp_full_match(rtrim({t}, ' '), '{ISO_DATE_TIME}') AND {day} IS NOT NULL"
        f" AND ({g[4]} = '' OR (try_cast({g[4]} AS INT) <= 23 AND try_cast({g[5]} AS INT) <= 59"
        f" AND ({g[6]} = '' OR try_cast({g[6]} AS INT) <= 59)))"
        f" AND ({g[8]} IN ('', 'Z') OR (try_cast(substr({g[8]}, 2, 2) AS INT) <= 23"
        f" AND try_cast(substr({g[8]}, 5, 2) AS INT) <= 59))"
    )
    return (
        f"(CASE WHEN {ok} THEN CAST({day} AS TIMESTAMP) + to_microseconds({micros} - {offset}) END)"
    )


def duckdb_date_sql(t: str) -> str:
    """DuckDB SQL expression for the calendar date a raw date text denotes (test oracle)."""
    return f"CAST({duckdb_timestamp_sql(t)} AS DATE)"


_DATE_TEXTS_SQL = """
SELECT DISTINCT raw_text FROM (
  SELECT transaction_date AS raw_text FROM journal_entries
  UNION ALL SELECT transaction_date FROM journal_corrections
) WHERE raw_text IS NOT NULL"""

NORMALIZE_DATES_SQL = (
    f"SELECT raw_text, {duckdb_date_sql('raw_text')} AS txn_date FROM ({_DATE_TEXTS_SQL})"
)
COERCE_TIMESTAMPS_SQL = (
    f"SELECT raw_text, {duckdb_timestamp_sql('raw_text')} AS txn_ts FROM ({_DATE_TEXTS_SQL})"
)
