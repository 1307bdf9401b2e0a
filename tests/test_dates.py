"""Reading raw date texts: accepted forms, rejected forms and time-zone independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlift.functions.dates import coerce_timestamp, normalize_date

CASES = [
    ("2024-01-15", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15)),
    ("2024-01-15 10:30:00", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 10, 30)),
    ("2024-01-15T10:30", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 10, 30)),
    ("2024-01-15T10:30Z", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 10, 30)),
    ("2024-12-31T23:30:00-05:00", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 4, 30)),
    ("2024-01-01T01:00:00+02:00", dt.date(2023, 12, 31), dt.datetime(2023, 12, 31, 23, 0)),
    ("2024-03-05 07:08:09.1234567", dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 7, 8, 9, 123456)),
    ("2024-03-05   ", dt.date(2024, 3, 5), dt.datetime(2024, 3, 5)),
    (" 2024-03-05", None, None),
    ("2024-1-5", None, None),
    ("2024-01-5", None, None),
    ("2024-01-15 junk", None, None),
    ("15/06/2024", None, None),
    ("2024", None, None),
    ("2024-02-30", None, None),
    ("2024-02-29", dt.date(2024, 2, 29), dt.datetime(2024, 2, 29)),
    ("2023-02-29", None, None),
    ("", None, None),
    ("2024-01-15 25:00:00", None, None),
    ("2024-01-15 10:61", None, None),
    ("2024-01-15Z", None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Bogota"])
def test_date_forms_under_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in CASES] + [(None,)], "raw string")
        rows = df.select("raw", normalize_date("raw").alias("d"), coerce_timestamp("raw").alias("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = {r["raw"]: (r["d"], r["ts"]) for r in rows}
    for text, day, ts in CASES:
        assert got[text] == (day, ts), text
    assert got[None] == (None, None)


def test_timestamp_date_law(spark, data_root):
    from ledgerlift import jobs

    folder = f"{data_root}/sf0.001"
    d = jobs.normalize_dates(spark, folder)
    t = jobs.coerce_timestamps(spark, folder)
    bad = d.join(t, "raw_text").where(~F.col("txn_date").eqNullSafe(F.to_date("txn_ts")))
    assert bad.count() == 0


def _python_reading(text):
    """Independent reading of a date text with Python's datetime, for comparison."""
    import re

    t = text.rstrip(" ")
    m = re.fullmatch(
        r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?", t, re.ASCII
    )
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), int((frac or "").ljust(6, "0")[:6] or 0))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 23 or minutes > 59:
            return None
        base -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return base


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_every_date_text_matches_python(spark, data_root, folder):
    from ledgerlift import jobs

    rows = jobs.coerce_timestamps(spark, f"{data_root}/{folder}").collect()
    assert rows
    for r in rows:
        assert r.txn_ts == _python_reading(r.raw_text), r.raw_text


def test_text_ending_in_a_newline_is_unreadable(spark):
    texts = ["2024-01-15\n", "2024-01-15\r\n", "2024-01-15 10:30\n", "2024-01-15T10:30:00Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.select(normalize_date("t").alias("d"), coerce_timestamp("t").alias("s")).distinct().collect() == [(None, None)]
