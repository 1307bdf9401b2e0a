"""Stored tables, CSV round trips and the raw export-file parser."""

import csv
import io
import re
from collections import Counter, defaultdict
from decimal import Decimal
from unittest.mock import MagicMock

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlift import jobs
from ledgerlift.operators.journal import transform_journal
from ledgerlift.schema import JOURNAL, TRANSFORMED
from ledgerlift.session import rename_path
from ledgerlift.sources import csv_io, export_files, partitioned, tables
from ledgerlift.sources.ledger import read_csv_lines, read_journal
from micro import accounts_df, journal_df


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_load_replaces_and_load_if_absent_keeps(spark, scratch):
    j1 = journal_df(spark)
    tables.load_table(spark, j1, scratch, "journal_entries")
    tables.load_table(spark, j1, scratch, "journal_entries")
    assert _multiset(tables.read_stored(spark, scratch, "journal_entries")) == _multiset(j1)
    loaded = tables.load_if_absent(spark, {"journal_entries": j1.limit(3)}, scratch)
    assert loaded == {"journal_entries": False}
    assert tables.read_stored(spark, scratch, "journal_entries").count() == 16
    loaded = tables.load_if_absent(spark, {"journal_entries": j1.limit(3)}, scratch, replace=True)
    assert loaded == {"journal_entries": True}
    assert tables.read_stored(spark, scratch, "journal_entries").count() == 3


def test_changed_source_is_reloaded_on_request(spark, scratch):
    rows = [(1, "a", None), (2, None, "b"), (2, None, "b")]
    table = lambda rows: {"compared": spark.createDataFrame(rows, "n int, x string, y string")}
    load = lambda rows: tables.load_if_absent(spark, table(rows), scratch, reload_changed=True)["compared"]
    assert load(rows) and not load(rows) and not load(rows[::-1])
    # A value in the other column, a repeated row less, and the first rows again.
    for changed in ([(1, None, "a"), *rows[1:]], rows[:2], rows):
        assert load(changed) and not load(changed)
        assert _multiset(spark.table("compared")) == Counter(changed)


def test_interrupted_load_counts_as_absent(spark, scratch):
    import os

    # A made-up interrupted load: a version folder with a part file and no _SUCCESS.
    os.makedirs(os.path.join(scratch, "accounts", "version-999999999999999-x"))
    open(os.path.join(scratch, "accounts", "version-999999999999999-x", "part-00000.parquet"), "wb").close()
    assert not tables.is_complete(spark, scratch, "accounts")
    assert tables.load_if_absent(spark, {"accounts": accounts_df(spark)}, scratch) == {"accounts": True}
    assert tables.read_stored(spark, scratch, "accounts").count() == 5


def test_batch_append_skips_stored_batches(spark, scratch, data_root):
    j = read_journal(spark, f"{data_root}/sf0.001")
    first = tables.append_batches(spark, j.where("batch_id <= 2"), scratch, "jb", columns=list(JOURNAL.fieldNames()))
    again = tables.append_batches(spark, j, scratch, "jb", columns=list(JOURNAL.fieldNames()))
    assert set(first).isdisjoint(again)
    assert tables.append_batches(spark, j, scratch, "jb", columns=list(JOURNAL.fieldNames())) == []
    assert _multiset(tables.read_batches(spark, scratch, "jb", JOURNAL)) == _multiset(j)


def test_sql_query_and_statement(spark, scratch):
    tables.load_table(spark, journal_df(spark), scratch, "journal_entries")
    n = tables.sql_query(spark, "SELECT count(*) AS n FROM journal_entries WHERE amount > :a", {"a": 0}).first().n
    assert n == 8
    tables.sql_statement(spark, "DROP TABLE IF EXISTS journal_entries")
    assert not spark.catalog.tableExists("journal_entries")


def test_transformed_csv_round_trip(spark, scratch):
    # Made-up chart names with quotes, commas, outer spaces, a line break and non-ASCII letters.
    accounts = accounts_df(spark, [(1, ' Bank, "Main" '), (2, "Fees\nline"), (3, "Gebühren"), (4, ""), (5, "x" * 300)])
    t = transform_journal(journal_df(spark), accounts)
    path = f"{scratch}/transformed.csv"
    csv_io.write_csv(t, path)
    back = csv_io.read_csv(spark, path, TRANSFORMED)
    want = Counter(tuple(None if v == "" else v for v in r) for r in t.collect())
    assert _multiset(back) == want
    header = open(next(p for p in __import__("glob").glob(f"{path}/part-*")), encoding="utf-8").readline()
    assert header.strip() == ",".join(TRANSFORMED.fieldNames())


def test_monthly_partitions(spark, scratch, data_root):
    j = read_journal(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/by_month"
    partitioned.write_by_month(j, path)
    totals = partitioned.partition_totals(spark, path)
    assert totals.agg(F.sum("lines")).first()[0] == j.count()
    assert totals.where(F.col("month").isNull()).count() == 1
    # Rewriting one month leaves the others in place.
    partitioned.write_by_month(j.where("transaction_date LIKE '2024-03-%'"), path)
    assert partitioned.partition_totals(spark, path).agg(F.sum("lines")).first()[0] == j.count()


def _csv_records(texts):
    """Each record of a file by Python's csv module: first line, and its fields or None if it is malformed."""
    csv.field_size_limit(1 << 30)
    reader, start = csv.reader([t + "\n" for t in texts]), 0
    for _ in reader:
        record, first = "\n".join(texts[start : reader.line_num]), start
        start = reader.line_num
        if record.strip() == "":
            continue
        try:
            (fields,) = csv.reader(io.StringIO(record, newline=""), strict=True)
        except csv.Error:
            fields = None
        yield first, fields


def _brute_force_load(rows):
    files = defaultdict(list)
    for f, n, t in rows:
        files[f].append((n, t))
    accepted, rejected = [], []
    for f, lines in files.items():
        lines.sort()
        texts = [t[:-1] if t.endswith("\r") else t for _, t in lines]
        texts[0] = texts[0].removeprefix("\ufeff")
        (_, names), *records = _csv_records(texts)
        header = [h.strip() for h in names]
        for first, fields in records:
            start = lines[first][0]
            ok = fields is not None and len(fields) == len(header)
            vals = {}
            if ok:
                for k, v in zip(header, fields):
                    vals[k] = None if v in ("", "NA", "null") else v
                for k in ("transaction_id", "account_number"):
                    if vals.get(k) is not None and not re.fullmatch(r"-?[0-9]+", vals[k].strip()):
                        ok = False
                a = vals.get("amount")
                if a is not None:
                    a = a.strip()
                    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", a) or Decimal(a) != round(Decimal(a), 2):
                        ok = False
            if ok:
                accepted.append((f, start, None if vals["transaction_id"] is None else int(vals["transaction_id"]),
                                 vals["transaction_date"],
                                 None if vals["account_number"] is None else int(vals["account_number"]),
                                 None if vals["amount"] is None else Decimal(vals["amount"].strip()).quantize(Decimal("0.01")),
                                 vals.get("description")))
            else:
                rejected.append((f, start))
    return accepted, rejected


@pytest.mark.parametrize("folder,chunk", [("sf0.01", 100_000), ("odd", 100_000), ("sf0.001", 3)])
def test_export_files_against_brute_force(spark, data_root, folder, chunk):
    path = f"{data_root}/{folder}"
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_number, line_text FROM read_parquet('{path}/journal_csv_lines.parquet')"
    ).fetchall()
    want_ok, want_bad = _brute_force_load(rows)
    got_ok, got_bad = export_files.load_export_files(read_csv_lines(spark, path), chunk_lines=chunk)
    assert Counter(tuple(r) for r in got_ok.collect()) == Counter(want_ok)
    assert Counter((r.file_name, r.line_number) for r in got_bad.collect()) == Counter(want_bad)
    summary = export_files.file_summary(read_csv_lines(spark, path)).collect()
    assert sum(r.accepted for r in summary) == len(want_ok)
    assert sum(r.rejected for r in summary) == len(want_bad)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_job_stores_accepted_rows_and_quarantine(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}/journal_csv_lines.parquet')").fetchall()
    want_ok, want_bad = _brute_force_load(rows)
    loaded = jobs.journal_csv_load(spark, path)
    assert _multiset(loaded) == Counter(want_ok)
    stored = loaded.inputFiles()[0].rsplit("/", 2)[0]
    rejected = spark.read.parquet(f"{stored}/quarantine")
    assert _multiset(rejected.select("file_name", "line_number")) == Counter(want_bad)
    assert rejected.where("reason IS NULL").count() == 0


def test_rows_are_appended_by_position(spark, scratch):
    """Columns of an appended frame go by place, whatever their names."""
    stored = spark.createDataFrame([(1, "a", "b")], "batch_id bigint, first string, second string")
    swapped = spark.createDataFrame([(2, "c", "d")], "batch_id bigint, second string, first string")
    tables.load_table(spark, stored, scratch, "by_place")
    tables.insert_rows(spark, swapped, "by_place")
    assert _multiset(spark.table("by_place")) == Counter([(1, "a", "b"), (2, "c", "d")])
    for rows in (stored, swapped):
        tables.append_batches(spark, rows, scratch, "batches", columns=stored.columns)
    assert _multiset(tables.read_batches(spark, scratch, "batches", stored.schema)) == Counter([(1, "a", "b"), (2, "c", "d")])


def test_strict_load_fails_on_rejects(spark):
    # Made-up export file with one bad amount.
    lines = spark.createDataFrame(
        [("f.csv", 1, "transaction_id,transaction_date,account_number,amount"), ("f.csv", 2, "1,2024-01-01,5,abc")],
        "file_name string, line_number bigint, line_text string",
    )
    with pytest.raises(export_files.RejectedRecordsError):
        export_files.load_export_files(lines, strict=True)


def test_unterminated_quote_is_quarantined(spark):
    # Made-up export file whose second record opens a quote that never closes.
    rows = [
        ("f.csv", 1, "transaction_id,transaction_date,account_number,amount,description"),
        ("f.csv", 2, '1,2024-01-01,5,1.00,"ok, quoted"'),
        ("f.csv", 3, '2,2024-01-01,5,-1.00,"never closed'),
        ("f.csv", 4, "3,2024-01-01,5,2.00,plain"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line_text string")
    ok, bad = export_files.load_export_files(lines, chunk_lines=2)
    assert [(r.line_number, r.description) for r in ok.collect()] == [(2, "ok, quoted")]
    assert [(r.line_number, r.reason) for r in bad.collect()] == [(3, "unparseable")]


def _export(spark, lines):
    rows = [("made-up.csv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line_text string")


def test_export_records_have_no_size_cap(spark):
    """Made-up records: one of 10,002 lines, one with a field of 200,000 characters."""
    head = "transaction_id,transaction_date,account_number,amount,description"
    long = ['1,2024-01-01,10,5.00,"first', *["more"] * 10_000, 'last"']
    accepted, bad = export_files.load_export_files(_export(spark, [head, *long, f"2,2024-01-01,10,5.00,{'x' * 200_000}"]))
    assert sorted((r.transaction_id, len(r.description)) for r in accepted.collect()) == [(1, 50_010), (2, 200_000)]
    assert bad.count() == 0


def test_export_amounts_blanks_and_open_quotes(spark):
    """Made-up records: too many decimals, a blank description, and a quote that never ends."""
    head = "transaction_id,transaction_date,account_number,amount,description"
    lines = [head, "1,2024-01-01,10,1.00000000001,a", "2,2024-01-01,10,1.5000,  ", '3,2024-01-01,10,1,"open', "4,2024-01-01,10,1,b"]
    accepted, bad = export_files.load_export_files(_export(spark, lines))
    assert [(r.transaction_id, str(r.amount), r.description) for r in accepted.collect()] == [(2, "1.50", "  ")]
    assert sorted((r.line_number, r.reason) for r in bad.collect()) == [(2, "amount"), (4, "unparseable")]


def test_export_quotes_inside_fields(spark):
    """Made-up records: quotes that open no field, doubled quotes at line ends, and text behind a closing quote."""
    texts = [
        "transaction_id,transaction_date,account_number,amount,description",
        '1,2024-01-01,10,1.00,3" bolt', "2,2024-01-01,10,2.00,plain", '3,2024-01-01,10,3.00,"says ""go""', '"",""', '', 'end"',
        '4,2024-01-01,10,4.00,"closed" late', '5,"2024-01-01",10,5.00,""""', '6,2024-01-01,10,6.00,a "quoted, word"', "7,,,,",
    ]
    rows = [("made-up.csv", i + 1, text) for i, text in enumerate(texts)]
    want_ok, want_bad = _brute_force_load(rows)
    assert [r[1] for r in want_ok] == [2, 3, 4, 9, 11] and [r[1] for r in want_bad] == [8, 10]
    for chunk in (1, 2, 3, 100):
        ok, bad = export_files.load_export_files(_export(spark, texts), chunk_lines=chunk)
        assert sorted(tuple(r) for r in ok.collect()) == want_ok
        assert sorted((r.file_name, r.line_number) for r in bad.collect()) == want_bad


def test_two_warehouses_in_one_session(spark, scratch):
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    for folder, df in (("a", one), ("b", two), ("a", one)):
        tables.load_if_absent(spark, {"shared_name": df}, f"{scratch}/{folder}")
    assert spark.table("shared_name").first().n == 1


def test_refused_rename_raises():
    """A file system may refuse a rename by returning false."""
    session = MagicMock()
    files = session.sparkContext._jvm.org.apache.hadoop.fs.Path.return_value.getFileSystem.return_value
    files.rename.return_value = False
    with pytest.raises(OSError):
        rename_path(session, "from", "to")
