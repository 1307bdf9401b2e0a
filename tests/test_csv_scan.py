"""Scans without a schema and of split files, against Python's csv module."""

import glob
import csv
import io
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerlift import jobs
from ledgerlift.sources import csv_io, csv_scan
from ledgerlift.sources.ledger import read_csv_lines

SCHEMA = "file_name string, line_number bigint, line_text string"
NULLS = ("", "NA", "null")


def _plain_records(texts, multi_line=True):
    texts = [t.removesuffix("\r") for t in texts]
    texts[0] = texts[0].removeprefix("﻿")
    csv.field_size_limit(1 << 30)
    if not multi_line:
        return [next(csv.reader([t])) for t in texts if t.strip(" ")]
    reader, start, records = csv.reader([t + "\n" for t in texts[:-1]] + texts[-1:]), 0, []
    for fields in reader:
        if "\n".join(texts[start : reader.line_num]).strip(" "):
            records.append(fields)
        start = reader.line_num
    return records


def _plain_type(values):
    if values and all(re.fullmatch(" *[+-]?[0-9]+ *", v) and -(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    number = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return "double" if values and all(re.fullmatch(number, v) for v in values) else "string"


def _plain_scan(rows, multi_line=True):
    files = defaultdict(list)
    for name, number, text in rows:
        files[name].append((number, text))
    for name, lines in files.items():
        header, *records = _plain_records([t for _, t in sorted(lines)], multi_line)
        for i, column in enumerate(header):
            fields = [r[i] if i < len(r) else "" for r in records]
            filled = [f for f in fields if f not in NULLS]
            yield name, i + 1, column, _plain_type(filled), len(filled), len(fields) - len(filled)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_columns_of_all_files(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}/journal_csv_lines.parquet')").fetchall()
    assert sorted(map(tuple, jobs.csv_scan(spark, path).collect())) == sorted(_plain_scan(rows))


# Made-up files: numbers in every form, short and long records, quotes left open or followed by text.
MADE_UP = {
    "numbers": ["﻿a, b ,c,d,e", "1,1.5,9223372036854775807,1e5,x", ' 2 ,"3",9223372036854775808,.5,', "+3,-4.,1,5.E-3,null", "", "NA,,,,"],
    "short": ["a,b,a", "1", "2,x,3,4,5", "  ", " ,2"],
    "late": ['"a ""q""",b', '"1"2,3', '"4",5'],
    "spans": ["a,b\r", '1,"two\r', 'lines"\r', "3,4\r"],
    "open": ["a,b", "1,2", '3,"4', "5", "6,7"],
    "open at the end": ["a,b", "1,2", '3,"4'],
    "header only": ["a,b"],
}


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("chunk", [1, 100])
def test_inferred_columns_of_odd_files(spark, multi_line, chunk):
    rows = [(name, i + 1, text) for name, lines in MADE_UP.items() for i, text in enumerate(lines)]
    got = csv_scan.infer_columns(spark.createDataFrame(rows, SCHEMA), multi_line=multi_line, chunk_lines=chunk)
    assert sorted(map(tuple, got.collect())) == sorted(_plain_scan(rows, multi_line))


def test_file_is_read_back_with_its_types(spark):
    rows = [(name, i + 1, text) for name, lines in MADE_UP.items() for i, text in enumerate(lines)]
    lines = spark.createDataFrame(rows, SCHEMA)
    numbers = csv_scan.typed_records(lines, "numbers")
    assert numbers.dtypes == [("a", "bigint"), (" b ", "double"), ("c", "double"), ("d", "double"), ("e", "string")]
    assert Counter(map(tuple, numbers.collect())) == Counter(
        [(1, 1.5, 2.0**63, 1e5, "x"), (2, 3.0, 2.0**63, 0.5, None), (3, -4.0, 1.0, 0.005, None), (None,) * 5]
    )
    assert sorted(map(tuple, csv_scan.typed_records(lines, "open").collect())) == [(1, "2"), (3, "4\n5\n6,7")]


def test_no_lines_give_no_columns(spark):
    assert csv_scan.infer_columns(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture()
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_is_read_by_several_tasks(spark, scratch, small_splits, line_end):
    # Made-up fields with every kind of quoting; some span several byte ranges.
    odd = ["plain", "", 'say "so"', "a,b", "two\nlines", "x\r\ny\n\n", '"', " pad ", "é" * 90, "long\n" * 500, '",\n"']
    rows = [[str(i), odd[i % len(odd)], odd[i * 7 % len(odd)]] for i in range(300)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end).writerows([["id", "first", "second"], *rows])
    for name in ("one.csv", "two.csv"):
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(text.getvalue())
    got = csv_scan.read_large_csv(spark, scratch)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 50
    want = [tuple(v or None for v in row) for row in csv.reader(io.StringIO(text.getvalue(), newline=""))][1:]
    assert got.columns == ["id", "first", "second"]
    assert Counter(map(tuple, got.collect())) == Counter(want * 2)


def test_small_and_large_files_read_alike(spark, scratch, data_root):
    transformed = jobs.transform_journal(spark, f"{data_root}/sf0.001")
    path = csv_io.write_csv(transformed, f"{scratch}/transformed.csv", single_file=True)
    whole = Counter(map(tuple, csv_io.read_csv(spark, path, transformed.schema).collect()))
    assert sum(whole.values()) == transformed.count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    split = csv_io.read_csv(spark, path, transformed.schema)
    assert Counter(map(tuple, split.collect())) == whole
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_wrong_records_and_headers_fail_the_read(spark, scratch):
    for name, text in (("short", "a,b\n1\n"), ("other", "a,b\n1,2\n")):
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    with pytest.raises(Exception, match="wrong number of fields"):
        csv_scan.read_large_csv(spark, f"{scratch}/short.csv").collect()
    with open(f"{scratch}/other2.csv", "w") as out:
        out.write("b,a\n1,2\n")
    with pytest.raises(Exception, match="another header"):
        csv_scan.read_large_csv(spark, f"{scratch}/other*.csv").collect()


def test_written_part_files_stay_small_and_each_has_the_header(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(0, 95, 1, 2).selectExpr("id", "concat('a,\n', id) AS name")
    path = csv_io.write_csv(rows, f"{scratch}/parts.csv")
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 10  # 47 and 48 rows by tens
    for part in parts:
        with open(part, encoding="utf-8") as f:
            text = f.read()
        assert text.startswith("id,name\n") and text.count("id,name") == 1
        assert text.count('"a,') <= 10
    back = csv_io.read_csv(spark, path, rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


@pytest.fixture
def small_shares(spark, monkeypatch):
    """Tasks that read 1,000 bytes each, and part files of 10 rows."""
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_written_dates_are_scanned_without_a_shuffle(spark, scratch, small_shares):
    rows = spark.range(0, 200, 1, 1).selectExpr("id", "date_add(date'2024-01-01', int(id)) AS posted")
    path = csv_io.write_csv(rows, f"{scratch}/dates.csv")
    back = csv_io.read_csv_dates(spark, path, ["posted"], rows.select("id").schema)
    assert _shuffles(back) == 0 and back.where("posted IS NOT NULL").count() == 200


def test_written_rows_are_read_back_without_a_shuffle(spark, scratch, small_shares):
    rows = spark.range(0, 200, 1, 1).selectExpr("id", "concat('name, ', id) AS name")
    back = csv_io.read_csv(spark, csv_io.write_csv(rows, f"{scratch}/rows.csv"), rows.schema)
    assert _shuffles(back) == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
