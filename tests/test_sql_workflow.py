"""The ledger's rules in SQL, and a migration written as SQL texts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift import jobs
from ledgerlift.functions.dates import coerce_timestamp, normalize_date
from ledgerlift.functions.sql_rules import register_rules
from ledgerlift.plans.sql_workflow import QUERIES, run_queries
from ledgerlift.schema import TRANSFORMED
from ledgerlift.sources.csv_io import read_csv
from micro import accounts_df, journal_df

# Made-up date texts at the edges of the rule.
TEXTS = [
    None, "", " ", "2024", "2024-02-29", "2023-02-29", "2024-02-30 10:00", "2024-01-05  ", " 2024-01-05", "2024-1-5", "05/01/2024", "2024-01-05x",
    "2024-01-05 23:59", "2024-01-05T23:59:59", "2024-01-05T23:59:59.1234567Z", "2024-01-05 24:00", "2024-01-05 10:60", "2024-01-05T10:00:60",
    "2024-01-01T00:30+01:00", "2024-12-31T23:30:00-01:00", "2024-12-31 23:30:00.5-01:00 ", "2024-01-01T00:30+24:00", "2024-01-01T00:30+0100",
    "2024-01-01+01:00", "2024-01-01 10:00:00.", "2024-01-01T10:00z", "2024-01-01\n", "0001-01-01", "9999-12-31T23:59:59",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_date_rule_in_sql_equals_the_column_rule(spark, data_root, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    register_rules(spark)
    texts = spark.createDataFrame([(t,) for t in TEXTS], "raw string")
    for folder in ("sf0.01", "odd"):
        texts = texts.unionByName(jobs.normalize_dates(spark, f"{data_root}/{folder}").select(F.col("raw_text").alias("raw")))
    found = texts.select("raw", F.expr("ledger_time(raw)"), F.expr("ledger_date(raw)"), coerce_timestamp("raw"), normalize_date("raw")).collect()
    spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in found if r[1] != r[3] or r[2] != r[4]] == []
    assert sum(r[1] is not None for r in found[: len(TEXTS)]) == 10


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sql_texts_give_what_the_jobs_give(spark, data_root, scratch, folder):
    path = f"{data_root}/{folder}"
    tables = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("journal_entries", "accounts"))
    summary = run_queries(spark, *tables, f"{scratch}/out", f"{scratch}/warehouse")
    assert Counter(map(tuple, summary.collect())) == Counter(map(tuple, jobs.account_summary(spark, path).collect()))
    transformed = jobs.transform_journal(spark, path)
    blank = lambda df: Counter(tuple(v if v != "" else None for v in r) for r in df.collect())
    assert blank(read_csv(spark, f"{scratch}/out/transformed.csv", TRANSFORMED)) == blank(transformed.select(*TRANSFORMED.names))
    listed = jobs.balance_validation(spark, path)
    assert blank(read_csv(spark, f"{scratch}/out/validation.csv", listed.schema)) == blank(listed)


def test_failing_query_keeps_earlier_and_old_outputs(spark, scratch):
    run = lambda queries: run_queries(spark, journal_df(spark), accounts_df(spark), f"{scratch}/out", f"{scratch}/warehouse", queries)
    run([("first", "SELECT 1 AS n"), ("second", "SELECT 1 AS n")])
    with pytest.raises(Exception, match="no_such_column"):
        run([("first", "SELECT 2 AS n"), ("second", "SELECT no_such_column FROM accounts"), ("third", "SELECT 2 AS n")])
    read = lambda name: spark.read.option("header", True).csv(f"{scratch}/out/{name}.csv").first().n
    assert (read("first"), read("second")) == ("2", "1")
    assert not os.path.exists(f"{scratch}/out/third.csv")
    with pytest.raises(ValueError):
        run([])
    assert [name for name, _ in QUERIES] == ["transformed", "validation", "summary"]
