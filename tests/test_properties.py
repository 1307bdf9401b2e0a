"""Properties that hold for any ledger, checked on generated journals."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgerlift.schema import ACCOUNTS, JOURNAL

amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False))
dates = st.sampled_from(["2024-01-15", "2023-12-31", "2024-02-30", "15/06/2024", "2024-06-01T23:30:00-05:00", None])
lines = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), dates, st.one_of(st.none(), st.integers(1, 5)), amounts),
    min_size=0,
    max_size=25,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _journal(spark, rows):
    full = [(t, i, d, a, m, None, 1, dt.datetime(2024, 7, 1)) for i, (t, d, a, m) in enumerate(rows)]
    return spark.createDataFrame(full, JOURNAL)


def _accounts(spark):
    return spark.createDataFrame([(1, "A"), (2, "B"), (2, "B2"), (3, None)], ACCOUNTS)


names = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té€ß') + ["x"]), min_size=0, max_size=12),
)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(-5, 5), names), min_size=0, max_size=15))
def test_csv_round_trip(spark, tmp_path_factory, values):
    from ledgerlift.sources.csv_io import read_csv, write_csv
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    df = spark.createDataFrame(values, schema)
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, schema)
    # Empty text reads back as NULL; everything else is kept byte for byte.
    want = Counter((i, None if n == "" else n) for i, n in values)
    assert Counter(tuple(r) for r in back.collect()) == want
