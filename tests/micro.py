"""The 16-line micro ledger covering each semantic corner case.

All accounts, amounts and dates here are made up for the tests.
"""

from decimal import Decimal

from ledgerlift.schema import ACCOUNTS

ACCOUNT_ROWS = [(1, "Bank"), (2, "Fees"), (3, "Fees"), (4, None), (5, "Unused")]

JOURNAL_ROWS = [
    (1, "2024-01-15", 1, "100.00"),
    (1, "2024-01-15", 2, "-100.00"),
    (2, "2024-02-01", 1, "50.00"),
    (2, "2024-02-01", 2, "-40.00"),
    (3, "2023-12-31", 1, "30.00"),
    (3, "2023-12-31", 2, "-30.00"),
    (4, "2024-03-01", 1, "20.00"),
    (4, "2024-03-01", 9, "-20.00"),
    (5, "2024-04-01", 1, "0.10"),
    (5, "2024-04-01", 1, "0.20"),
    (5, "2024-04-01", 3, "-0.30"),
    (6, "2024-05-01", 4, None),
    (6, "2024-05-01", 4, "0.00"),
    (7, "15/06/2024", 1, "5.00"),
    (7, "2024-06-15 10:30:00", 2, "-5.00"),
    (None, "2024-07-01", 1, "7.00"),
]


def journal_df(spark, rows=JOURNAL_ROWS):
    from ledgerlift.schema import JOURNAL
    import datetime as dt

    full = [
        (t, i + 1, d, a, None if m is None else Decimal(m), "memo", 1, dt.datetime(2024, 8, 1))
        for i, (t, d, a, m) in enumerate(rows)
    ]
    return spark.createDataFrame(full, JOURNAL)


def accounts_df(spark, rows=ACCOUNT_ROWS):
    return spark.createDataFrame(rows, ACCOUNTS)
