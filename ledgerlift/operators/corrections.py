"""Applying the corrections feed to the journal.

A correction names a journal line by (transaction_id, line_number) and either
upserts new values or deletes the line. ``change_type`` is read trimmed and
lower-cased; anything but ``upsert``/``delete``, and corrections without a
transaction id, are ignored. For each line the winner is the correction with
the latest ``changed_at``, ties broken by the larger ``correction_id``.

The winner is a ``max`` over a struct ordered (changed_at, correction_id), so
Spark aggregates it partially; the winners (a few percent of the journal) are
then applied with anti-joins and a union, broadcast when their size is proven
small, which leaves the journal itself unshuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.membership import materialize
from ledgerlift.operators.quality import QUALITY_REPORT_SQL
from ledgerlift.session import bounded_broadcast

KEY = ["transaction_id", "line_number"]
VALUES = ["transaction_date", "account_number", "amount", "description"]
MERGED_COLUMNS = [*KEY, *VALUES, "correction_id"]


def change_kind(col: str = "change_type"):
    """``change_type`` with outer white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def usable_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with a readable change type and a transaction id; ``change`` holds the type."""
    return corrections.withColumn("change", change_kind()).where(
        F.col("change").isin("upsert", "delete") & F.col("transaction_id").isNotNull()
    )


def winners(corrections: DataFrame) -> DataFrame:
    """The winning correction of every corrected line, with the line's correction count."""
    ranked = F.struct(
        "changed_at", "correction_id", "change", *[F.col(c) for c in VALUES]
    )
    best = usable_corrections(corrections).groupBy(*KEY).agg(
        F.max(ranked).alias("w"), F.count(F.lit(1)).alias("corrections")
    )
    return best.select(
        *KEY,
        F.col("w.correction_id").alias("correction_id"),
        F.col("w.change").alias("change_type"),
        F.col("w.changed_at").alias("changed_at"),
        *[F.col(f"w.{c}").alias(c) for c in VALUES],
        "corrections",
    )


def corrections_latest(corrections: DataFrame) -> DataFrame:
    return winners(corrections).select(*KEY, "correction_id", "change_type", "changed_at", "corrections")


def correction_conflicts(corrections: DataFrame) -> DataFrame:
    """Lines whose latest ``changed_at`` is shared by two or more usable corrections."""
    per_instant = usable_corrections(corrections).groupBy(*KEY, "changed_at").agg(
        F.count(F.lit(1)).alias("tied"),
        F.max("correction_id").alias("winner_id"),
        F.count_distinct("change").alias("kinds"),
    )
    latest = per_instant.groupBy(*KEY).agg(
        F.max(F.struct("changed_at", "tied", "winner_id", "kinds")).alias("l")
    )
    return latest.select(
        *KEY,
        F.col("l.changed_at").alias("changed_at"),
        F.col("l.tied").alias("tied"),
        F.col("l.winner_id").alias("winner_id"),
        F.col("l.kinds").alias("kinds"),
    ).where(F.col("tied") >= 2)


def corrections_orphans(journal: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections (with a transaction id) naming a line the journal does not have."""
    named = corrections.where(F.col("transaction_id").isNotNull()).select(
        "correction_id", *KEY, change_kind().alias("change_type")
    )
    keys = materialize(named.select(*KEY).distinct(), "correction-keys")
    # Journal keys that some correction names: the small key set is broadcast
    # when bounded, so the journal is only filtered, not shuffled.
    present = journal.select(*KEY).join(bounded_broadcast(keys), KEY, "left_semi").distinct()
    return named.join(present, KEY, "left_anti").select("correction_id", *KEY, "change_type")


def latest_winners(candidates: DataFrame) -> DataFrame:
    """Reduce winner rows gathered from several batches to the overall winner per line."""
    ranked = F.struct("changed_at", "correction_id", "change_type", *[F.col(c) for c in VALUES])
    best = candidates.groupBy(*KEY).agg(F.max(ranked).alias("w"))
    return best.select(
        *KEY,
        F.col("w.correction_id").alias("correction_id"),
        F.col("w.change_type").alias("change_type"),
        F.col("w.changed_at").alias("changed_at"),
        *[F.col(f"w.{c}").alias(c) for c in VALUES],
    )


def apply_winners(journal: DataFrame, won: DataFrame) -> DataFrame:
    """The journal with each line's winning correction applied (upsert replaces, delete removes).

    Lines without a winner are kept unchanged, repeats included, with NULL
    ``correction_id``. The winners are written once to the shared folder and
    broadcast when their size is proven small.
    """
    won = materialize(won.select(*KEY, "correction_id", "change_type", *VALUES), "winners")
    side = bounded_broadcast(won.select(*KEY))
    untouched = journal.select(*KEY, *VALUES).join(side, KEY, "left_anti").withColumn(
        "correction_id", F.lit(None).cast("bigint")
    )
    upserts = won.where(F.col("change_type") == "upsert").select(*MERGED_COLUMNS)
    return untouched.select(*MERGED_COLUMNS).unionByName(upserts)


def merge_corrections(journal: DataFrame, corrections: DataFrame) -> DataFrame:
    """The journal with every line's winning correction applied. Applying it twice changes nothing."""
    return apply_winners(journal, winners(corrections))


def journal_state_as_of(
    journal: DataFrame,
    corrections: DataFrame,
    as_of: dt.datetime = dt.datetime(2024, 9, 30, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The journal as it stood at ``as_of``: lines loaded by then, corrections made by then applied."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    instant = F.timestamp_micros(F.lit((as_of - epoch) // dt.timedelta(microseconds=1)))
    loaded = journal.where(F.col("loaded_at") <= instant)
    made = corrections.where(F.col("changed_at") <= instant)
    return merge_corrections(loaded, made)


# DuckDB SQL stating the same results, used as test oracles.
_USABLE_CTE_SQL = """
usable AS (
  SELECT *, lower(trim(change_type, ' ' || chr(9) || chr(10) || chr(13))) AS change
  FROM journal_corrections WHERE transaction_id IS NOT NULL
),
u AS (SELECT * FROM usable WHERE change IN ('upsert', 'delete')),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, line_number
                                 ORDER BY changed_at DESC, correction_id DESC) AS rn,
           count(*) OVER (PARTITION BY transaction_id, line_number) AS corrections
    FROM u) WHERE rn = 1
)"""

CORRECTIONS_LATEST_SQL = f"""WITH {_USABLE_CTE_SQL}
SELECT transaction_id, line_number, correction_id, change AS change_type, changed_at, corrections FROM w"""

CORRECTION_CONFLICTS_SQL = f"""WITH {_USABLE_CTE_SQL},
t AS (SELECT u.* FROM u JOIN (SELECT transaction_id, line_number, max(changed_at) AS m FROM u GROUP BY 1, 2) x
      ON u.transaction_id = x.transaction_id AND u.line_number = x.line_number AND u.changed_at = x.m)
SELECT transaction_id, line_number, max(changed_at) AS changed_at, count(*) AS tied,
       max(correction_id) AS winner_id, count(DISTINCT change) AS kinds
FROM t GROUP BY 1, 2 HAVING count(*) >= 2"""

CORRECTIONS_ORPHANS_SQL = """
SELECT correction_id, transaction_id, line_number,
       lower(trim(change_type, ' ' || chr(9) || chr(10) || chr(13))) AS change_type
FROM journal_corrections c
WHERE transaction_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM journal_entries j
  WHERE j.transaction_id = c.transaction_id AND j.line_number = c.line_number)"""

CORRECTIONS_MERGE_SQL = f"""WITH {_USABLE_CTE_SQL}
SELECT transaction_id, line_number, transaction_date, account_number, amount, description,
       CAST(NULL AS BIGINT) AS correction_id
FROM journal_entries j
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.transaction_id = j.transaction_id AND w.line_number = j.line_number)
UNION ALL
SELECT transaction_id, line_number, transaction_date, account_number, amount, description, correction_id
FROM w WHERE change = 'upsert'"""

JOURNAL_STATE_AS_OF_SQL = (
    "WITH journal_now AS (SELECT * FROM journal_entries WHERE loaded_at <= TIMESTAMPTZ '2024-09-30 00:00:00+00'),"
    " corrections_now AS (SELECT * FROM journal_corrections"
    " WHERE changed_at <= TIMESTAMPTZ '2024-09-30 00:00:00+00'), "
    + CORRECTIONS_MERGE_SQL.replace("WITH ", "", 1)
    .replace("FROM journal_entries j", "FROM journal_now j")
    .replace("FROM journal_corrections WHERE", "FROM corrections_now WHERE")
)

# Quality metrics over the corrected journal: the merge feeds the quality SQL.
CORRECTED_QUALITY_REPORT_SQL = (
    f"WITH journal_entries AS ({CORRECTIONS_MERGE_SQL}), {QUALITY_REPORT_SQL.strip()[len('WITH '):]}"
)
