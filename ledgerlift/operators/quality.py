"""Quality metrics of a migration and the pass/fail gate.

Over the transformed lines R and the full set U of unbalanced transactions
(raw journal, no cap):

* ``total_records``   rows of R
* ``invalid_records`` rows flagged invalid
* ``valid_records``   rows flagged valid whose transaction is not in U
  (a NULL id is removed when the NULL group is unbalanced)
* ``invalid_pct``     100 * invalid / total
* ``passed``          invalid_pct <= threshold (equal passes)

Lines of unbalanced transactions do not raise ``invalid_pct``, so valid plus
invalid may be below the total. All metrics come from one global aggregate
whose single row is the only thing brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.balances import RAW_TOTALS_CTE_SQL, balance_validation, unbalanced_transactions
from ledgerlift.operators.journal import TRANSFORMED_CTE_SQL
from ledgerlift.operators.membership import exclude_ids, flag_ids
from ledgerlift.schema import CLEAN_COLUMNS, require_columns

THRESHOLD_PCT = 5.0
METRIC_COLUMNS = ["total_records", "valid_records", "invalid_records", "invalid_pct", "passed"]


class QualityGateError(ValueError):
    """Raised when the share of invalid lines is above the threshold."""


def exclusion_ids(journal: DataFrame, exclusion_limit: int | None = None) -> DataFrame:
    """Ids whose lines are left out of the valid count: all unbalanced ones, or the first n listed."""
    if exclusion_limit is None:
        return unbalanced_transactions(journal).select("transaction_id")
    return balance_validation(journal, exclusion_limit).select("transaction_id")


def quality_metrics(
    transformed: DataFrame,
    excluded_ids: DataFrame,
    threshold_pct: float = THRESHOLD_PCT,
    prepared: bool = False,
) -> DataFrame:
    """One-row metrics frame; no row when ``transformed`` is empty.

    ``excluded_ids`` holds ``transaction_id`` values, or an ``id_set`` of
    them when ``prepared``.
    """
    require_columns(transformed, ["transaction_id", "is_valid_transaction"], "transformed dataset")
    flagged = flag_ids(
        transformed.select("transaction_id", "is_valid_transaction"),
        excluded_ids,
        "transaction_id",
        "_excluded",
        null_safe=True,
        prepared=prepared,
    )
    valid = F.col("is_valid_transaction") == 1
    agg = flagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(valid & ~F.col("_excluded")).alias("valid_records"),
        F.count_if(F.col("is_valid_transaction") == 0).alias("invalid_records"),
    )
    pct = F.try_divide(F.col("invalid_records") * F.lit(100.0), F.col("total_records"))
    return agg.where(F.col("total_records") > 0).select(
        F.col("total_records").cast("bigint"),
        F.col("valid_records").cast("bigint"),
        F.col("invalid_records").cast("bigint"),
        pct.cast("double").alias("invalid_pct"),
        (pct <= F.lit(float(threshold_pct))).alias("passed"),
    )


def clean_lines(transformed: DataFrame, excluded_ids: DataFrame, prepared: bool = False) -> DataFrame:
    """Valid lines outside excluded transactions, without the validity flag."""
    valid = transformed.where(F.col("is_valid_transaction") == 1).select(*CLEAN_COLUMNS)
    return exclude_ids(valid, excluded_ids, "transaction_id", null_safe=True, prepared=prepared)


def gate_message(metrics_row, threshold_pct: float) -> str:
    """Why the gate failed, with the line counts behind the percentage."""
    return (
        f"{metrics_row['invalid_pct']:.2f}% invalid journal lines ({metrics_row['invalid_records']} of "
        f"{metrics_row['total_records']}); the limit is {threshold_pct}%"
    )


def enforce_gate(metrics_row, threshold_pct: float = THRESHOLD_PCT) -> None:
    """Raise ``QualityGateError`` when the collected metrics row did not pass."""
    if metrics_row is not None and not metrics_row["passed"]:
        raise QualityGateError(gate_message(metrics_row, threshold_pct))


# DuckDB SQL stating the same results, used as test oracles.

QUALITY_REPORT_SQL = f"""WITH {TRANSFORMED_CTE_SQL}, {RAW_TOTALS_CTE_SQL},
m AS (
  SELECT count(*) AS total_records,
         count(*) FILTER (WHERE is_valid_transaction = 1 AND NOT EXISTS (
            SELECT 1 FROM unbalanced u WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id
         )) AS valid_records,
         count(*) FILTER (WHERE is_valid_transaction = 0) AS invalid_records
  FROM transformed t
)
SELECT CAST(total_records AS BIGINT) AS total_records, CAST(valid_records AS BIGINT) AS valid_records,
       CAST(invalid_records AS BIGINT) AS invalid_records,
       100.0 * invalid_records / total_records AS invalid_pct,
       100.0 * invalid_records / total_records <= 5.0 AS passed
FROM m WHERE total_records > 0"""

CLEAN_LINES_SQL = f"""WITH {TRANSFORMED_CTE_SQL}, {RAW_TOTALS_CTE_SQL}
SELECT transaction_id, transaction_date, account_number, account_name, debit_amount, credit_amount
FROM transformed t
WHERE is_valid_transaction = 1 AND NOT EXISTS (
  SELECT 1 FROM unbalanced u WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id)"""
