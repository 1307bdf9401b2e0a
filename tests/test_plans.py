"""Physical plans of every batch job: no Cartesian product, no row-at-a-time Python, top-n where a limit is the feature."""

import inspect

import pytest

from ledgerlift import jobs

WRITING = {
    "ledger_tables_load", "ledger_tables_load_if_absent", "journal_batch_append", "sql_query", "sql_statement", "sql_workflow",
    "transformed_csv_export", "journal_monthly_partition_write", "migration_run", "migration_restart",
}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING
)


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return the frames they would store, so that the plans are those of the computation."""
    monkeypatch.setattr(jobs, "materialize", lambda df, label: df)
    monkeypatch.setattr(jobs, "_with_csv", lambda df, file_name: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_root, name):
    # At sf0.001 the quality gate fails.
    folder = "sf0.01" if name in ("quality_report", "quality_report_text") else "sf0.001"
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/{folder}"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["balance_validation", "largest_unbalanced_transactions", "top_accounts_by_activity"])
def test_limits_are_top_n(spark, data_root, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


def test_journal_scan_is_pruned_and_chart_broadcast(spark, data_root):
    df = jobs.account_summary(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]
