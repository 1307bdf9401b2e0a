"""Each job against DuckDB SQL stating the same result, on the small and the odd tables."""

import pytest
from ledgerlift.operators import approx, journal, quality
from ledgerlift.sources.ledger import read_accounts, read_journal
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quality_metrics_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    j = read_journal(spark, path)
    metrics = quality.quality_metrics(journal.transform_journal(j, read_accounts(spark, path)), quality.exclusion_ids(j))
    assert_same_rows(metrics, path, quality.QUALITY_REPORT_SQL)
