"""Approximate statistics, sampling, name variants and components against brute force."""

import math
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from ledgerlift import jobs
from ledgerlift.operators import approx, graph
from ledgerlift.operators.chart import canonical_name_text


@pytest.fixture(scope="module")
def journal_rows(data_root):
    con = duckdb.connect()
    return con.execute(
        f"SELECT transaction_id, account_number, amount FROM read_parquet('{data_root}/sf0.01/journal_entries.parquet')"
    ).fetchall()


def test_distinct_transactions_estimate(spark, data_root, journal_rows):
    exact = defaultdict(set)
    lines = defaultdict(int)
    for t, a, _ in journal_rows:
        if t is not None and a is not None:
            exact[a].add(t)
            lines[a] += 1
    got = {r.account_number: r for r in jobs.approx_distinct_transactions_per_account(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(exact)
    for a, ids in exact.items():
        n = len(ids)
        assert got[a].lines == lines[a]
        if n < 100:
            assert got[a].est_transactions == n
        else:
            assert abs(got[a].est_transactions - n) <= 0.05 * n


def test_amount_quantiles_rank_bounds(spark, data_root, journal_rows):
    amounts = defaultdict(list)
    for _, a, m in journal_rows:
        if a is not None and m is not None:
            amounts[a].append(m)
    got = jobs.approx_amount_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert {r.account_number for r in got} == set(amounts)
    for r in got:
        vals = sorted(amounts[r.account_number])
        n = len(vals)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v) / n
            at_or_below = sum(1 for x in vals if x <= v) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_accounts_bounds(spark, data_root, journal_rows):
    counts = defaultdict(int)
    for _, a, _ in journal_rows:
        counts[a] += 1
    total = len(journal_rows)
    got = {r.account_number: r.est_lines for r in jobs.approx_heavy_accounts(spark, f"{data_root}/sf0.01").collect()}
    for a, c in counts.items():
        if c / total >= 0.01:
            assert a in got
        if c / total < 0.009:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * total


def test_transaction_sample_is_whole_and_reproducible(spark, data_root, journal_rows):
    from ledgerlift.sources.ledger import read_journal

    j = read_journal(spark, f"{data_root}/sf0.01")
    s1 = approx.transaction_sample(j, 0.1, seed=7)
    s2 = approx.transaction_sample(j, 0.1, seed=7)
    r1 = sorted(map(tuple, s1.collect()), key=repr)
    assert r1 == sorted(map(tuple, s2.collect()), key=repr)
    chosen = {r[0] for r in r1}
    per_txn = defaultdict(int)
    for t, _, _ in journal_rows:
        if t is not None:
            per_txn[t] += 1
    assert len(r1) == sum(per_txn[t] for t in chosen)
    n = len(per_txn)
    assert abs(len(chosen) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def _components(journal_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_txn = defaultdict(set)
    for t, a, _ in journal_rows:
        if t is not None and a is not None:
            by_txn[t].add(a)
            parent.setdefault(a, a)
    for accts in by_txn.values():
        accts = sorted(accts)
        for b in accts[1:]:
            ra, rb = find(accts[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def test_account_link_components(spark, data_root, journal_rows):
    want = _components(journal_rows)
    got = {r.account_number: (r.component, r.component_size) for r in jobs.account_link_components(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 41)] + [(100,)], "node bigint")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "u bigint, v bigint")
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100}


def test_name_variants(spark, data_root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT account_number, account_name FROM read_parquet('{data_root}/odd/accounts.parquet')").fetchall()
    names = defaultdict(set)
    numbers = defaultdict(set)
    for n, name in rows:
        if name is not None:
            c = canonical_name_text(name)
            names[c].add(name)
            numbers[c].add(n)
    want = {c: (len(v), len(numbers[c])) for c, v in names.items() if len(v) >= 2}
    got = {r.canonical_name: (r.variants, r.account_numbers) for r in jobs.account_name_variants(spark, f"{data_root}/odd").collect()}
    assert got == want


def test_canonical_name_rules():
    assert canonical_name_text("  Straße \t Bank ") == "strasse bank"
    assert canonical_name_text(unicodedata.normalize("NFD", "Café")) == "café"
