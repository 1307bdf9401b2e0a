"""Audit helpers: scoring unusual journal lines and suggesting accounts for orphan lines.

``amount_anomaly_lines`` scores every journal line against the ledger's own
history:

* ``amount_z``: robust z-score of the amount within its account,
  |amount - median| / (1.4826 * MAD), both from Spark's quantile sketch per
  account (exact for accounts with fewer than 10,000 lines);
* flags: unreadable date, date outside the fiscal year, weekend posting,
  account missing from the chart, empty memo, a memo kind (the memo's
  leading letters, e.g. ``PO`` or ``INV``) rarely used on that account, and
  large round amounts.

``anomaly_score`` adds the z-score, on a logarithmic scale so that a large
amount never hides the flags, and the flag weights; auditors can sort by it. Per-account and per-(account, memo kind) statistics are
aggregated with partial aggregation and joined back, broadcast when their
size is proven small.

``orphan_account_suggestion`` learns, from valid lines, how often each memo
feature (memo kind, memo words, amount sign and magnitude) occurs with each
chart account. A line posted to an unknown account gets the account with the
largest log-odds: its base rate and the evidence of all the line's features,
smoothed so that accounts with few lines need clear evidence. Lines with equal features are
judged once, so the work grows with the number of different feature sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.dates import in_year, normalize_date
from ledgerlift.operators.journal import FISCAL_YEAR
from ledgerlift.operators.membership import materialize, small_side
from ledgerlift.schema import JOURNAL_COLUMNS
from ledgerlift.session import bounded_broadcast

SKETCH_ACCURACY = 10_000
RARE_MEMO_SHARE = 0.01
ROUND_AMOUNT = 1000
# Lines with the features of the whole ledger that are added to each account's own.
SMOOTHING = 10.0
# Pairs of a feature set and an account that one task weighs.
VOTES_PER_TASK = 1_000_000
# Flag weights added to the logarithm of the z-score.
WEIGHTS = {
    "unreadable_date": 3.0,
    "outside_year": 2.0,
    "weekend": 1.0,
    "unknown_account": 3.0,
    "empty_memo": 1.0,
    "rare_memo_kind": 2.0,
    "round_amount": 1.0,
}


def memo_kind(description: str = "description"):
    """Leading letters of the memo, upper-cased (``PO-442058 supplies`` gives ``PO``); empty when none."""
    return F.upper(F.regexp_extract(F.trim(F.col(description)), r"^([A-Za-z]+)", 1))


def amount_anomaly_lines(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Every journal line with its robust amount z-score, audit flags and total anomaly score."""
    lines = journal.select(
        *JOURNAL_COLUMNS,
        normalize_date("transaction_date").alias("txn_date"),
        memo_kind().alias("memo_kind"),
    )
    priced = lines.where(F.col("account_number").isNotNull() & F.col("amount").isNotNull())
    medians = priced.groupBy("account_number").agg(
        F.percentile_approx("amount", 0.5, SKETCH_ACCURACY).cast("double").alias("median_amount")
    )
    medians = small_side(medians, "medians")
    spread = (
        priced.join(medians, "account_number")
        .groupBy("account_number")
        .agg(
            F.percentile_approx(F.abs(F.col("amount").cast("double") - F.col("median_amount")), 0.5, SKETCH_ACCURACY)
            .alias("mad"),
            F.first("median_amount").alias("median_amount"),
        )
    )
    kinds = lines.where(F.col("account_number").isNotNull()).groupBy("account_number", "memo_kind").agg(
        F.count(F.lit(1)).alias("kind_lines")
    )
    per_account = lines.where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        F.count(F.lit(1)).alias("account_lines")
    )
    chart = bounded_broadcast(accounts.select("account_number").distinct().withColumn("_in_chart", F.lit(True)))

    scored = (
        lines.join(small_side(spread, "spread"), "account_number", "left")
        .join(small_side(kinds, "memo-kinds"), ["account_number", "memo_kind"], "left")
        .join(small_side(per_account, "account-lines"), "account_number", "left")
        .join(chart, "account_number", "left")
    )
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(0.01))
    amount_z = F.abs(F.col("amount").cast("double") - F.col("median_amount")) / scale
    day = F.dayofweek("txn_date")
    flags = {
        "unreadable_date": F.col("txn_date").isNull(),
        "outside_year": F.col("txn_date").isNotNull() & ~in_year(F.col("txn_date"), year),
        "weekend": day.isin(1, 7),
        "unknown_account": F.col("_in_chart").isNull(),
        "empty_memo": F.coalesce(F.trim(F.col("description")) == "", F.lit(True)),
        "rare_memo_kind": F.col("account_number").isNotNull()
        & (F.col("kind_lines") < F.col("account_lines") * F.lit(RARE_MEMO_SHARE)),
        "round_amount": (F.abs(F.col("amount")) >= ROUND_AMOUNT) & (F.col("amount") % 100 == 0),
    }
    flag_cols = [F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()]
    with_flags = scored.select(*JOURNAL_COLUMNS, "txn_date", amount_z.alias("amount_z"), *flag_cols)
    score = F.log2(1 + F.coalesce(F.col("amount_z"), F.lit(0.0)))
    for name, weight in WEIGHTS.items():
        score = score + F.when(F.col(name), F.lit(weight)).otherwise(F.lit(0.0))
    reasons = F.filter(
        F.array(*[F.when(F.col(name), F.lit(name)) for name in WEIGHTS]), lambda x: x.isNotNull()
    )
    return with_flags.select(
        "transaction_id",
        "line_number",
        "transaction_date",
        "account_number",
        "amount",
        "description",
        "batch_id",
        "loaded_at",
        F.round("amount_z", 4).alias("amount_z"),
        reasons.alias("flags"),
        F.round(score, 4).alias("anomaly_score"),
    )


def _features():
    """Features of a line in a fixed order: memo kind, memo words, amount sign and magnitude."""
    words = F.filter(
        F.split(F.lower(F.regexp_replace(F.coalesce(F.col("description"), F.lit("")), r"[^\p{L}]+", " ")), " "),
        lambda w: F.length(w) > 1,
    )
    sign = F.when(F.col("amount") > 0, F.lit("debit")).when(F.col("amount") < 0, F.lit("credit")).otherwise("zero")
    magnitude = F.floor(F.log10(F.greatest(F.abs(F.coalesce(F.col("amount"), F.lit(0))).cast("double"), F.lit(0.01))))
    feats = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
        F.array(
            F.concat(F.lit("k:"), F.coalesce(memo_kind(), F.lit(""))),
            F.concat(F.lit("s:"), sign),
            F.concat(F.lit("m:"), sign, F.lit(":"), magnitude.cast("string")),
        ),
    )
    return F.array_sort(F.array_distinct(feats))


def _argmax_account(score: str):
    """Aggregate picking the account with the largest ``score``, ties to the smaller number."""
    return F.max(F.struct(F.col(score).alias("v"), (-F.col("account_number")).alias("neg")))


def feature_counts(train: DataFrame) -> DataFrame:
    """Per feature and account: ``n`` lines with both, and ``feature_lines`` with the feature."""
    features = train.select("account_number", F.explode(_features()).alias("feature"))
    counts = materialize(features.groupBy("feature", "account_number").agg(F.count(F.lit(1)).alias("n")), "feature-counts")
    return counts.join(counts.groupBy("feature").agg(F.sum("n").alias("feature_lines")), "feature")


def majority_account(train: DataFrame):
    """The most frequent account of the training lines (smallest number on ties); None when empty."""
    row = (
        train.groupBy("account_number").agg(F.count(F.lit(1)).alias("n"))
        .agg(_argmax_account("n").alias("m"))
        .first()
    )
    return None if row is None or row["m"] is None else -row["m"]["neg"]


def suggest_accounts(train: DataFrame, lines: DataFrame) -> DataFrame:
    """For each row of ``lines`` (keyed by ``_row``): suggested account and its evidence.

    ``evidence`` is by how much the account's log-odds exceed those of the most
    frequent training account, which rows whose features point nowhere get.
    """
    total = train.count()
    accounts = small_side(train.groupBy("account_number").agg(F.count(F.lit(1)).alias("account_lines")), "account-lines")
    usual = F.lit(majority_account(train)).cast("bigint")
    # What a feature adds for an account that has it, over one that never does.
    weight = F.log1p(F.col("n") * F.lit(total) / (F.lit(SMOOTHING) * F.col("feature_lines")))
    vote = F.struct("account_number", weight.alias("weight"))
    model = small_side(feature_counts(train).groupBy("feature").agg(F.collect_list(vote).alias("votes")), "feature-votes")

    keyed = lines.select("_row", _features().alias("_features"))
    sets = materialize(keyed.select("_features").distinct().withColumn("_set", F.monotonically_increasing_id()), "feature-sets")
    known = sets.select("_set", F.explode("_features").alias("feature")).join(model.select("feature"), "feature")
    known = known.groupBy("_set").agg(F.collect_list("feature").alias("known"))
    # All accounts of a set are weighed in one task, which gets few enough sets to hold them.
    tasks = sets.count() * accounts.count() // VOTES_PER_TASK + 1
    dealt = sets.select("_set").join(known, "_set", "left").repartition(tasks, "_set")
    # The most frequent account is a candidate of every line; no feature has an empty name.
    features = F.concat(F.coalesce("known", F.array().cast("array<string>")), F.array(F.lit("")))
    met = dealt.select("_set", (F.size(features) - 1).alias("n_known"), F.explode(features).alias("feature")).join(model, "feature", "left")
    plain = F.array(F.struct(usual.alias("account_number"), F.lit(0.0).alias("weight")))
    votes = met.select("_set", "n_known", F.inline(F.coalesce("votes", plain)))
    odds = votes.groupBy("_set", "n_known", "account_number").agg(F.sum("weight").alias("weight")).join(accounts, "account_number", "left")
    unseen = F.col("n_known") * F.log1p(F.col("account_lines") / F.lit(SMOOTHING))
    odds = odds.withColumn("odds", F.col("weight") + F.coalesce(F.log("account_lines") - unseen, F.lit(0.0)))
    best = odds.groupBy("_set").agg(
        _argmax_account("odds").alias("b"), F.max(F.when(F.col("account_number") == usual, F.col("odds"))).alias("usual_odds")
    )
    return keyed.join(sets.join(best, "_set"), "_features").select(
        "_row",
        (-F.col("b.neg")).alias("suggested_account"),
        F.coalesce(F.col("b.v") - F.col("usual_odds"), F.lit(0.0)).alias("evidence"),
    )


def orphan_account_suggestion(journal: DataFrame, accounts: DataFrame, year: int = FISCAL_YEAR) -> DataFrame:
    """Lines posted to account numbers missing from the chart, with a suggested chart account."""
    numbers = bounded_broadcast(accounts.select("account_number").distinct())
    dated = journal.select(*JOURNAL_COLUMNS).withColumn("_d", normalize_date("transaction_date"))
    train = dated.where(in_year(F.col("_d"), year)).join(numbers, "account_number", "left_semi")
    # Orphan lines are keyed once and written to the shared folder, so their
    # keys stay fixed across the joins below.
    orphans = materialize(
        journal.where(F.col("account_number").isNotNull())
        .join(numbers, "account_number", "left_anti")
        .select(*JOURNAL_COLUMNS)
        .withColumn("_row", F.monotonically_increasing_id()),
        "orphans",
    )
    suggestions = suggest_accounts(train, orphans)
    return orphans.join(suggestions, "_row").select(
        "transaction_id", "line_number", "account_number", "amount", "description",
        "suggested_account", F.round("evidence", 4).alias("evidence"),
    )
