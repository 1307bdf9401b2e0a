"""Sampling documents so that each source reaches a target share of words.

Targets are set by weight, never above ``MOST_COPIES`` times what a source
has; what a source cannot take is shared out again by weight. A document's
expected number of copies then has a whole part, which it gets for certain,
and a fraction, its chance of one copy more. Those extra copies are drawn by
Pareto order sampling (Rosén 1997): documents are ranked by their random odds
divided by their inclusion odds, and the first are taken until the source's
remaining words are used up, so the sample has a fixed size although chances
differ.

The cut in a source's ranking is found from word totals of ``RANKS`` slices
of it, then in the one slice where the total is crossed, so no source is ever
sorted as a whole. One last document closes the gap that the cut leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.llm.staging import Stage
from ledgerlift.session import bounded_broadcast

MOST_COPIES = 3
RANKS = 4096
SEED = 20240229
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_level(parts: DataFrame, by: list[str], total: Column) -> DataFrame:
    """``parts`` with the ``level`` of their group ``by`` at which they take ``total`` together.

    A part takes ``least(room, level * weight)``; parts have ``room`` and a
    ``weight`` above 0. Where ``total`` exceeds all room, the level is infinite.
    """
    order = Window.partitionBy(*by).orderBy(F.col("room") / F.col("weight"), "weight")
    full = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    trial = parts.withColumn("_level", (total - F.coalesce(full, F.lit(0.0))) / sharing)
    # Of the levels that leave their own part below its room, the first one holds, which is the highest.
    holds = F.when(F.col("_level") <= F.col("room") / F.col("weight"), F.col("_level"))
    level = F.coalesce(F.max(holds).over(Window.partitionBy(*by)), F.lit(float("inf")))
    return trial.withColumn("level", level).drop("_level")


def _same_source(left: str, right: str = "source") -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = SEED, preference: Column | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each.

    ``weights`` has one row per ``source`` (null allowed) with a ``weight``
    above 0; documents of other sources get no copies. ``preference``, above
    0, makes some documents of a source likelier than others; it counts in
    steps of a sixteenth of a doubling. Null texts have size 0. Repeated rows
    are drawn together; documents without an id are told apart by their text. Equal tables give equal mixes. Columns with the new
    names are replaced.
    """
    stage = Stage(docs.sparkSession, "mixing")
    docs = docs.drop("size", "source_size", "target", "copies")
    liking = F.lit(1.0) if preference is None else F.pow(F.lit(2.0), F.round(F.log2(preference) * 16) / 16)
    nameless = F.when(F.col("doc_id").isNull(), F.col("text"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size", nameless), 11) + 0.5) / float(1 << 53)
    sized = docs.withColumn("size", n_words(F.col("text")))
    # The documents' own columns travel as one, so that none clashes with those of the draw.
    sized = sized.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "source", "size", draw.alias("_draw"), liking.alias("_liking"))
    rows = stage.write(sized.select("source", "size", "_liking", "_draw"))

    plan = bounded_broadcast(stage.write(_plan(rows, weights)))
    cuts = bounded_broadcast(stage.write(_cuts(_ranked(rows, plan))))
    extra = (F.col("_rank") <= F.col("cut")) | ((F.col("_rank") == F.col("last_rank")) & (F.col("size") == F.col("last_size")))
    drawn = _ranked(sized, plan).join(cuts, _same_source("_cut"), "left")
    copies = F.coalesce(F.col("_sure") + F.when(extra, 1).otherwise(0), F.lit(0))
    return drawn.select("_doc.*", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _plan(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per source: its words, its target and the level that gives documents their expected copies."""
    classes = rows.groupBy("source", "_liking").agg(F.sum("size").alias("n"))
    sources = classes.groupBy(F.col("source").alias("_of")).agg(F.sum("n").alias("source_size"))
    sources = sources.join(weights, _same_source("_of")).select("_of", "source_size", "weight")
    room = sources.withColumn("room", F.col("source_size") * float(MOST_COPIES))
    shared = with_level(room, [], F.sum("source_size").over(Window.partitionBy()))
    target = F.least("room", F.col("level") * F.col("weight")).alias("target")
    classes = classes.join(shared.select("_of", "source_size", target), _same_source("_of")).where("n > 0").select(
        "_of", "source_size", "target", (F.col("n") * float(MOST_COPIES)).alias("room"), (F.col("n") * F.col("_liking")).alias("weight")
    )
    return with_level(classes, ["_of"], F.col("target")).groupBy("_of", "source_size", "target").agg(F.max("level").alias("_level"))


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their certain copies and, where a fraction remains, their rank from 0 to 1 in the draw."""
    copies = F.least(F.lit(float(MOST_COPIES)), F.col("_level") * F.col("_liking"))
    sure = F.floor(copies)
    chance = copies - sure
    odds = F.col("_draw") / (1 - F.col("_draw")) * (1 - chance) / F.when(chance > 0, chance)
    return rows.join(plan, _same_source("_of"), "left").withColumns({"_sure": sure, "_rank": odds / (1 + odds)})


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source: the rank up to which documents get one copy more, and the document that closes the gap."""
    ranked = ranked.where("_of IS NOT NULL OR source IS NULL").withColumn("slice", F.floor(F.col("_rank") * RANKS))
    slices = ranked.groupBy("source", "target", "slice").agg(F.sum("size").alias("n"), F.sum(F.col("size") * F.col("_sure")).alias("sure"))
    of = Window.partitionBy("source")
    left = F.col("target") - F.sum("sure").over(of)
    drawn = F.when(F.col("slice").isNotNull(), F.col("n")).otherwise(0)
    before = F.coalesce(F.sum(drawn).over(of.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The slice in which what is left of the target runs out.
    crossed = slices.select("source", "slice", "n", left.alias("left"), before.alias("before")).where(
        "slice IS NOT NULL AND before <= left AND before + n > left"
    ).select(F.col("source").alias("_cut"), "left", "before", F.col("slice").alias("at"))
    later = ranked.select("source", "size", "_rank", "slice").join(
        bounded_broadcast(crossed), _same_source("source", "_cut") & (F.col("slice") >= F.col("at"))
    )
    up_to = Window.partitionBy("_cut").orderBy("_rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = later.where("slice = at").withColumn("reached", F.col("before") + F.sum("size").over(up_to))
    fits = F.col("reached") <= F.col("left")
    cuts = reached.groupBy("_cut", "left", "before", "at").agg(
        F.max(F.when(fits, F.col("_rank"))).alias("rank"), F.max(F.when(fits, F.col("reached"))).alias("reached")
    ).select(
        "_cut", F.coalesce("rank", F.col("at") / float(RANKS) - 1e-12).alias("cut"), (F.col("left") - F.coalesce("reached", "before")).alias("gap")
    )
    # Of the documents behind the cut, the one whose size is nearest to what is still missing.
    missing = cuts.select(F.col("_cut").alias("_last"), "cut", "gap")
    miss = F.abs(F.col("size") - F.col("gap"))
    behind = later.join(bounded_broadcast(missing), _same_source("_cut", "_last") & (F.col("_rank") > F.col("cut")))
    closing = behind.where(miss < F.col("gap")).groupBy("_last").agg(F.min(F.struct(miss.alias("miss"), "_rank", "size")).alias("best"))
    closing = closing.select("_last", F.col("best._rank").alias("last_rank"), F.col("best.size").alias("last_size"))
    return cuts.join(closing, _same_source("_cut", "_last"), "left").select("_cut", "cut", "last_rank", "last_size")


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for all sources of ``docs``: in code-point order, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies"
    )
