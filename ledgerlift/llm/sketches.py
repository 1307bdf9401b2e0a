"""Bottom-k fingerprints of documents: the k smallest hashes of their shingles.

A shingle is five words in a row; a text with fewer words is one shingle.
Sketches of parts merge into the sketch of the whole, and two sketches
estimate how alike two texts are, how much of one lies in the other, and how
many different shingles a text has. Everything runs on arrays inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.session import bounded_broadcast

SHINGLE_WORDS = 5
KEPT = 128
# Fewest documents handled together when each needs the one that follows it.
NEIGHBOURS = 1000
BLANKS = r"[\x20\x09-\x0D]+"


def with_sketch(docs: DataFrame, text: str, name: str, k: int = KEPT, n: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``name``: the ``k`` smallest shingle hashes of ``text``, ascending.

    Null and empty texts, and texts of white space alone, give an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
    hashed = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    at = F.sequence(F.lit(0), F.size("_words") - n)
    shingles = F.when(
        F.size("_words") >= n, F.transform(at, lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(n)]))
    ).when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn(name, F.slice(F.array_sort(F.array_distinct(shingles)), 1, k)).drop("_words")


def merged(a: Column, b: Column, k: int = KEPT) -> Column:
    """Sketch of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def merge_sketches(parts: DataFrame, keys: list[str], sketch: str, k: int = KEPT) -> DataFrame:
    """``keys`` and ``sketch``: one sketch per group of parts, however many parts a group has.

    Each task keeps only the ``k`` smallest hashes of a group before the
    shuffle. Groups whose sketches are all empty or null give no row.
    """
    hashes = parts.select(*keys, F.explode(sketch).alias("_hash")).distinct()
    order = Window.partitionBy(*keys).orderBy("_hash")
    least = hashes.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return least.groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias(sketch))


def resemblance(a: Column, b: Column, k: int = KEPT) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 when both are empty."""
    both = F.size(merged(a, b, k))
    shared = F.size(F.array_intersect(merged(a, b, k), F.array_intersect(a, b)))
    return F.when(both > 0, shared / both).otherwise(1.0)


def distinct_shingles(a: Column, k: int = KEPT) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = KEPT) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 when ``a`` is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), shared / distinct_shingles(a, k))).otherwise(1.0)


def as_text(sketch: Column) -> Column:
    """The sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def id_range(ids: DataFrame) -> Column:
    """Number of the range that ``doc_id`` lies in, ascending; ranges hold about equally many of ``ids``, null ids are -1."""
    most = 4 * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, ids.count() // NEIGHBOURS))
    bounds = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    below = F.filter(F.lit(bounds or []).cast("array<bigint>"), lambda bound: bound < F.col("doc_id"))
    return F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(below)).cast("long")


def with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``docs`` with ``next_<name>`` of the document that follows in descending ``doc_id``; the first follows the last.

    Rows are grouped by ranges of ids, and the first row of a range is copied
    to the range before it, so no task orders the whole table. Null ids come
    last; equal ids follow their text.
    """
    ids = docs.select("doc_id")
    group = id_range(ids)
    # One row per range of ids.
    ranges = ids.groupBy(group.alias("_range")).agg(F.max("doc_id").alias("_first"))
    order = Window.orderBy("_range")
    before = ranges.withColumn("_before", F.coalesce(F.lead("_range").over(order), F.min("_range").over(Window.partitionBy())))
    before = bounded_broadcast(before)

    rows = docs.withColumn("_range", group).join(before, "_range")
    first = F.col("doc_id").eqNullSafe(F.col("_first"))
    here = F.struct(F.col("_range").alias("at"), F.lit(0).alias("copy"))
    there = F.struct(F.col("_before").alias("at"), F.lit(1).alias("copy"))
    places = F.when(first, F.array(here, there)).otherwise(F.array(here))
    spread = rows.withColumn("_place", F.explode(places)).select(*docs.columns, "_place.at", "_place.copy")
    follow = Window.partitionBy("at").orderBy("copy", F.col("doc_id").desc_nulls_last(), "text")
    out = spread.select(*docs.columns, "copy", *[F.lead(c).over(follow).alias(f"next_{c}") for c in carried])
    return out.where("copy = 0").drop("copy")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each.

    The edited form ends with the beginning of the next document instead of
    its own last third, which shows how likeness falls with an edit.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    n_chars = F.length("text").cast("long")
    cut = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n_chars - cut).cast("int")), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.select("doc_id", n_chars.alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    pairs = with_sketch(pairs, "edited", "edited_sketch")
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
