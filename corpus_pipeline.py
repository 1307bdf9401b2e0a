"""From raw documents to packed training sequences, in four stages.

Toxic documents go, one document of each group of near copies stays, the
sources are mixed to their target weights, and what the mix takes is packed
into sequences of a fixed number of tokens. Each stage works on all that the
one before it kept, and its result is written to the shared folder before the
next one reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.mixing import cycled_weights, mix_sources
from ledgerlift.llm.ngram_join import similar_documents
from ledgerlift.llm.packing import pack_documents
from ledgerlift.llm.staging import Stage
from ledgerlift.llm.toxicity import fit_toxicity, held_out, score_toxicity

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the folder's labels holds for clean."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; texts without words all stay.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    keyed = Stage(spark, "near-duplicates").write(docs.withColumn("_key", F.monotonically_increasing_id()))
    groups = similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(first.alias("_key"))
    return keyed.join(kept, "_key", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, repeated as often as it takes them, in random order."""
    mixed = mix_sources(docs, cycled_weights(docs)).where("copies > 0")
    copies = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    # Copies of one document are sent apart, so that they rarely meet in one training sequence.
    return copies.repartition(F.xxhash64("doc_id", "_copy")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    stage = Stage(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES:
        docs = stage.write(apply(spark, docs, sf_dir))
    return docs
