"""A training corpus from raw documents, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents
that contain benchmark items go, secrets are replaced in the text, and what is
left is packed into token sequences.  Each stage reads the table that the one
before it wrote.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/packed")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.common import Staging
from pumpline.llm.decontaminate import find_benchmark_items
from pumpline.llm.jaccard_join import near_duplicate_groups
from pumpline.llm.packing import pack_documents
from pumpline.llm.secret_scan import scan_secrets
from pumpline.llm.toxicity import score_toxicity
from pumpline.tables import read_table


def _marked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``document`` with a key that is never null and tells texts of one ``doc_id`` apart."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.xxhash64("doc_id", "text").alias("_mark"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``_mark`` is in ``rejected``, which is stored so that its size is known to the join."""
    stored = Staging(docs.sparkSession, "rejected").store(rejected.select("_mark").distinct(), "marks")
    return docs.join(stored, "_mark", "left_anti")


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are predicted to be toxic; null and empty texts stay."""
    docs = _marked(docs)
    scores = score_toxicity(docs, read_table(spark, tables, "labels"), keep=["_mark"])
    return _without(docs, scores.where("predicted = 1")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of least ``doc_id`` of each group; texts without words stay, repeated rows leave one."""
    docs = _marked(docs)
    groups = near_duplicate_groups(docs.select(F.col("_mark").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_mark"), F.col("component_id").alias("group"))
    members = docs.select("_mark", "doc_id").join(groups, "_mark")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_mark")).alias("first"))
    kept = _without(docs, members.join(first, "group").where(F.col("_mark") != F.col("first._mark")))
    repeated = Staging(spark, "repeated").store(
        docs.groupBy("_mark").count().where("count > 1").select("_mark"), "marks")
    return (kept.join(repeated, "_mark", "left_anti")
            .unionByName(kept.join(repeated, "_mark", "left_semi").dropDuplicates(["_mark"])).select("document.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _marked(docs)
    leaks = find_benchmark_items(docs.select(F.col("_mark").alias("doc_id"), "text"),
                                 read_table(spark, tables, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias("_mark"))).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, and ``n_chars``, if there, follows its text."""
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    scanned = scan_secrets(packed, keep=["document"])
    replaced = scanned.withColumn("document", F.col("document").withField("text", F.col("clean_text")))
    if "n_chars" in docs.columns:
        length = F.when(F.col("spans") == "", F.col("document.n_chars")).otherwise(F.char_length("clean_text").cast("long"))
        replaced = replaced.withColumn("document", F.col("document").withField("n_chars", length))
    return replaced.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the texts into sequences of 2,048 tokens, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again by the next stage."""
    staging, docs = Staging(spark, "corpus"), read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.store(stage(spark, docs, tables), f"stage-{number}")
    return docs
