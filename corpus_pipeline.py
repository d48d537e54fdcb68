"""From raw documents to token ids, in stages that each write a table for the next.

Every stage is a function of ``(spark, docs, tables_dir)``. It works on all the documents that the
stage before it kept, and all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import ByteBpe, encode_documents
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import BROADCAST_IDS, near_duplicate_classes
from ledgerline.llm.secret_scan import common_words, masked
from ledgerline.llm.tables import read_table, written
from ledgerline.llm.toxicity import toxicity, train_toxicity
from ledgerline.operators.joins import broadcast_if_bounded


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a classifier, trained on the labelled ones, does not find toxic."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = written(near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"), "duplicates")
    return docs.join(broadcast_if_bounded(others, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def mask_all_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep all documents, with their secrets masked."""
    return docs.withColumn("text", masked(F.col("text"), common_words(docs))).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source's words come near its target."""
    copies = written(mix_sources(docs).where("copies <> 1").select("doc_id", "copies").distinct(), "copies")
    rows = docs.join(broadcast_if_bounded(copies.withColumnRenamed("copies", "_copies"), BROADCAST_IDS), "doc_id", "left")
    times = F.coalesce("_copies", F.lit(1))
    return rows.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokens = encode_documents(docs, ByteBpe.load())
    return tokens.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_all_secrets),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
