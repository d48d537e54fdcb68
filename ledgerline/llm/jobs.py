"""Every operator applied to its whole table, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import ByteBpe, encode_documents
from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.main_text import main_text, train_labeller
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicate_classes
from ledgerline.llm.ranked_search import search_documents
from ledgerline.llm.secret_scan import KINDS, common_words, listed, secret_spans
from ledgerline.llm.tables import read_table
from ledgerline.llm.top_products import top_products, whole_numbers
from ledgerline.llm.toxicity import held_out, toxicity, train_toxicity
from ledgerline.llm.vector_links import vector_groups


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    classes = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select(*(c for c in mix.columns if c != "copies"), (F.col("size") * F.col("copies")).alias("taken"), "copies")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokens = encode_documents(read_table(spark, tables_dir, "documents"), ByteBpe.load())
    return tokens.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", secret_spans(F.col("text"), common_words(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *map(count, KINDS[:-1]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "password")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count(KINDS[-1]),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), train_labeller(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate links and group of every vector, and whether it is the one to keep."""
    groups = vector_groups(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str, scale: int = 256, every: int = 50) -> DataFrame:
    """The vectors with the largest inner products for one in ``every`` vectors, by id."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), scale).alias("embedding"))
    return top_products(vectors.where(F.col("vec_id") % every == 0), vectors)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for the text of every benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
