"""Every stage of the corpus pipeline on a small folder of tables with odd rows, made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rep string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [None, "", "  ", "word", prose(60_000)]
    texts += [prose(60) + (" slurword nastyword" if i % 5 == 0 else "") for i in range(200)]
    texts += [texts[6], texts[6] + " more", "DB_PASSWORD=xK9$mQ2!vLr7 " + prose(30)]
    rows = [(i, t, None if i % 7 else "en", rng.choice(["a", "a", "b", None]), len(t) if t else None, "x") for i, t in enumerate(texts)]
    folder = new_run_dir(spark, "test-pipeline")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(5, 205)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_any_rows(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    again = docs.union(docs.limit(5))
    assert stage(spark, again, tables).columns == docs.columns
    assert stage(spark, docs.where("false"), tables).collect() == []


def test_decisions_of_each_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert clean.where("text LIKE '%slurword%'").count() <= 2 and clean.count() >= 165
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, tables).select("doc_id").collect()}
    # The null, the empty and the blank text: the first two are equal, the third has no word but differs.
    assert set(range(208)) - kept == {1, 205, 206}
    masked = corpus_pipeline.mask_all_secrets(spark, docs, tables).orderBy("doc_id").collect()
    assert masked[207].text.startswith("DB_PASSWORD=[secret] ") and masked[207].n_chars == len(masked[207].text)
    assert [r.text for r in masked[:207]] == [r.text for r in docs.orderBy("doc_id").limit(207).collect()]
    tokens = corpus_pipeline.tokenize(spark, docs, tables).orderBy("doc_id")
    assert tokens.count() == 208
    joined = tokens.join(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("original")), "doc_id")
    assert joined.where("text <> original OR n_tokens <> size(tokens)").count() == 0


def test_whole_pipeline(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == ["doc_id", "tokens", "n_tokens", "text"] and out.count() > 100
