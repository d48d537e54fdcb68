"""Extraction of the main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.block_labeller import BlockLabeller
from ledgerline.llm.html_blocks import blocks

# Pages whose words the training examples are written with.
SAMPLE_PAGES = 200
_FALLBACK_WORDS = "the a of and to in it is was for on with as at by from that this which one".split()


def train_labeller(pages: DataFrame, html_col: str = "html") -> BlockLabeller:
    """Train on made-up pages written with the words of at most ``SAMPLE_PAGES`` given ones.

    A hash of the page chooses them, so the same pages give the same model however they are stored.
    """
    hashed = pages.select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("hash")).where("html is not null")
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES)
    sample = hashed.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).collect()
    words = sorted({w for row in sample for b in blocks(row["html"]) for w in b.text.split() if w.isalpha()})
    return BlockLabeller(words or _FALLBACK_WORDS)


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The blocks of a page's main text, in order, one per line; empty if it has none or is null."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 1000):
                pages = [blocks(page.as_py() or "") for page in batch[start : start + 1000]]
                texts += ["\n".join(b.text for b, own in zip(p, labels, strict=True) if own) for p, labels in zip(pages, labeller.label(pages), strict=True)]
            yield pa.array(texts, pa.string())

    return extract(html)
