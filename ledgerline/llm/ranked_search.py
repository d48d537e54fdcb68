"""Ranked lexical search: the best documents for each of a set of short texts.

Scores grow with a term's rarity and its share of a document (a variant of BM25 in whole numbers).
The lists of documents of rare terms are short: their scores are summed first, term by term, into
accumulators. The accumulators then act as one more list, with a known highest score, beside the
long lists of frequent terms. Documents are scored block by block, each against all lists before the
next block begins. Lists that together cannot lift a document into the best ``k`` are not walked
through; they are only looked up for documents that stand in another list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written

BEST = 20
# A term's list is short if it holds at most this share of the documents.
SHORT_SHARE = 0.01
# Searched texts go to the tasks in batches that hold about so many terms.
BATCH_TERMS = 200_000
SLICE_BYTES = 1 << 20

# Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z is lower-cased.
# In UTF-8, all bytes of the latter are 128 or more, so a table of bytes does both.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a slice of bounded size at a time."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


@dataclass(frozen=True)
class _Search:
    """Searched texts as (id, term numbers, how often each occurs), and what scores depend on."""

    items: list[tuple[int, np.ndarray, np.ndarray]]
    weight: np.ndarray
    short: np.ndarray
    documents: int
    terms: int
    k: int
    least: np.ndarray

    def only_short(self) -> _Search:
        kept = [(i, terms[self.short[terms]], times[self.short[terms]]) for i, terms, times in self.items]
        return replace(self, items=kept)


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]):
    """(id, text) to (id, number of terms, the searched terms it holds, how often each occurs)."""
    for batch in batches:
        lengths, terms, times, offsets = [], [], [], [0]
        for text in batch.column(1).cast(pa.large_binary()):
            length, found = 0, Counter()
            for words in _terms(text.as_py() or b""):
                length += len(words)
                found.update(filter(numbers.__contains__, words))
            lengths.append(length)
            terms.extend(map(numbers.__getitem__, found))
            times.extend(found.values())
            offsets.append(len(terms))
        listed = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *listed], ["id", "length", "terms", "times"])


def _best_of_block(lists: list[tuple[np.ndarray, np.ndarray]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score ``least`` or more over all lists ``(documents, scores)``, with their scores."""
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: x[1].max())
    reach = np.cumsum([scores.max() for _, scores in lists], dtype=np.int64)
    # Documents that stand only in the lists before this one cannot score enough.
    first = int(np.searchsorted(reach, least))
    if first == len(lists):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    documents, place = np.unique(np.concatenate([d for d, _ in lists[first:]]), return_inverse=True)
    total = np.zeros(len(documents), np.int64)
    np.add.at(total, place, np.concatenate([s for _, s in lists[first:]]))
    for i in reversed(range(first)):
        able = total + reach[i] >= least
        documents, total = documents[able], total[able]
        held, scores = lists[i]
        at = np.minimum(np.searchsorted(held, documents), len(held) - 1)
        total += np.where(held[at] == documents, scores[at], 0)
    enough = total >= least
    return documents[enough], total[enough]


def _walk(batches: Iterator[pa.RecordBatch], search: _Search):
    """Counted documents to (item, id, score): the best of each block of documents."""
    least = search.least.copy()
    best = [np.zeros(0, np.int64) for _ in search.items]
    for batch in batches:
        ids = batch.column(0).to_numpy()
        term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        document = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
        norm = 75 + 25 * batch.column(1).to_numpy() * search.documents // max(search.terms, 1)
        score = search.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[document]))
        order = np.argsort(term, kind="stable")
        document, score = document[order], score[order]
        border = np.searchsorted(term[order], np.arange(len(search.weight) + 1))
        out = []
        for item, (_, terms, repeats) in enumerate(search.items):
            summed, lists = np.zeros(len(ids), np.int64), []
            for t, r in zip(terms, repeats, strict=True):
                own = slice(border[t], border[t + 1])
                if search.short[t]:
                    summed[document[own]] += r * score[own]
                else:
                    lists.append((document[own], r * score[own]))
            held = np.flatnonzero(summed)
            found, total = _best_of_block([(held, summed[held]), *lists], int(least[item]))
            top = np.lexsort((ids[found], -total))[: search.k]
            out.append((np.full(len(top), item), ids[found[top]], total[top]))
            best[item] = np.sort(np.concatenate((best[item], total[top])))[-search.k :]
            if len(best[item]) == search.k:
                least[item] = max(least[item], best[item][0])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out, strict=True)], ["item", "id", "score"])


def _batches(items: DataFrame, batch_terms: int) -> Iterator[list[tuple[int, Counter]]]:
    """Searched texts with the terms they hold, in batches of about ``batch_terms`` terms."""
    batch, size = [], 0
    for row in items.toLocalIterator():
        found = Counter(word for words in _terms((row["text"] or "").encode()) for word in words)
        if not found:
            continue
        batch.append((row["id"], found))
        size += len(found)
        if size >= batch_terms:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _search(docs: DataFrame, batch: list[tuple[int, Counter]], k: int, short_share: float) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(found for _, found in batch))))}
    columns = "id long, length long, terms array<int>, times array<int>"
    counted = written(docs.mapInArrow(partial(_count, numbers=numbers), columns), "terms")
    documents, terms = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    search = _Search(
        items=[(i, np.array([numbers[t] for t in found]), np.array(list(found.values()))) for i, found in batch],
        weight=np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64),
        short=holders <= short_share * documents,
        documents=documents,
        terms=terms,
        k=k,
        least=np.ones(len(batch), np.int64),
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))

    def best(search: _Search) -> DataFrame:
        return counted.mapInArrow(partial(_walk, search=search), "item long, id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)

    # The k-th best sum over short lists alone: the k-th best score is no lower.
    for item, score in best(search.only_short()).where(F.col("rank") == k).select("item", "score").collect():
        search.least[item] = score
    named = docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(batch)], "item long, item_id long")
    return best(search).join(F.broadcast(named), "item").select("item_id", "rank", "id", "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    k: int = BEST,
    short_share: float = SHORT_SHARE,
    batch_terms: int = BATCH_TERMS,
) -> DataFrame:
    """The ``k`` best documents for the text of every item, as ``(item, rank, id, score)``.

    Only scores above 0 count, so an item may have fewer than ``k``, or none, as items without any
    term do. Equal scores rank by ascending id. A null text has no terms. Repeated rows of ``items``
    count once; each row of ``docs`` is a document of its own, also a repeated one. Other columns
    are ignored. Every document's terms are counted where its text is read, and only the counts of
    terms that are searched for are kept; nothing is shuffled but the best of each block.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    searched = items.select(F.col(item_col).alias("id"), F.col(text_col).alias("text")).distinct()
    found = [_search(texts, batch, k, short_share) for batch in _batches(searched, batch_terms)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, id long, score long")
    return reduce(DataFrame.union, found or [empty]).toDF(item_col, "rank", id_col, "score")
