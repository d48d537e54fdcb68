"""Toxicity scores from a convolutional classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.memory import release_memory
from ledgerline.llm.near_duplicates import BROADCAST_IDS
from ledgerline.llm.tables import written
from ledgerline.llm.text_cnn import BUCKET_BITS, TextCnn, features
from ledgerline.operators.joins import broadcast_if_bounded

# One labelled row in so many is kept from training to set the thresholds.
CALIBRATION_SHARE = 5
MIN_TO_CALIBRATE = 5
# Every round trains on all rows, about so many in a task, and ends with the mean of the tasks' networks.
ROUNDS = 3
TASK_TEXTS = 16_000
# Thresholds are multiples of 1 / CELLS_PER_UNIT, from -MAX_LOGIT to MAX_LOGIT.
CELLS_PER_UNIT, MAX_LOGIT = 100, 50
# Numbers that are added up in one go.
BLOCK = 16_384

# Frequent short words that tell a text's language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with are this",
    "de": "der die und das den mit von ist nicht ein eine für",
    "fr": "le la les des est une dans que pour qui sur pas",
    "es": "el los las que del una por con para su no como",
}


class ToxicityModel:
    """A classifier whose score is 0.5 at the threshold calibrated for the text's language.

    The language is told from the text itself; texts of no known language, and languages with too
    few labelled texts, use the threshold of all.
    """

    def __init__(self, network: TextCnn | None, constant: float = 0.5):
        self.word_language = np.zeros(1 << BUCKET_BITS, np.int8)
        for _, _, buckets, row in features(pa.array(FUNCTION_WORDS.values(), pa.string())):
            self.word_language[buckets[:, 0]] = row + 1
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)
        self.network = network
        self.constant = constant

    def _language(self, buckets: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        votes = np.bincount(
            row * len(self.thresholds) + self.word_language[buckets[:, 0]], minlength=n_rows * len(self.thresholds)
        ).reshape(n_rows, -1)
        votes[:, 0] = 0
        return votes.argmax(axis=1)

    def count_logits(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """How many texts of each language and label have log-odds in each cell."""
        counts = np.zeros((len(self.thresholds), 2, 2 * MAX_LOGIT * CELLS_PER_UNIT))
        for first, end, buckets, row, labels in _labelled_features(batches):
            cells = np.floor((self.network.logits(buckets, row, end - first) + MAX_LOGIT) * CELLS_PER_UNIT)
            cells = np.clip(cells, 0, counts.shape[2] - 1).astype(np.int64)
            np.add.at(counts, (self._language(buckets, row, end - first), labels, cells), 1)
        return counts.ravel()

    def calibrate(self, counts: np.ndarray) -> None:
        """Set the thresholds that tell the labels apart best, from the counts of ``count_logits``."""
        counts = counts.reshape(len(self.thresholds), 2, -1)
        tried = np.arange(counts.shape[2] + 1) / CELLS_PER_UNIT - MAX_LOGIT
        for language in range(len(self.thresholds)):
            own = counts[language] if language else counts.sum(axis=0)
            clean, toxic = np.pad(own.cumsum(axis=1), ((0, 0), (1, 0)))
            if min(toxic[-1], clean[-1]) < MIN_TO_CALIBRATE:
                self.thresholds[language] = self.thresholds[0]
                continue
            wrong = toxic / toxic[-1] + 1 - clean / clean[-1]
            best = tried[np.isclose(wrong, min(wrong))]
            self.thresholds[language] = best[np.abs(best).argmin()]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; null counts as empty."""
        if self.network is None:
            return np.full(len(texts), self.constant)
        out = [np.zeros(0)]
        for first, end, buckets, row in features(texts):
            logits = self.network.logits(buckets, row, end - first)
            logits = logits - self.thresholds[self._language(buckets, row, end - first)]
            out.append(1 / (1 + np.exp(-np.clip(logits, -50, 50))))
        return np.concatenate(out)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a fifth of all ids."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _labelled_features(batches: Iterator[pa.RecordBatch]):
    """The features of rows ``(text, toxic)``, a slice at a time, with the labels of its texts."""
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for first, end, buckets, row in features(batch["text"]):
            yield first, end, buckets, row, labels[first:end]


def _summed(
    rows: DataFrame,
    numbers: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    finish: Callable[[int, np.ndarray], np.ndarray] = lambda start, sums: sums,
    kind: type = np.float64,
) -> np.ndarray:
    """The sum of the arrays that ``numbers`` makes of the rows of every task.

    Before a stretch of sums goes to the driver, ``finish`` gets it with its start.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = numbers(batches).astype(np.float32)
        parts = [made[i : i + BLOCK].tobytes() for i in range(0, len(made), BLOCK)]
        task = np.full(len(parts), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(task, pa.int64()), pa.array(parts, pa.binary())], ["block", "task", "part"])
        release_memory()

    def add(table: pa.Table) -> pa.Table:
        # In the order of tasks, so that rounding is the same each time.
        total = sum(np.frombuffer(part.as_buffer(), np.float32).astype(np.float64) for part in table.sort_by("task")["part"])
        done = finish(table["block"][0].as_py() * BLOCK, total).astype(kind)
        return pa.table({"block": table["block"][:1], "total": pa.array([done.tobytes()], pa.binary())})

    parts = rows.mapInArrow(blocks, "block long, task long, part binary")
    totals = parts.groupBy("block").applyInArrow(add, "block long, total binary").toArrow()
    in_order = sorted(zip(totals["block"].to_pylist(), totals["total"], strict=True), key=lambda b: b[0])
    return np.concatenate([np.frombuffer(total.as_buffer(), kind) for _, total in in_order])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How many texts of each label hold each bucket."""
    seen = np.zeros((2, 1 << BUCKET_BITS))
    for _, _, buckets, row, labels in _labelled_features(batches):
        held = np.unique((row[:, None].astype(np.int64) << BUCKET_BITS) | buckets)
        np.add.at(seen, (labels[held >> BUCKET_BITS], held & ((1 << BUCKET_BITS) - 1)), 1)
    return seen.ravel()


def _train_round(network: TextCnn, rows: DataFrame, n_texts: int, label_weights: np.ndarray, passes: int) -> None:
    """Train a copy of the network in every task, and move the network by the mean change of the copies."""
    before = rows.sparkSession.sparkContext.broadcast(network.state())

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own, n_own = TextCnn(), 0
        own.load(before.value)
        for first, end, buckets, row, labels in _labelled_features(batches):
            texts = np.split(buckets, np.searchsorted(row, np.arange(1, end - first)))
            own.fit(texts, labels, label_weights=label_weights, passes=passes)
            n_own += end - first
        # Each task counts by its number of texts.
        return (own.state() - before.value) * n_own

    def moved(start: int, changes: np.ndarray) -> np.ndarray:
        return before.value[start : start + len(changes)] + changes / n_texts

    network.load(_summed(rows, learn, moved, np.float32))
    # Otherwise the driver would keep the networks of all rounds until its next full garbage collection.
    before.destroy()


def _trained(rows: DataFrame, totals: np.ndarray) -> TextCnn:
    """A network trained on all rows ``(text, toxic)``, of which ``totals`` have label 0 and 1."""
    network = TextCnn()
    network.start_from_odds(_summed(rows, _count_buckets).reshape(2, -1), totals)
    passes = int(np.clip(8_000 // totals.sum(), 1, 4))
    label_weights = (totals.sum() / (2 * totals)).astype(np.float32)
    for _ in range(ROUNDS):
        _train_round(network, rows.coalesce(ceil(totals.sum() / TASK_TEXTS)), int(totals.sum()), label_weights, passes)
        release_memory()
    network.squares = []
    return network


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents that are not held out.

    ``docs`` has columns doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are left out).
    One in ``CALIBRATION_SHARE`` of these documents sets the thresholds, all others train the network.
    Texts stay in Spark's tasks; only the network and counts of fixed size come to the driver. Without
    rows of both labels, every text gets the same low or high score.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").join(broadcast_if_bounded(known, BROADCAST_IDS), "doc_id")
    order = F.xxhash64("doc_id")
    rows = rows.withColumn("calibrates", F.pmod(order, F.lit(CALIBRATION_SHARE)) == 0)
    rows = written(rows.repartition("doc_id").sortWithinPartitions(order, "text").select("text", "toxic", "calibrates"), "labelled")
    counts = np.zeros((2, 2))
    for r in rows.groupBy("calibrates", "toxic").count().collect():
        counts[int(r.calibrates), r.toxic] = r["count"]
    if not counts.sum(axis=0).all():
        return ToxicityModel(None, float((counts[:, 1].sum() + 1) / (counts.sum() + 4)))
    if not counts[0].all():
        return ToxicityModel(_trained(rows.select("text", "toxic"), counts.sum(axis=0)))
    model = ToxicityModel(_trained(rows.where("NOT calibrates").select("text", "toxic"), counts[0]))
    model.calibrate(_summed(rows.where("calibrates").select("text", "toxic"), model.count_logits))
    release_memory()
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of a whole text, from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts), pa.float64())
        release_memory()

    return score(text)
