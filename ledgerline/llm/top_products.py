"""Exact search for the vectors with the largest inner products.

An inner product is the product of two lengths and a cosine. Candidates are sorted by length and cut
into buckets. From the best products a query is sure to find follows how long a vector must be at
least, which rules out whole buckets, and in each remaining bucket how large the cosine must be. If
that local threshold is high, a coordinate of a fitting vector must lie close to the query's, and
sorted coordinates give the few vectors worth a product; if it is low, only length rules vectors out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.ordering import numbered
from ledgerline.llm.tables import written

BEST = 5
BUCKET_ROWS = 10_000
QUERY_ROWS = 5_000
# The longest vectors, whose products give every query its first threshold.
FIRST_ROWS = 2_000
# Local cosine from which coordinates rule out more vectors than lengths do, and how many of the
# query's largest coordinates are tried.
COORDINATE_COSINE = 0.3
COORDINATES = 4


def whole_numbers(vector: Column, scale: int) -> Column:
    """A vector with every component multiplied by ``scale`` and rounded down, which makes inner
    products exact; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _matrix(vectors: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """Equally long vectors as rows. Doubles hold all sums of products below 2**53 exactly."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if bound < 2**53 else a @ b


def _first_thresholds(first: list[tuple[int, list[int]]], k: int):
    """Per query, the ``k``-th best product with the longest vectors; null if there are fewer."""
    by_size: dict[int, tuple[list, list]] = {}
    for i, vector in first:
        ids, vectors = by_size.setdefault(len(vector), ([], []))
        ids.append(i)
        vectors.append(vector)
    known = {size: (np.array(ids), np.array(v, np.int64).reshape(len(ids), -1)) for size, (ids, v) in by_size.items()}

    @F.arrow_udf("bigint")
    def threshold(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        out = []
        for i, vector in zip(ids.to_pylist(), vectors, strict=True):
            others, matrix = known.get(len(vector), (np.zeros(0), None))
            scores = _products(matrix, vector.values.to_numpy())[others != i] if len(others) else others
            out.append(int(np.partition(scores, -k)[-k]) if len(scores) >= k else None)
        return pa.array(out, pa.int64())

    return threshold


class _Bucket:
    """Candidates of one bucket, longest first, with their directions' coordinates in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _coordinate(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        if axis not in self._sorted:
            order = np.argsort(self.units[:, axis])
            self._sorted[axis] = order, self.units[order, axis]
        return self._sorted[axis]

    def worth_a_product(self, query: np.ndarray, length: float, least: int | None) -> np.ndarray | slice:
        """Positions of all vectors whose product with the query may reach ``least``."""
        if least is None or least <= 0 or not len(self.ids):
            return slice(None)
        cosine = least / (length * self.lengths[0]) if length * self.lengths[0] > 0 else 2.0
        if cosine > 1 + 1e-9:
            return slice(0, 0)
        if cosine < COORDINATE_COSINE:
            return slice(0, int(np.searchsorted(-self.lengths, -(least / length) * (1 - 1e-9), "right")))
        # The angles to an axis of two close directions differ by their own angle at most.
        unit, angle = query / length, np.arccos(min(cosine, 1.0)) + 1e-7
        spans = []
        for axis in np.argsort(-np.abs(unit))[:COORDINATES]:
            to_axis = np.arccos(np.clip(unit[axis], -1, 1))
            low, high = np.cos(min(np.pi, to_axis + angle)) - 1e-9, np.cos(max(0.0, to_axis - angle)) + 1e-9
            order, values = self._coordinate(int(axis))
            spans.append((order, *np.searchsorted(values, (low, high))))
        order, start, end = min(spans, key=lambda s: s[2] - s[1])
        return order[start:end]


def _best_in_bucket(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best products of each query with a bucket, of those that reach its threshold."""
    is_query = rows["is_query"].to_numpy()
    ids, lengths = rows["id"].to_numpy(), rows["length"].to_numpy()
    vectors = _matrix(rows["vector"], len(rows))
    bucket = _Bucket(ids[~is_query], vectors[~is_query], lengths[~is_query])
    out = []
    for at in np.flatnonzero(is_query):
        least = rows["least"][int(at)].as_py()
        near = bucket.worth_a_product(vectors[at], lengths[at], least)
        scores, others = _products(bucket.vectors[near], vectors[at]), bucket.ids[near]
        fits = others != ids[at]
        if least is not None:
            fits &= scores >= least
        scores, others = scores[fits], others[fits]
        top = np.lexsort((others, -scores))[:k]
        out.append((np.full(len(top), ids[at]), others[top], scores[top]))
    columns = map(np.concatenate, zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])


def top_products(queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = BEST) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, its own id left out.

    Both tables hold whole-number vectors. Returns ``(query_id, rank, id, score)``; equal products rank
    by ascending id, and a query has fewer rows if there are fewer other vectors. Null vectors take no
    part; vectors of different size do not meet; products must fit a bigint. Repeated rows of a query
    count once, repeated candidates as often as they occur. Other columns are ignored.

    Buckets of candidates and blocks of queries meet in tasks of bounded size, and only where the
    bucket holds vectors long enough for the block.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    read = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("vector is not null").withColumn("length", length)
    size = F.size("vector").alias("size")

    def in_blocks(rows: DataFrame, longest_first: str, n: int, label: str) -> DataFrame:
        placed = numbered(rows.select("*", size, (-F.col(longest_first)).alias("turn")), ["size"], ["turn", "id"], *rows.columns)
        return placed.withColumn(label, F.floor((F.col("position") - 1) / n)).drop("position")

    candidates = in_blocks(read(vectors), "length", BUCKET_ROWS, "bucket")
    first = [(r.id, r.vector) for r in candidates.orderBy(F.desc("length"), "id").limit(FIRST_ROWS).select("id", "vector").collect()]
    asked = read(queries).dropDuplicates(["id"]).withColumn("least", _first_thresholds(first, k)(F.col("id"), F.col("vector")))
    # How long a vector must be for a product that counts.
    needed = F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.col("length") * (1 - 1e-9)).otherwise(0.0)
    asked = in_blocks(asked.withColumn("needed", needed), "needed", QUERY_ROWS, "block")
    buckets = candidates.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    blocks = asked.groupBy("size", "block").agg(F.min("needed").alias("needed"))
    pairs = written(blocks.join(buckets, "size").where("longest >= needed").select("size", "block", "bucket"), "pairs")
    sides = [
        side.join(pairs, ["size", key]).select("size", "block", "bucket", "id", "vector", "length", least.cast("long").alias("least"), F.lit(is_query).alias("is_query"))
        for side, key, least, is_query in ((candidates, "bucket", F.lit(None), False), (asked, "block", F.col("least"), True))
    ]
    found = sides[0].union(sides[1]).groupBy("size", "block", "bucket").applyInArrow(lambda rows: _best_in_bucket(rows, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
