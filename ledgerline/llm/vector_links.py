"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length with a cosine of at least c are at most sqrt(2 - 2c) apart; that distance is
the width of a grid over the leading principal axes. Sorted by their grid cells, close vectors
mostly stand close together. The sorted sequence is cut into blocks; blocks whose bounding boxes are
too far apart are never compared, and two blocks that are compared are halved again and again, so
that halves too far apart drop out before any cosine is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.ordering import numbered
from ledgerline.llm.tables import written

MIN_COSINE = 0.98
AXES = 6
BLOCK_ROWS = 2_000
LEAF_ROWS = 250
# Vectors that the principal axes are taken from. They steer the order, not the result.
SAMPLE_ROWS = 10_000
# What rounding can add to a distance between grid positions.
ROUNDING = 1e-7


def principal_axes(vectors: DataFrame, axes: int = AXES) -> np.ndarray:
    """Leading principal axes of a sample of unit vectors, as rows."""
    rows = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("unit").toPandas()["unit"]
    sample: dict[int, list] = {}
    for unit in rows:
        sample.setdefault(len(unit), []).append(unit)
    if not sample:
        return np.zeros((0, 0))
    matrix = np.array(max(sample.values(), key=len))
    return np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)[2][:axes]


def _dot(a: Column, axis: np.ndarray) -> Column:
    return F.aggregate(F.zip_with(a, F.array(*map(F.lit, axis.tolist())), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))


def _beside(along: Column) -> Column:
    """Length of the part of a unit vector that its principal axes leave out. Lengths of two vectors'
    parts never differ by more than the parts are apart, so it serves as one more axis."""
    return F.sqrt(F.greatest(F.lit(0.0), 1.0 - F.aggregate(along, F.lit(0.0), lambda s, x: s + x * x)))


def _too_far(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the bounding boxes of two groups of grid positions are more than ``reach`` apart."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return bool(gap @ gap > reach * reach)


def _links(a: slice, b: slice, place: np.ndarray, unit: np.ndarray, cosine: float, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions at or above the cosine, from two intervals of a sorted sequence. For an
    interval with itself, each pair appears both ways."""
    if a != b and _too_far(place[a], place[b], reach):
        return
    if max(a.stop - a.start, b.stop - b.start) <= LEAF_ROWS:
        x, y = np.nonzero(unit[a] @ unit[b].T >= cosine)
        yield x + a.start, y + b.start
        return
    for half_a in _halves(a):
        for half_b in _halves(b):
            yield from _links(half_a, half_b, place, unit, cosine, reach)


def _halves(part: slice) -> tuple[slice, ...]:
    middle = (part.start + part.stop) // 2
    return (slice(part.start, middle), slice(middle, part.stop)) if part.stop - part.start > 1 else (part,)


def _compare(rows: pd.DataFrame, cosine: float, reach: float) -> pd.DataFrame:
    """Links between two blocks (or within one): how many each vector has there, and one link per
    vector to the first vector of its group, which keeps groups together."""
    rows = rows.sort_values(["block", "position"], kind="stable")
    unit = np.frombuffer(b"".join(rows["packed"]), np.float64).reshape(len(rows), -1)
    place = np.array(rows["place"].tolist())
    copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
    border = int((rows["block"] == rows["block"].iloc[0]).sum())
    own = rows["first"].iloc[0] == rows["second"].iloc[0]
    a, b = slice(0, border), slice(0, border) if own else slice(border, len(rows))
    count, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in _links(a, b, place, unit, cosine, reach):
        differ = x != y
        x, y = x[differ], y[differ]
        np.add.at(count, x, copies[y])
        if not own:
            np.add.at(count, y, copies[x])
        # Within these pairs, most vectors of a group already share its first one.
        for i, j in zip(*(v[root[x] != root[y]] for v in (x, y)), strict=True):
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)
    linked = np.flatnonzero(count)
    return pd.DataFrame({"id": ids[linked], "links": count[linked], "to": ids[[find(i) for i in linked]] if len(linked) else ids[:0]})


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *, cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``cosine``, in double precision.

    Returns one row per input row: ``(id, n_links, component_id)``, with the number of other vectors
    linked directly and the smallest id that links lead to. Vectors that are null, empty, zero or
    hold null or non-finite components, and those with a null label, link with nothing. Vectors of
    different length never link. Equal vectors are compared once and counted as often as they occur.
    Other columns are ignored.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + ROUNDING
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("vector", F.abs))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & finite & (largest > 0)
    # Dividing by the largest component first keeps the squares within range.
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    units = (
        rows.where(usable)
        .withColumn("largest", largest)
        .withColumn("scaled", F.transform("vector", lambda x: x / F.col("largest") + 0.0))
        .withColumn("norm", norm)
        .select("id", "label", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))
    )
    units = written(units, "units")
    distinct = units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    axes = principal_axes(units)
    along = F.array(*(_dot(F.col("unit"), axis) for axis in axes)) if len(axes) else F.array(F.lit(0.0))
    cells = F.transform("place", lambda x: F.floor(x / reach))
    # Labels' vectors in the order of their cells, cut into blocks of even size.
    key = ["label", "label_size", "block"]
    placed = (
        distinct.withColumn("along", along)
        .withColumn("place", F.concat("along", F.array(_beside(F.col("along")))))
        .withColumn("cells", cells)
        .withColumn("label_size", F.size("unit"))
    )
    placed = numbered(placed, key[:2], ["cells", "id"], "id", "unit", "copies", "place")
    ordered = placed.withColumn("block", F.floor((F.col("position") - 1) / BLOCK_ROWS))
    spans = [F.struct(F.min(F.get("place", F.lit(k))).alias("low"), F.max(F.get("place", F.lit(k))).alias("high")) for k in range(max(1, len(axes)) + 1)]
    boxes = written(ordered.groupBy(*key).agg(F.array(*spans).alias("box")), "boxes")
    column = lambda s: F.explode(F.sequence(F.floor((s["low"] - reach) / (4 * reach)), F.floor(s["high"] / (4 * reach))))
    first, second = boxes.alias("a"), boxes.alias("b")
    near = F.forall(
        F.zip_with("a.box", "b.box", lambda x, y: (x["low"] - y["high"] <= reach) & (y["low"] - x["high"] <= reach)), lambda x: x
    )
    left = first.select("a.*", column(F.col("a.box")[0]).alias("column")).alias("a")
    right = second.select("b.*", column(F.col("b.box")[0]).alias("column")).alias("b")
    pairs = (
        left.join(right, ["label", "label_size", "column"])
        .where((F.col("a.block") <= F.col("b.block")) & near)
        .select("label", "label_size", F.col("a.block").alias("first"), F.col("b.block").alias("second"))
        .distinct()
    )
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    tasks = sides.join(_packed(ordered), key).groupBy("label", "label_size", "first", "second")
    found = written(tasks.applyInPandas(lambda rows: _compare(rows, cosine, reach), "id long, links long, to long"), "links")
    return _per_row(rows, units, distinct, found, id_col)


def _packed(ordered: DataFrame) -> DataFrame:
    """Vectors as bytes of doubles, which numpy reads without a copy per component."""

    @F.arrow_udf("binary")
    def packed(lists):
        import pyarrow as pa

        return pa.array([np.asarray(x.values.to_numpy(zero_copy_only=False), np.float64).tobytes() for x in lists], pa.binary())

    return ordered.select("label", "label_size", "block", "position", "id", "copies", "place", packed(F.col("unit")).alias("packed"))


def _per_row(rows: DataFrame, units: DataFrame, distinct: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    by_id = units.join(known, ["label", "unit"]).select("id", "n_links", "component_id").dropDuplicates(["id"])
    return rows.select("id").join(by_id, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
