"""Near-duplicate documents: weighted minhash, banded joining, exact check of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.dart_minhash import dart_signatures
from ledgerline.llm.hashing import distinct_in_rows, mix64, shingle_hashes, word_slices
from ledgerline.llm.memory import release_memory
from ledgerline.llm.tables import written
from ledgerline.operators.joins import broadcast_if_bounded

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# 20 bands of 5 coordinates: a pair at similarity 0.8 shares a band with probability 0.9996.
BANDS = 20
BAND_ROWS = 5
# Where a bucket holds texts that its hub did not join, longer bands find the pairs left to check:
# at similarity 0.8 they miss one pair in 8,000, and few pairs below it share one.
FINE_BANDS = 80
FINE_BAND_ROWS = 10
# Of a sketch's 768 bits, 691 agree on average at similarity 0.8, with a deviation of 8.
SKETCH_WORDS = 12
BIT_DEVIATIONS = 6
# Bits that tell whether an even or odd number of a text's shingles fall on them, in 64-bit words. Two
# texts never differ in more bits than shingles, so the bound that this sets loses no pair. It is sharp
# for texts up to some hundred words, and the sketch above takes over for long ones.
PARITY_WORDS = 16
# Rounds with new hubs before all remaining members of different components are compared, and
# the members of a bucket that one task compares with as many others.
HUB_ROUNDS = 2
BLOCK = 2000
# Ids (8 bytes each) that are sent to every task at most; beyond, the join shuffles.
BROADCAST_IDS = 1_000_000


def _per_row(values: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum 64-bit hashes by row, modulo 2**64; rows are sorted."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    bounds = np.searchsorted(row, np.arange(n_rows + 1))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _band_keys(signature: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """One hash per row and band of a signature's coordinates."""
    key = np.zeros((len(signature), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for j in range(band_rows):
        key = mix64(key * np.uint64(3) + signature[:, j::band_rows])
    return key


def _sign(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, band_rows: int, by_count: bool):
    """(id, text, digest) to (id, content, buckets)."""
    for batch in batches:
        for first, end, words, row in word_slices(batch.column(1)):
            n = end - first
            element, row, count = distinct_in_rows(*shingle_hashes(words, row, shingle))
            weight = count if by_count else np.ones(len(element))
            signature = dart_signatures(element, weight, row, n, bands * band_rows)
            key = _band_keys(signature, bands, band_rows)
            full = np.bincount(row, minlength=n) > 0
            content = np.empty((n, 2), np.uint64)
            tagged = mix64(element + (count if by_count else np.zeros(1)).astype(np.uint64) * np.uint64(1 << 41))
            content[:, 0] = _per_row(tagged, row, n)
            content[:, 1] = _per_row(mix64(tagged + np.uint64(1)), row, n)
            digest = np.asarray(batch.column(2).slice(first, n)).view(np.uint64)
            content[~full, 0], content[~full, 1] = digest[~full], 0
            offsets = np.concatenate(([0], np.cumsum(np.where(full, bands, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, n),
                    pa.array([c.tobytes() for c in content], pa.binary()),
                    pa.ListArray.from_arrays(offsets, key[full].view(np.int64).ravel()),
                ],
                ["id", "content", "buckets"],
            )
    release_memory()


def _shingle_sets(batches: Iterator[pa.RecordBatch], shingle: int):
    """(id, text) to (id, sorted 40-bit shingle hashes as bytes)."""
    for batch in batches:
        for first, end, words, row in word_slices(batch.column(1)):
            element, row, _ = distinct_in_rows(*shingle_hashes(words, row, shingle))
            parts = np.split(element, np.searchsorted(row, np.arange(1, end - first)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["id", "shingles"],
            )


def _fine_buckets(batches: Iterator[pa.RecordBatch], rows: int = 256):
    """(id, shingles) to (id, size, sketch, parity, buckets) with longer bands."""
    for whole in batches:
        for first in range(0, whole.num_rows, rows):
            batch = whole.slice(first, rows)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
            sizes = np.array([len(x) for x in sets])
            element, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            signature = dart_signatures(element, np.ones(len(element)), row, len(sets), FINE_BANDS * FINE_BAND_ROWS)
            bits = (mix64(signature[:, : 64 * SKETCH_WORDS]) & np.uint64(1)).astype(np.uint8)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            keys = _band_keys(signature, FINE_BANDS, FINE_BAND_ROWS).view(np.int64)
            width = 64 * PARITY_WORDS
            fallen = np.bincount(row * width + (mix64(element) % np.uint64(width)).astype(np.int64), minlength=len(sets) * width)
            parity = np.packbits((fallen & 1).astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.FixedSizeListArray.from_arrays(sketch.ravel(), SKETCH_WORDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(parity, PARITY_WORDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(keys.ravel(), FINE_BANDS).cast(pa.list_(pa.int64())),
                ],
                ["id", "size", "sketch", "parity", "buckets"],
            )
    release_memory()


def _check(batches: Iterator[pa.RecordBatch], threshold: float):
    """Keep pairs whose shingle sets are at least ``threshold`` similar."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate((x, y)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(shared >= threshold * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose shingles are at least ``threshold`` similar."""
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b")
        .mapInArrow(partial(_check, threshold=threshold), "a long, b long")
    )


def _open_texts(members: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Texts that share a bucket with another component, with their longer bands."""
    placed = members.join(joined, F.col("rep") == F.col("node"), "left").select(
        "bucket", F.col("rep").alias("id"), F.coalesce("component", "rep").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    ids = placed.join(mixed.where("least < most"), "bucket").select("id").distinct()
    buckets = ids.join(sets, "id").mapInArrow(_fine_buckets, "id long, size long, sketch array<bigint>, parity array<bigint>, buckets array<bigint>")
    return written(buckets, "fine")


def _mixed_buckets(fine: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with the bucket's largest one
    (``main``), its number of members ``n`` and how many of them are ``outside`` the largest."""
    placed = fine.join(joined, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    spread = placed.select("id", "component", "size", "sketch", "parity", F.explode("buckets").alias("bucket"))
    shares = spread.groupBy("bucket", "component").agg(F.count("*").alias("k"))
    main = shares.groupBy("bucket").agg(
        F.max_by("component", F.struct("k", "component")).alias("main"),
        F.sum("k").alias("n"),
        (F.sum("k") - F.max("k")).alias("outside"),
    )
    return written(spread.join(main.where("outside > 0"), "bucket"), "mixed")


def _may_be_similar(threshold: float) -> Column:
    """Whether rows ``a`` and ``b`` are of different components and neither their sizes nor their
    sketches rule out that they are similar."""
    bits, agree = 64 * SKETCH_WORDS, (1 + threshold) / 2
    least_bits = bits * agree - BIT_DEVIATIONS * (bits * agree * (1 - agree)) ** 0.5
    differing = lambda name, n: sum(F.bit_count(F.col(f"a.{name}")[i].bitwiseXOR(F.col(f"b.{name}")[i])) for i in range(n))
    shingles_apart = (1 - threshold) / (1 + threshold) * (F.col("a.size") + F.col("b.size"))
    return (
        (F.col("a.component") != F.col("b.component"))
        & (F.least("a.size", "b.size") >= threshold * F.greatest("a.size", "b.size"))
        & (differing("parity", PARITY_WORDS) <= shingles_apart + 1e-6)
        & (differing("sketch", SKETCH_WORDS) <= bits - least_bits)
    )


def _distinct_pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _hub_pairs(mixed: DataFrame, threshold: float, turn: int) -> DataFrame:
    """In each bucket, one text outside the largest component, drawn anew for every bucket and
    turn, with all members of other components: about as many pairs as members."""
    drawn = F.struct(F.xxhash64("bucket", "id", F.lit(turn)).alias("turn"), "id", "component", "size", "sketch", "parity")
    hubs = mixed.where("component <> main").groupBy("bucket").agg(F.min(drawn).alias("hub")).select("bucket", "hub.*")
    return _distinct_pairs(hubs.alias("a").join(mixed.alias("b"), "bucket").where(_may_be_similar(threshold)))


def _all_pairs(mixed: DataFrame, threshold: float) -> DataFrame:
    """All pairs of different components in each bucket.

    One text of such a pair is outside the largest component. These texts and all members are cut
    into blocks, and every two blocks meet under a key of their own, so that the comparisons of a
    large bucket spread over many tasks.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    a = mixed.where("component <> main").withColumn("row", own("outside")).withColumn("column", every("n")).alias("a")
    b = mixed.withColumn("row", every("outside")).withColumn("column", own("n")).alias("b")
    # Two texts outside the largest component meet twice; one meeting is enough.
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    return _distinct_pairs(a.join(b, ["bucket", "row", "column"]).where(once & _may_be_similar(threshold)))


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row ``(id, class_id)`` per input row, ``class_id`` being the smallest id of the
    class; other columns of ``docs`` are ignored. Chains count: if A is similar to B and B to C,
    all three share a class. Null texts count as empty. Texts without any word (empty ones
    included) are alike only if they are equal; texts with fewer words than a shingle are one
    shingle. A repeated row falls into the class of its copy; an empty table gives an empty result.

    Texts with equal shingles are first folded into one. The rest meet in the buckets of their
    signatures' bands. In each bucket every text is first checked against one hub, the member that
    shares most buckets with others (in a family of edited copies, the text the copies stem from),
    which joins most families with as many checks as members. Texts that still share a bucket with
    another component get longer bands and, for some rounds, new hubs. At last all members of
    different components are compared in each bucket that still holds several. These comparisons
    grow with the square of a bucket's members where many texts are alike but not similar enough.
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    signed = written(
        docs.select(*columns, F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("digest")).mapInArrow(
            partial(_sign, shingle=shingle, bands=bands, band_rows=band_rows, by_count=False),
            f"id {docs.schema[id_col].dataType.simpleString()}, content binary, buckets array<bigint>",
        ),
        "signatures",
    )
    folded = written(signed.groupBy("content").agg(F.min("id").alias("rep"), F.first("buckets").alias("buckets")), "texts")
    members = folded.select("rep", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(sizes, "bucket"), "buckets")
    fame = members.groupBy("rep").agg(F.sum("n").alias("fame"))
    hubs = (
        members.join(fame, "rep")
        .groupBy("bucket")
        .agg(F.max(F.struct("fame", (-F.col("rep")).alias("minus"))).alias("top"))
        .select("bucket", (-F.col("top.minus")).alias("b"))
    )
    pairs = written(members.join(hubs, "bucket").where("rep <> b").select(F.col("rep").alias("a"), "b").distinct(), "pairs")
    involved = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = written(
        docs.select(*columns)
        .join(broadcast_if_bounded(involved, BROADCAST_IDS), "id", "left_semi")
        .mapInArrow(partial(_shingle_sets, shingle=shingle), "id long, shingles binary")
        .dropDuplicates(["id"]),
        "shingles",
    )
    joined = written(connected_components(_similar(pairs, sets, threshold)), "joined")
    fine = _open_texts(members, joined, sets)
    mixed = _mixed_buckets(fine, joined)
    for turn in range(HUB_ROUNDS + 1):
        if mixed.isEmpty():
            break
        rest = _hub_pairs(mixed, threshold, turn) if turn < HUB_ROUNDS else _all_pairs(mixed, threshold)
        found = written(_similar(written(rest, "rest"), sets, threshold), "found")
        # Without new links, the components and the buckets that hold several stay as they are.
        if not found.isEmpty():
            joined = written(connected_components(joined.toDF("a", "b").union(found)), "joined")
            if turn < HUB_ROUNDS:
                mixed = _mixed_buckets(fine, joined)
    classes = folded.join(joined, F.col("rep") == F.col("node"), "left").select(
        "content", F.coalesce("component", "rep").alias("class_id")
    )
    return signed.join(classes, "content").select(F.col("id").alias(id_col), "class_id")
