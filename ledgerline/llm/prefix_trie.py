"""Conversations as a trie: one node for every distinct sequence of first turns.

A node tells how many conversations begin alike, and so how much a model that keeps the state of
shared prefixes need not read again. The turns of a conversation stand side by side, one column per
position, and SQL's ROLLUP over these columns counts the prefixes of every length at once. A
conversation with more turns than columns continues in further rows, each keyed by the node at which
the row before it ended, so all rows go through the same ROLLUP, whatever the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.ordering import numbered
from ledgerline.llm.tables import written

# Turns side by side in one row.
COLUMNS = 6
# Rows of one conversation that are summed up in one go; longer ones are summed in two steps.
SPAN_ROWS = 1_000
# Conversation ids that are put together at once before they are hashed.
ID_RANGE = 10_000

NODE = ["depth", "node_a", "node_b"]
_WORD = r"[^\x20\x09-\x0D]+"


def _mark(turn_id: Column, position: Column | int) -> tuple[Column, Column]:
    """A turn's share in the key of a prefix. The shares of all its turns, put together by XOR, are
    the key: 128 bits that depend on every turn and its place."""
    at = F.lit(position) if isinstance(position, int) else position
    return tuple(F.coalesce(F.when(turn_id.isNotNull(), F.xxhash64(F.lit(salt), at.cast("long"), turn_id)), F.lit(0)) for salt in (1, 2))


def _rows_of_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations as rows of ``COLUMNS`` turns, with the node before each row."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Half of a SHA-256 digest tells turns apart.
    turn_id = F.left(F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256), F.lit(32)).alias("turn_id")
    words = F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words")
    slim = numbered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text")), ["conv_id"], ["turn", "role", "text"], turn_id, words)
    a, b = _mark(F.col("turn_id"), F.col("position"))
    slot = F.pmod(F.col("position") - 1, F.lit(COLUMNS))
    rows = slim.groupBy("conv_id", F.floor((F.col("position") - 1) / COLUMNS).alias("row")).agg(
        *(F.max(F.when(slot == i, F.col("turn_id"))).alias(f"t{i}") for i in range(COLUMNS)),
        *(F.max(F.when(slot == i, F.col("words"))).alias(f"w{i}") for i in range(COLUMNS)),
        F.bit_xor(a).alias("a"),
        F.bit_xor(b).alias("b"),
        F.sum("words").alias("words"),
        F.count("*").alias("turns"),
    )
    ids = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    empty = ids.join(rows.select("conv_id").where("row = 0"), "conv_id", "left_anti").withColumn("row", F.lit(0).cast("long"))
    rows = rows.unionByName(empty, allowMissingColumns=True).fillna(0, ["a", "b", "words", "turns"])
    return written(_with_node_before(written(rows, "turn-rows")), "turn-rows")


def _with_node_before(rows: DataFrame) -> DataFrame:
    """Add what precedes each row of its conversation: the node's key and its words."""
    totals = {"a": F.bit_xor, "b": F.bit_xor, "words": F.sum}

    def before(df: DataFrame, by: list[str], order: str, prefix: str) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({f"{prefix}_{c}": F.coalesce(total(c).over(window), F.lit(0)) for c, total in totals.items()})

    rows = rows.withColumn("span", F.floor(F.col("row") / SPAN_ROWS))
    long = rows.where(F.col("span") > 0).select("conv_id").distinct()
    spans = rows.join(long, "conv_id", "left_semi").groupBy("conv_id", "span").agg(*(total(c).alias(c) for c, total in totals.items()))
    spans = before(spans, ["conv_id"], "span", "earlier").drop(*totals)
    joined = before(rows, ["conv_id", "span"], "row", "near").join(spans, ["conv_id", "span"], "left")
    earlier, near = ({c: F.coalesce(f"{kind}_{c}", F.lit(0)) for c in totals} for kind in ("earlier", "near"))
    return joined.select(
        *(c for c in rows.columns if c != "span"),
        *(earlier[c].bitwiseXOR(near[c]).alias(f"before_{c}") for c in ("a", "b")),
        (earlier["words"] + near["words"]).alias("before_words"),
    )


def _prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """One row per node, with its key, its parent's key and ``measures`` over its conversations."""
    turn_ids = ", ".join(f"t{i}" for i in range(COLUMNS))
    # In grouping_id(), every column that a prefix leaves out is a bit.
    found = rows.sparkSession.sql(
        f"""SELECT row, before_a, before_b, {turn_ids}, {COLUMNS} - bit_count(grouping_id()) AS used, {measures}
            FROM {{rows}} GROUP BY row, before_a, before_b, ROLLUP ({turn_ids})""",
        rows=rows,
    )
    # Conversations that ended before a column are no prefix of that length.
    last = F.get(F.array(*(F.col(f"t{i}") for i in range(COLUMNS))), F.col("used") - 1)
    found = found.where(F.when(F.col("used") > 0, last.isNotNull()).otherwise(F.col("row") == 0))
    start = F.col("row") * COLUMNS
    marks = [_mark(F.col(f"t{i}"), start + i + 1) for i in range(COLUMNS)]

    def key(which: int, left_out: int) -> Column:
        out = F.col(("before_a", "before_b")[which])
        for i, mark in enumerate(marks):
            out = out.bitwiseXOR(F.when(F.col("used") - left_out > i, mark[which]).otherwise(F.lit(0)))
        return out

    return found.select(
        (start + F.col("used")).alias("depth"),
        key(0, 0).alias("node_a"),
        key(1, 0).alias("node_b"),
        key(0, 1).alias("parent_a"),
        key(1, 1).alias("parent_b"),
        *(c for c in found.columns if c not in {"row", "before_a", "before_b", *(f"t{i}" for i in range(COLUMNS))}),
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]):
    """Sorted parts ``(depth, node_a, node_b, ids)`` to one SHA-256 per node over all its parts."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, digest.hexdigest()), types, strict=True)], [*NODE, "sha256"])

    for batch in batches:
        done = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != node:
                if node:
                    done.append(row())
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield from done
    if node:
        yield row()


def _ends(rows: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending, with commas.

    A digest needs its input in order, so a node's ids pass through one task; they arrive there as
    long strings that other tasks have put together, and are never held at once.
    """
    ends = rows.groupBy("conv_id").agg(F.sum("turns").alias("depth"), F.bit_xor("a").alias("node_a"), F.bit_xor("b").alias("node_b"))
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    parts = ends.groupBy(*NODE, part).agg(ids)
    in_order = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return in_order.mapInArrow(_hash_lists, "depth long, node_a long, node_b long, sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations given as turns ``(conv_id, turn, role, text)``.

    Returns one row per node: ``conv_id``, the smallest conversation that begins this way; ``depth``,
    the number of turns (0 for the root, where all conversations begin); ``parent_conv_id``, the
    parent's ``conv_id``; ``n_convs``, how many conversations begin this way; ``n_children``;
    ``n_leaves``, the nodes without children in its subtree, itself included; ``saved_tokens``, the
    words of turns in its subtree that need not be read again, once per further conversation; and
    ``ends_sha256``, the digest of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, equal ones by role and text; repeated rows all stay. A
    null role or text counts as empty. ``conversations`` may name further ones, without turns. An
    empty table has no nodes. Other columns are ignored.

    A turn is saved in every conversation but the smallest of its node. From some depth on, a
    conversation is the smallest of all its nodes, so one number says which of its words are saved,
    and a second ROLLUP adds these numbers up for every subtree.
    """
    rows = _rows_of_turns(turns, turns.select("conv_id") if conversations is None else conversations)
    measures = ", ".join(f"max(w{i}) AS w{i}" for i in range(COLUMNS))
    nodes = _prefixes(rows, f"count(*) AS n_convs, min(conv_id) AS conv_id, max(before_words) AS before_words, {measures}")
    # The words of all turns before the node's last one.
    read = F.col("before_words") + sum(F.when(F.col("used") - 1 > i, F.col(f"w{i}")).otherwise(F.lit(0)) for i in range(COLUMNS))
    nodes = written(nodes.select(*NODE, "parent_a", "parent_b", "conv_id", "n_convs", read.alias("read")), "nodes")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")]
    children = nodes.where("depth > 0").select(*parent).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.groupBy("conv_id").agg(F.min_by("read", "depth").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    whole = rows.groupBy("conv_id").agg(F.sum("words").alias("whole"))
    saved = whole.join(own, "conv_id", "left").select("conv_id", F.coalesce("shared", "whole").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _prefixes(rows.join(saved, "conv_id"), "sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv_id) AS shared")
    sums = sums.select(*NODE, "n_leaves", "shared")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, NODE)
        .join(_ends(rows).withColumnRenamed("sha256", "ends"), NODE, "left")
        .join(above, ["depth", "parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("shared") - (F.col("n_convs") - 1) * F.col("read")).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
