"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times, in general a fraction.
Its whole part is certain. The rest is a probability that the pivotal method rounds: two documents
with fractions duel, one hands as much of its mass as possible to the other, and one of them ends at
0 or 1 while the rest goes on to the next duel. Expectations stay exact, and the sum is kept, so a
source misses its target only by what documents of unlike size exchange.

Duels run in a reduction tree: documents of about equal size share a cell of a few dozen, each cell
leaves one undecided document, and those of 32 neighbouring cells meet on the next level. The
largest duel first, so that the document left undecided at last is a small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.operators.joins import broadcast_if_bounded

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
CELL_BITS = 5


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    Sources in order of their names, null last, take the weights in turn and share the total size
    by them. No target exceeds ``max_copies`` times the source's size; what a source cannot take is
    shared by weight among the others. ``sizes`` has columns source and size.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, weights)), turn)
    most = F.col("source_size") * max_copies
    # Sources reach their limit in order of limit / weight. A source is at its limit if the share
    # that is left when all before it are at theirs would exceed it.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = lambda name, total: F.sum(total).over(whole) - before(name)
    limited = sources.select("*", weight.alias("weight"), most.alias("most")).withColumn(
        "unit", left("most", "source_size") / left("weight", "weight")
    )
    full = F.col("most") <= F.col("unit") * F.col("weight")
    rest = F.sum("source_size").over(whole) - F.sum(F.when(full, F.col("most")).otherwise(0)).over(whole)
    open_weight = F.sum(F.when(full, 0).otherwise(F.col("weight"))).over(whole)
    target = F.when(full, F.col("most").cast("double")).otherwise(
        F.col("weight") * rest / F.greatest(open_weight, F.lit(1))
    )
    return limited.select("source", "source_size", target.alias("target"))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _duel(state: Column, unit: Column) -> Column:
    """One step of the pivotal method: the undecided document so far against the next one."""
    total = state.p + unit.p
    first_wins = _chance(state.id, unit.id) * F.when(total < 1, total).otherwise(2 - total) < F.when(
        total < 1, state.p
    ).otherwise(1 - unit.p)
    winner, loser = F.when(first_wins, state.id).otherwise(unit.id), F.when(first_wins, unit.id).otherwise(state.id)
    return F.when(
        total < 1, F.struct(total.alias("p"), winner.alias("id"), state.chosen.alias("chosen"))
    ).otherwise(
        F.struct((total - 1).alias("p"), loser.alias("id"), F.array_append(state.chosen, winner).alias("chosen"))
    )


def round_fractions(units: DataFrame, cell_bits: int = CELL_BITS) -> DataFrame:
    """Round each unit's probability to 0 or 1; returns the ids rounded up, in column ``id``.

    ``units`` has columns (source, id, size, p) with 0 < p < 1 and integer ids. The number of units
    rounded up in a source is the sum of its probabilities, rounded down or up. The choice depends
    on the rows alone, so reruns agree.
    """
    grade = F.floor(F.log2(F.greatest("size", F.lit(1))) * 4).cast("int")
    units = units.withColumn("grade", grade)
    grades = units.groupBy("source", "grade").agg(F.ceil(F.count("*") / (1 << cell_bits)).alias("cells"))
    before = Window.partitionBy("source").orderBy("grade").rowsBetween(Window.unboundedPreceding, -1)
    grades = written(grades.withColumn("first", F.coalesce(F.sum("cells").over(before), F.lit(0))), "grades")
    cells = grades.agg(F.max(F.col("first") + F.col("cells"))).first()[0] or 0
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("grade") == F.col("at"))
    places = grades.select(F.col("source").alias("of"), F.col("grade").alias("at"), "first", "cells")
    place = F.col("first") + F.pmod(F.xxhash64("id"), F.col("cells"))
    level = units.join(broadcast_if_bounded(places), same).select(
        "source", place.alias("cell"), (-F.col("size")).alias("turn"), "id", "p"
    )
    decided = []
    while cells:
        start = F.struct(F.lit(0.0).alias("p"), F.lit(None).cast("bigint").alias("id"), F.array().cast("array<bigint>").alias("chosen"))
        duels = F.aggregate(F.array_sort(F.collect_list(F.struct("turn", "id", "p"))), start, _duel)
        level = written(level.groupBy("source", "cell").agg(duels.alias("end")), "duels")
        decided.append(level.select(F.explode("end.chosen").alias("id")))
        level = level.select(
            "source", F.shiftright("cell", cell_bits).alias("cell"), (-F.col("cell")).alias("turn"), "end.id", "end.p"
        )
        cells = 0 if cells == 1 else ((cells - 1) >> cell_bits) + 1
    last = level.where(_chance(F.col("id"), F.lit("last")) < F.col("p")).select("id")
    return reduce(DataFrame.union, decided, last)


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How often the mix takes every document: (id, size, source_size, target, copies).

    Sizes count words. Documents without words (null and empty texts) have size 0 and are taken as
    often as the whole part of their source's share says. A null source is a source of its own.
    Rows with the same id are rounded alike. Other columns are ignored.
    """
    sizes = written(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size")),
        "sizes",
    )
    targets = written(source_targets(sizes, weights, max_copies), "targets").withColumnRenamed("source", "of")
    rows = sizes.join(broadcast_if_bounded(targets), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    fraction = F.col("share") - F.floor("share")
    units = rows.select("source", "id", "size", fraction.alias("p")).where("p > 0 and size > 0").dropDuplicates(["id"])
    extra = round_fractions(units).select("id", F.lit(1).alias("extra"))
    copies = (F.floor("share") + F.coalesce("extra", F.lit(0))).cast("int")
    return rows.join(extra, "id", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies")
    )
