"""Mix sources to target weights, with a cap on how often a source repeats.

Each source should contribute words in proportion to its weight, but a small
source must not be repeated without end.  Capped water-filling settles the
targets: sources that would pass `max_epochs` repetitions are clamped there and
the excess goes to the others by weight, until no source is above its cap.
With sources sorted by cap per weight this fixed point is one running sum.

A source whose target is 2.3 times its size takes every document twice and a
seeded 30% of its words once more.  Documents are ordered by a seeded hash of
their id; a per-source cut in that order gives the fractional repetition, so
the decision for a document needs only its source's row.  The cut comes from
sums over hash ranges and an exact look inside one range, so a source that
holds a third of all rows is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import staged, word_count

#: Hash ranges per source, as bits: the exact look reads 1/1024 of a source.
RANGE_BITS = 10
_SHIFT = 63 - RANGE_BITS


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), F.lit(seed)), 1)


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """(source, weight): weights repeat along the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .select("source", F.get(weights, (rank % len(cycle)).cast("int")).alias("weight"))
    )


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add `target` to (source, source_size, weight): capped shares of the total size.

    A source takes min(cap, level * weight), where the level makes the targets
    add up to the total.  Sorted by cap / weight, the capped sources come first.
    Sources of weight 0 or null get target 0.  One row per source is read.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = [F.col("_ratio"), F.col("source").asc_nulls_first()]
    above = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    ranked = weighed.withColumn(
        "_ratio", F.when(F.col("weight") > 0, cap / F.col("weight")).otherwise(F.lit(float("inf")))
    )
    levels = ranked.select(
        "*",
        F.sum("source_size").over(everything).alias("_total"),
        F.coalesce(F.sum(F.when(F.col("weight") > 0, cap)).over(above), F.lit(0.0)).alias("_capped"),
        F.sum("weight").over(rest).alias("_weights"),
    ).withColumn("_level", F.expr("try_divide(_total - _capped, _weights)"))
    # The first source whose own ratio reaches its level is the first one not capped.
    level = F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", "_level"))).over(everything)["_level"]
    return levels.withColumn("_settled", level).select(
        "source",
        "source_size",
        "weight",
        F.when(F.col("weight") == 0, F.lit(0.0))
        .otherwise(F.least(cap, F.coalesce(F.col("_settled"), F.lit(float("inf"))) * F.col("weight")))
        .alias("target"),
    )


def mixing_rates(
    docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Per source: its size in words, target, whole repetitions, and the cut of the fractional one.

    Documents placed at or before `cut` are taken once more than `whole`.
    The null source is a source of its own.  Sources without a weight get none.
    """
    thin = docs.select(
        F.col(source).alias("source"), _place(F.col(doc_id), seed).alias("place"), F.col(text).alias("text")
    ).withColumn("range", F.shiftright("place", _SHIFT))
    ranges = staged(thin.groupBy("source", "range").agg(F.sum(word_count(F.col("text"))).alias("range_size")))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    weighed = sizes.alias("s").join(
        weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    epochs = F.coalesce(F.expr("try_divide(target, source_size)"), F.lit(0.0))
    targets = (
        water_fill(weighed.drop("_source"), max_epochs)
        # a millionth of a repetition is rounding error of the shares
        .withColumn("whole", F.floor(epochs + 1e-6))
        .withColumn("extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    # The last range that starts before the wanted words are reached holds the cut.
    edges = staged(
        running.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .where(F.col("before") <= F.col("extra"))
        .groupBy(F.col("t.source").alias("source"), "source_size", "weight", "target", "whole", "extra")
        .agg(F.max_by("range", F.struct("before", "range")).alias("range"), F.max("before").alias("before"))
    )
    inside = (
        thin.alias("d")
        .join(
            edges.select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before", "extra"),
            F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")),
        )
        .select("source", "place", "before", "extra", word_count(F.col("text")).alias("size"))
        .groupBy("source", "place", "before", "extra")
        .agg(F.sum("size").alias("size"))
    )
    upto = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        inside.withColumn("middle", F.col("before") + F.sum("size").over(upto) - F.col("size") / 2)
        .where(F.col("middle") <= F.col("extra"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.max("place").alias("_cut"))
    )
    return staged(
        edges.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "weight", "target", "whole",
            F.coalesce("_cut", F.shiftleft("range", _SHIFT) - 1).alias("cut"),
        )
    )


def with_repeats(
    docs: DataFrame, rates: DataFrame, seed: int = 17, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """All rows of `docs` plus a struct `_mix`: source_size, target and repeats (0 to max_epochs)."""
    small = rates.select(
        F.col("source").alias("_mix_source"),
        F.struct("source_size", "target", "whole", "cut").alias("_mix_rate"),
    )
    repeats = F.col("_mix_rate.whole") + F.when(
        _place(F.col(doc_id), seed) <= F.col("_mix_rate.cut"), F.lit(1)
    ).otherwise(F.lit(0))
    return (
        docs.join(small, F.col(source).eqNullSafe(F.col("_mix_source")), "left")
        .withColumn("_mix", F.struct("_mix_rate.source_size", "_mix_rate.target", repeats.alias("repeats")))
        .drop("_mix_source", "_mix_rate")
    )


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed collection: each document of `docs` as often as the mix takes it, columns unchanged.

    Null texts and texts without words have size 0 and follow the repetitions
    of their source.  Rows repeated in `docs` are decided alike.  An empty table
    gives an empty table.
    """
    rates = mixing_rates(docs, weights, max_epochs, seed)
    return (
        with_repeats(docs, rates, seed)
        .withColumn("_copy", F.explode(F.expr("array_repeat(0, int(coalesce(_mix.repeats, 0)))")))
        .drop("_copy", "_mix")
    )


def mixing_report(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken words and repeats."""
    rates = mixing_rates(docs, weights, max_epochs, seed)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_repeats(sized, rates, seed).select(
        "doc_id", "size", "_mix.source_size", "_mix.target",
        (F.col("size") * F.col("_mix.repeats")).alias("taken"), "_mix.repeats",
    )
