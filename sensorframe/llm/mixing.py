"""Mixing sources to target weights by repeating and thinning documents.

Words are summed per source, each source's target gives a repetition rate, and a
document is taken floor(rate) times plus once more with the rate's fraction as
its probability, decided by a seeded hash of its id.  Reruns take the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.common import small_side

# Seeds tried for each source: the one that comes nearest to the target counts.
SEEDS = 32


def source_targets(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
    source: str = "source", size: str = "size",
) -> DataFrame:
    """(source, source_size, target) for every source.

    Sources in code point order, null last, take the weights in turn.  All
    targets together equal the size of all documents.  A target stops at
    ``most_copies`` times its source's size; the others share the excess by
    weight.  Sizes of null count as 0.
    """
    totals = documents.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size")
    )
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limited = totals.withColumn("weight", F.get(cycle, place)).withColumn(
        "limit", F.col("source_size") * float(most_copies)
    )
    # Were the sources that reach their limit soonest to stop there, the rest
    # would share what is left at this level; the highest level is the right one.
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(
        F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    sharing = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - stopped) / sharing
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def _rate() -> Column:
    """Copies wanted of a document; documents of a source without words stay once."""
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)


def _extra(doc_id: str, seed: Column) -> Column:
    """1 with the probability of the rate's fraction, else 0."""
    draw = F.pmod(F.xxhash64(seed, F.col(doc_id)), F.lit(1 << 52)) / float(1 << 52)
    return (draw < _rate() - F.floor(_rate())).cast("int")


def plan_mix(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
    doc_id: str = "doc_id", source: str = "source", size: str = "size",
) -> DataFrame:
    """(source, source_size, target, seed): how each source enters the mix.

    Of the seeds, the one whose copies come nearest to the target is kept, the
    smallest on a tie.  ``documents`` is read twice.
    """
    targets = small_side(source_targets(documents, weights, most_copies, source, size))
    seeds = [F.lit(i) for i in range(SEEDS)]
    joined = documents.select(
        F.col(source).alias("__source"), F.col(doc_id).alias("__id"), F.col(size).alias("__size")
    ).join(targets, F.col("__source").eqNullSafe(F.col("source")))
    taken = joined.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("__size") * F.floor(_rate())).alias("whole"),
        *(F.sum(F.col("__size") * _extra("__id", s)).alias(f"extra{i}") for i, s in enumerate(seeds)),
    )
    misses = F.array(*(
        F.struct(
            F.abs(F.coalesce(F.col("whole") + F.col(f"extra{i}"), F.lit(0)) - F.col("target")).alias("miss"),
            s.alias("seed"),
        )
        for i, s in enumerate(seeds)
    ))
    return small_side(
        taken.select("source", "source_size", "target", F.array_min(misses)["seed"].alias("seed"))
    )


def with_copies(
    documents: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Add source_size, target and copies, the times the mix takes a document.

    Rows with equal ids in a source fare alike, also those without an id.
    """
    plan = plan.withColumnRenamed("source", "__source")
    own = ["source_size", "target", "copies"]
    return (
        documents.drop(*own).join(plan, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("copies", (F.floor(_rate()) + _extra(doc_id, F.col("seed"))).cast("int"))
        .drop("__source", "seed")
    )


def repeat_rows(documents: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as many times as column ``copies`` says; the column goes."""
    times = F.array_repeat(F.lit(0), F.col(copies))
    columns = [F.col(c) for c in documents.columns if c != copies]
    return documents.select(*columns, F.explode(times).alias("__copy")).drop("__copy")
