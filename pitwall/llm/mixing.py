"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a share of the corpus's words by weight, but never more than a fixed
multiple of what it has; what it can't take is shared among the others. A document is
then repeated ``floor(rate)`` times, plus one more copy with the remaining fraction as
probability, drawn from a hash of its id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import WORD, stored

#: Weights dealt to the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most this many times.
MAX_REPEATS = 3
#: Hash seeds tried per source; the one whose draws come nearest the target is used.
SEEDS = 32


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text (null: 0)."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def source_targets(source_sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in ascending order (null last) weigh 5, 2, 1 and so on. A target is
    ``min(MAX_REPEATS * source_size, level * weight)`` with the level at which all targets
    add up to all sizes. With sources in order of the level at which they reach their
    limit, and all before a source held at theirs, the level is the highest of those that
    would share the rest out. The table has one row per source, so one task suffices.
    """
    everything = Window.partitionBy()
    earlier = everything.orderBy("full_at", "nth").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    after = lambda name: F.sum(name).over(everything) - before(name)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("nth") - 1) % len(WEIGHTS) + 1)
    return (
        source_sizes.withColumn("nth", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * MAX_REPEATS)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - before("most")) / after("weight"))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _drawn(seed: Column, rate: Column) -> Column:
    """Whether the hash of the document's id grants the copy for the rate's fraction."""
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(2**40)) / F.lit(float(2**40))
    return draw < rate - F.floor(rate)


def mixing_rates(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``target``, repetition ``rate`` and hash ``seed``.

    ``sizes`` is the result of ``sized``. All seeds' outcomes are summed in one pass with
    partial sums per task, so a source with most of the rows is no hot spot.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(totals).withColumn("rate", rate), "mix-targets")
    joined = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    draws = [F.sum(F.when(_drawn(F.lit(seed), F.col("rate")), F.col("size")).otherwise(0)).alias(f"seed_{seed}")
             for seed in range(SEEDS)]
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*[F.abs(F.col(f"seed_{seed}") - wanted) for seed in range(SEEDS)])
    best = (F.array_position(misses, F.array_min(misses)) - 1).cast("int")
    return stored(joined.groupBy("source", "source_size", "target", "rate").agg(*draws)
                  .select("source", "source_size", "target", "rate", best.alias("seed")), "mix-rates")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its ``source_size``, ``target`` and number of ``copies``."""
    rates = rates.select(F.struct("*").alias("mix_rate"))
    copies = F.floor("mix_rate.rate") + _drawn(F.col("mix_rate.seed"), F.col("mix_rate.rate")).cast("int")
    return docs.join(rates, F.col("source").eqNullSafe(F.col("mix_rate.source"))).select(
        *[docs[name] for name in docs.columns if name not in ("source_size", "target", "copies")],
        "mix_rate.source_size", "mix_rate.target", copies.cast("long").alias("copies"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as many times as its source's rate grants.

    Returns the columns of ``docs``. Documents without text or source take part (a null
    source is a source); an empty table gives an empty one.
    """
    rates = mixing_rates(stored(sized(docs), "mix-sizes"))
    copies = with_copies(docs.select("doc_id", "source", F.struct("*").alias("row")), rates)
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
