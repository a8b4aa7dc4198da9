"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words. The target divided by the source's
own words is how often each of its documents is wanted: the whole part is given
to every document, and the rest by a sample. For the sample, documents are
ranked by random odds divided by their odds of inclusion, and taken in that
order until the words are reached.

Everything is DataFrame expressions. A source may hold most of the corpus: its
ranks are summed in bins first, and only the bin in which the target is reached
is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import WORD_PATTERN, checkpointed, whole_text

RANK_BINS = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from documents with ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words. No target exceeds ``most`` times its source; what
    is cut is shared by weight among the others. Windows run over one row per
    source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in this order as the words per weight rise. The level is the words
    # per weight if exactly the earlier sources are at their caps; the true one is the highest.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything)
    before = F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", (total - before) / left)
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return sources.select("source", "source_size", target.alias("target"))


def mixed(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    preference: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken``
    (words, repeats counted) and ``copies`` for every row. ``preference`` names a
    column of positive numbers that multiplies a document's odds of inclusion.
    Null texts have no words, null sources form one source, and rows that repeat
    a ``doc_id`` count each. Draws depend on ``seed`` and ``doc_id`` only, so
    reruns agree.
    """
    liked = F.col(preference).cast("double") if preference else F.lit(1.0)
    sizes = checkpointed(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("bigint").alias("size"),
            liked.alias("liked"),
        )
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        source_targets(sizes, weights, share, most)
        .withColumn("whole", F.floor(rate))
        .withColumn("chance", rate - F.col("whole"))
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = uniform / (1 - uniform)
    included = F.col("liked") * F.col("chance") / (1 - F.col("chance"))
    ranked = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", F.when(F.col("chance") > 0, odds / included))
        .withColumn("bin", F.floor(RANK_BINS * F.col("rank") / (1 + F.col("rank"))))
    )
    # Words by bin, summed up in rank order, show where each source's sample ends.
    bins = ranked.where("chance > 0").groupBy("of", "bin").agg(
        F.sum("size").alias("words"), F.first("wanted").alias("wanted")
    )
    running = Window.partitionBy("of").orderBy("bin")
    last = (
        bins.withColumn("before", F.sum("words").over(running) - F.col("words"))
        .where(F.col("before") < F.col("wanted"))
        .groupBy("of")
        .agg(F.max("bin").alias("last_bin"), F.max("before").alias("before"))
        .withColumnRenamed("of", "ending")
    )
    ranked = ranked.join(last, F.col("of").eqNullSafe(F.col("ending")), "left")
    inside = Window.partitionBy("of").orderBy("rank", "doc_id", "size")
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    sampled = F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(False)).cast("int")
    at_end = F.col("bin").eqNullSafe(F.col("last_bin")) & F.col("bin").isNotNull()
    chosen = (
        ranked.where(at_end)
        .withColumn("sampled", (middle <= F.col("wanted")).cast("int"))
        .unionByName(ranked.where(~at_end).withColumn("sampled", sampled))
    )
    copies = F.col("whole") + F.col("sampled")
    return chosen.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )
