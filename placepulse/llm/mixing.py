"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words: its weight's share of the mix, but never more than ``max_copies`` times what
it has; what a small source can't fill is shared out among the others. A source's documents then all get the
same whole number of copies for certain, and a sample of them gets one copy more.

That sample is drawn in Pareto order. A document ``i`` with inclusion probability ``p`` and uniform random number
``u`` ranks by ``(u / (1 - u)) / (p / (1 - p))``, and documents are taken in that order until the source's words
are reached, so the size of the sample is fixed although the probabilities are unequal: they grow with the square
root of a document's length. The random numbers are hashes of the document ids, so reruns agree.

Texts are read once for their word counts and never shuffled. The cut in a source's order is found from sums over
``RANK_BINS`` bins of the order, then within the one bin that holds it, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_COPIES = 2
# Bins of a source's random order; one of them is sorted in full.
RANK_BINS = 4096

_WORD = r"[^\x20\x09-\x0D]+"
_CERTAIN = 1 - 1e-9


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``(source, source_size, typical_pull, target)``, one row per source.

    Sources in code-point order (NULL last) take the weights in turn. The targets add up to ``share`` times all
    words: each is the smaller of ``max_copies * source_size`` and ``level * weight``. The level is the largest
    that any split into filled and unfilled sources asks for, which a running sum over the sources, ordered by
    how soon they fill up, gives without trying them one by one. The work here is on one row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * F.sqrt("size")), F.sum("size")).alias("typical_pull"),
    )
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", F.col("source_size") * max_copies
    )
    by_filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    filled = F.coalesce(F.sum("limit").over(by_filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * share
    levels = weighted.withColumn("asked", (wanted - filled) / open_weight)
    target = F.least(F.col("limit").cast("double"), F.max("asked").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "typical_pull", "target")


def _rank(doc_id: Column, seed: int) -> Column:
    """A document's place in its source's random order, between 0 and 1; smaller is taken earlier."""
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) * F.lit(2.0**-53) + F.lit(2.0**-54)
    extra = F.try_divide(F.col("target"), F.col("source_size"))
    pull = F.try_divide(F.sqrt("size"), F.col("typical_pull"))
    p = F.greatest(F.lit(1 - _CERTAIN), F.least(F.lit(_CERTAIN), (extra - F.floor(extra)) * pull))
    odds = (u / (1 - u)) / (p / (1 - p))
    return odds / (1 + odds)


def plan_mix(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """What each source gives to the mix, from ``sizes`` (``doc_id``, ``source``, ``size``).

    One row per source: its targets, ``whole`` copies of every document and ``cut``, the last place in the random
    order that still gets one copy more (NULL: none). Documents equal in id and size share their place.
    """
    targets = materialize(
        source_targets(sizes, weights, share, max_copies)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    ranked = (
        _of_source(sizes.where("size > 0"), targets)
        .withColumn("rank", _rank(F.col("doc_id"), seed))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS).cast("int"))
    )
    bins = ranked.groupBy("source", "bin", "missing").agg(F.sum("size").alias("words"))
    before = F.coalesce(
        F.sum("words").over(
            Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    last_bins = materialize(
        bins.withColumn("before", before)
        .where((F.col("before") < F.col("missing")) & (F.col("missing") <= F.col("before") + F.col("words")))
        .select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before")
    )
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    running = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (
        ranked.join(last_bins, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
        .withColumn("reached", F.col("before") + running)
        .where(F.col("reached") + F.col("size") / 2 <= F.col("missing"))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.max("rank").alias("cut"))
    )
    # Without a document taken in the last bin, the order is cut at the bin's start.
    starts = last_bins.select(F.col("cut_source").alias("bin_source"), (F.col("cut_bin") / RANK_BINS).alias("start"))
    return materialize(
        targets.join(starts, F.col("source").eqNullSafe(F.col("bin_source")), "left")
        .join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .withColumn("cut", F.coalesce("cut", "start"))
        .select("source", "source_size", "typical_pull", "target", "whole", "cut")
    )


def _of_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``per_source`` has for their source, NULL being a source of its own."""
    table = per_source.withColumnRenamed("source", "of_source")
    return rows.join(table, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def copies(seed: int = 0) -> Column:
    """Copies of a document in the mix, for rows that hold its ``doc_id``, ``size`` and the plan of its source."""
    more = F.coalesce(_rank(F.col("doc_id"), seed) <= F.col("cut"), F.lit(False)) & (F.col("size") > 0)
    return (F.col("whole") + more.cast("int")).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``, size in words."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target`` of its source, and the words ``taken``.

    NULL texts have size 0 and give nothing, NULL sources are one source, and an empty table gives no rows.
    Documents are taken whole, once or several times; a source misses its target by at most half a document.
    """
    sizes = materialize(document_sizes(docs))
    planned = _of_source(sizes, plan_mix(sizes, seed=seed))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(seed)).cast("long").alias("taken")
    )


def mixed_corpus(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with every row repeated as often as the mix takes it, columns unchanged."""
    plan = plan_mix(materialize(document_sizes(docs)), seed=seed)
    whole_row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        "doc_id", "source", word_count(F.col("text")).alias("size"),
    )
    repeated = _of_source(whole_row, plan).withColumn("copies", copies(seed)).where(F.col("copies") > 0)
    return repeated.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_documents(read_table(spark, source_dir, "documents"))
