"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its queue has sent up to and including it, divided
by the queue's weight.  Taking all queues' documents in order of that time up
to the budget gives each source words in proportion to its weight; a source
that runs out leaves its share to the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.shared import NO_ID, WORD, stored

#: Slices of each shuffled queue; running totals are taken per slice, then inside it.
SLICE_BITS = 12

#: Slices of virtual time up to the expected end of the mix.
TIME_SLOTS = 65_536


@dataclass(frozen=True)
class Mix:
    """A computed mix.

    ``sources``: source, weight, source_size, target.
    ``documents``: doc_id, source, size, source_size, target and times, the
    virtual finish times of the copies the mix takes (empty: not taken).
    """

    sources: DataFrame
    documents: DataFrame


def cycled_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """source and weight: the weights dealt in turn to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return (docs.select("source").distinct()
            .withColumn("weight", F.get(values, place % len(weights))))


def mix_sources(docs: DataFrame, weights: DataFrame, passes: int = 3,
                seed: int = 0) -> Mix:
    """Choose how often each document is taken so that sources reach their weights.

    The budget is the number of words in ``docs``.  A source is read at most
    ``passes`` times; what it can't fill is shared by the others by weight.
    Documents are taken whole, so a source misses its target by less than
    one document.  The shuffle is a hash of seed and doc_id: reruns agree.

    A null or blank text has size 0 and is never taken.  A null source is a
    source like any other.  Repeated rows are separate documents.  Sources
    absent from ``weights`` are left out.
    """
    sized = stored(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = stored(_targets(sized, weights, passes))
    timed = stored(_finish_times(sized, sources, seed))
    copies = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                         lambda k: (k * F.col("source_size") + F.col("sent")) / F.col("weight"))
    last = _last_time(timed.withColumn("times", copies), sources)
    taken = timed.withColumn("times", F.when(F.col("size") > 0, F.filter(copies, lambda t: t <= last))
                             .otherwise(F.array().cast("array<double>")))
    return Mix(sources.select("source", "weight", "source_size", "target"),
               taken.select("doc_id", "source", "size", "source_size", "target", "times"))


def draw(docs: DataFrame, mix: Mix) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in order of virtual time.

    Rows that share a doc_id, or have none, are taken alike.
    """
    times = (mix.documents.filter(F.size("times") > 0).dropDuplicates(["doc_id"])
             .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("__id"), F.col("times").alias("__times")))
    return (docs.join(times, F.coalesce(docs["doc_id"], F.lit(NO_ID)) == times["__id"])
            .withColumn("__time", F.explode("__times"))
            .orderBy("__time", "__id").select(*[docs[c] for c in docs.columns]))


def _targets(sized: DataFrame, weights: DataFrame, passes: int) -> DataFrame:
    """Per source: lane (a number for it), weight, source_size, target.

    Sources fill up in order of limit / weight.  With the first ones full, the
    rest of the budget gives the others ``level`` words per unit of weight;
    the first source whose limit lies above that level shows which were full.
    """
    limit = F.col("source_size") * passes
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("named"), "weight")
    return (sizes.join(known, F.col("source").eqNullSafe(F.col("named"))).drop("named")
            .withColumn("fills_at", limit / F.col("weight"))
            .withColumn("lane", F.row_number().over(order))
            .withColumn("left", F.sum("source_size").over(every)
                        - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(after))
            .withColumn("level", F.coalesce(
                F.min_by("level", F.when(F.col("level") <= F.col("fills_at"), F.col("lane")))
                .over(every), F.max("fills_at").over(every)))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .select("lane", "source", "weight", "source_size", "target", "level"))


def _finish_times(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Adds sent: the words a document's shuffled source has sent once it is through.

    Totals of slices are summed first, so that no task reads a whole source.
    """
    named = sources.withColumnRenamed("source", "named")
    queued = (sized.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
              .withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("slice", F.shiftrightunsigned("ticket", 64 - SLICE_BITS)))
    earlier = (Window.partitionBy("lane").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (queued.groupBy("lane", "slice").agg(F.sum("size").alias("slice_size"))
               .select("lane", "slice",
                       F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("lane", "slice").orderBy("ticket", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (queued.withColumn("inside", F.sum("size").over(inside))
            .join(offsets, ["lane", "slice"])
            .withColumn("sent", F.col("offset") + F.col("inside"))
            .drop("ticket", "slice", "offset", "inside"))


def _last_time(timed: DataFrame, sources: DataFrame) -> Column:
    """The virtual time at which the budget is spent.

    Slots of virtual time are totalled first; only the slot in which the budget
    runs out is put in exact order.
    """
    ends = sources.agg(F.max("level"), F.sum("source_size")).first()
    level, budget = ends[0], ends[1]
    if not budget:
        return F.lit(0.0)
    slot = F.least(F.floor(F.col("time") / F.lit(level) * TIME_SLOTS), F.lit(2 * TIME_SLOTS))
    sends = (timed.filter("size > 0").select("lane", "doc_id", "size", F.explode("times").alias("time"))
             .withColumn("slot", slot))
    so_far = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = (sends.groupBy("slot").agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(so_far))
            .filter(F.col("total") >= budget).orderBy("slot").first())
    if full is None:
        return F.lit(float("inf"))
    exact = (Window.orderBy("time", "lane", "doc_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (sends.filter(F.col("slot") == full["slot"])
            .withColumn("total", F.sum("size").over(exact) + (full["total"] - full["words"]))
            .filter(F.col("total") <= budget).agg(F.max("time")).first()[0])
    start = full["slot"] * level / TIME_SLOTS
    return F.lit(float(last if last is not None else start * (1 - 1e-12)))
