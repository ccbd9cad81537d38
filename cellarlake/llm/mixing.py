"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated for as
many passes as a document may be used.  A document's virtual finish time is
the number of words its source has delivered by then, divided by the
source's target; the document itself counts by half, so that rounding to whole
documents misses a target by half a document at most.  All queues are merged by finish time in one global range
sort and cut where the budget is spent, so that at every point of the merged
order the sources stand in the ratio of their targets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlake.llm.running import running_total
from cellarlake.session import reliable_checkpoint


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sizes: list[int], weights: list[float], budget: float, most_passes: int) -> list[float]:
    """Share ``budget`` by weight; what exceeds ``most_passes`` times a source's size goes to the others."""
    targets = [0.0] * len(sizes)
    limits = [float(most_passes * size) for size in sizes]
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    while open_sources:
        share = (budget - sum(targets)) / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if share * weights[i] >= limits[i]]
        for i in full or open_sources:
            targets[i] = limits[i] if full else share * weights[i]
        open_sources = [i for i in open_sources if full and i not in full]
    return targets


def rotating_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating, for sources in the order given."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = rotating_weights,
    share: float = 1.0,
    most_passes: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``id, size, source_size, target, passes``.

    ``size`` is the document's number of words and ``passes`` how often the
    mix uses it, at most ``most_passes`` times.  ``weigh`` gives the weights of
    the sources (in code-point order, NULL last; a mix names its sources, so
    the driver holds one row for each), and the budget is ``share`` of all
    words.  Documents without words are used once and cost nothing.  Results
    depend on the rows and ``seed`` alone.
    """
    mixed = _mixed(docs, weigh, share, most_passes, seed, id_column, text_column, source_column)
    return mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "passes")


def _shuffled(id_: Column, seed: int) -> Column:
    return F.xxhash64(id_, F.lit(seed))


def _mixed(
    docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float, most_passes: int, seed: int,
    id_column: str, text_column: str, source_column: str,
) -> DataFrame:
    """What :func:`mix_sources` returns, with each row's source and place in its queue."""
    sized = reliable_checkpoint(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                    count_words(F.col(text_column)).alias("size"))
        .withColumn("shuffled", _shuffled(F.col("id"), seed)),
        "sized_documents",
    )
    totals = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s] for s in sources]
    budget = share * sum(sizes)
    targets = fill_targets(sizes, weigh(sources), budget, most_passes)
    plan = [(s, i, sizes[i], targets[i], sum(sizes[:i])) for i, s in enumerate(sources)]
    planned = sized.sparkSession.createDataFrame(
        plan, "_source string, rank int, source_size bigint, target double, before bigint"
    )
    queued = running_total(
        sized.join(planned, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        [F.col(c) for c in ("rank", "shuffled", "id", "size")], "size", "delivered",
    )
    finish = lambda turn: (turn * F.col("source_size") + F.col("delivered") - F.col("before") - F.col("size") / 2) / F.col("target")
    turns = F.sequence(F.lit(0), F.when(F.col("size") > 0, most_passes - 1).otherwise(0))
    ticket = lambda turn: F.struct(
        F.when(F.col("size") > 0, finish(turn)).otherwise(0.0).alias("finish"),
        F.col("rank"), turn.alias("turn"), F.col("shuffled"), F.col("id"), F.col("size"),
    )
    queued = queued.withColumn("tickets", F.transform(turns, ticket))
    merged = running_total(
        queued.select(F.explode("tickets").alias("ticket")).select("ticket", "ticket.size"),
        [F.col("ticket")], "size", "spent",
    )
    last = merged.where(F.col("spent") <= F.lit(budget)).agg(F.max("ticket").alias("last"))
    return queued.join(F.broadcast(last)).select(
        "id", "source", "shuffled", "size", "source_size", "target",
        F.size(F.filter("tickets", lambda t: t <= F.col("last"))).alias("passes"),
    )


def repeat_documents(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = rotating_weights,
    share: float = 1.0,
    most_passes: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` as the mix uses them: each row as many times as :func:`mix_sources` says, unused rows gone.

    A queue is served in order, so the mix takes all of a source for some
    passes and the front of its queue once more.  The last document served
    therefore tells how often any other is used, and texts stay where they are.
    """
    mixed = _mixed(docs, weigh, share, most_passes, seed, id_column, text_column, source_column)
    served = F.max(F.struct("passes", F.struct("shuffled", "id", "size").alias("place"))).alias("_last")
    ends = mixed.where("size > 0").groupBy(F.col("source").alias("_source")).agg(served)
    size, id_ = count_words(F.col(f"d.`{text_column}`")), F.col(f"d.`{id_column}`")
    place = F.struct(_shuffled(id_, seed).alias("shuffled"), id_.alias("id"), size.alias("size"))
    passes = F.when(size == 0, 1).otherwise(F.col("_last.passes") - F.when(place <= F.col("_last.place"), 0).otherwise(1))
    uses = F.when(passes > 0, F.sequence(F.lit(1), passes))
    return (
        docs.alias("d").join(F.broadcast(ends), F.col(f"d.`{source_column}`").eqNullSafe(F.col("_source")), "left")
        .select(*[F.col(f"d.`{c}`") for c in docs.columns], F.explode(uses).alias("_use"))
        .drop("_use")
    )
