"""PageRank over a graph too large for one machine, to a stated precision.

A page without links shares its weight evenly among all pages.  That share only scales the
result, so the rounds leave it out and the weights are divided by their sum at the end.
What is left is ``y = 1 + damping * (weights handed over by linking pages)``, summed round
by round: every round adds what walks one link longer bring in.  Pages carry their links along,
so a round is one shuffle, and gains for the same page are summed before it.  Several rounds
run in one plan before their sums are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.session import new_run_dir

ROUNDS_PER_PLAN = 10


def page_rank(pages: DataFrame, edges: DataFrame, damping: float = 0.85,
              precision: float = 5e-7) -> DataFrame:
    """``url, weight, in_links, out_links`` of every page; the weights sum to 1.

    ``pages``: distinct ``url``.  ``edges``: distinct ``src, dst``, both among the pages and
    different from each other.  The rounds end once no page can still gain more than
    ``precision`` of its weight.
    """
    spark = pages.sparkSession
    run = new_run_dir(spark, "page-rank")
    outs = edges.groupBy(F.col("src").alias("url")).agg(F.collect_list("dst").alias("links"))
    ins = edges.groupBy(F.col("dst").alias("url")).agg(F.count("*").alias("in_links"))
    # total: what a page has so far; gain: what the latest round brought; before: the one before.
    (pages.select("url").join(outs, "url", "left").join(ins, "url", "left")
     .select("url", F.lit(1.0).alias("total"), F.lit(1.0).alias("gain"), F.lit(0.0).alias("before"),
             F.coalesce("links", F.array().cast("array<string>")).alias("links"),
             F.coalesce("in_links", F.lit(0)).alias("in_links"))
     .write.parquet(f"{run}/state-0"))
    step = 0
    while True:
        state = spark.read.parquet(f"{run}/state-{step}")
        if step and _may_still_gain(state, damping) <= precision:
            break
        for _ in range(ROUNDS_PER_PLAN):
            state = _one_round(state, damping)
        step += 1
        state.write.parquet(f"{run}/state-{step}")
    whole = state.select(F.sum("total")).scalar()
    return state.select("url", (F.col("total") / whole).alias("weight"), "in_links",
                        F.size("links").cast("bigint").alias("out_links"))


def _one_round(state: DataFrame, damping: float) -> DataFrame:
    """Hand each page's latest gain on along its links."""
    share = F.col("gain") * damping / F.size("links")
    own = F.struct("url", F.lit(0.0).alias("new"), F.struct("total", "gain", "links", "in_links").alias("page"))
    given = F.transform("links", lambda to: F.struct(to.alias("url"), share.alias("new"),
                                                     F.lit(None).alias("page")))
    return (state.select(F.inline(F.concat(F.array(own), given)))
            .groupBy("url").agg(F.sum("new").alias("new"), F.first("page", ignorenulls=True).alias("page"))
            .select("url", (F.col("page.total") + F.col("new")).alias("total"), F.col("new").alias("gain"),
                    F.col("page.gain").alias("before"), "page.links", "page.in_links"))


def _may_still_gain(state: DataFrame, damping: float) -> float:
    """The largest share of its weight that any page can still gain in all rounds to come.

    Two bounds hold, and the smaller one counts.  All pages together gain at most `damping`
    times as much in each round as in the one before.  And if no page gained more than
    `ratio` times its gain before, none ever will again.
    """
    found = state.agg(F.max(F.col("gain") / F.col("total")).alias("gain"), F.sum("gain").alias("all"),
                      F.max(F.try_divide("gain", "before")).alias("ratio")).first()
    if not found["all"]:
        return 0.0
    bounds = [found["all"] * damping / (1 - damping)]
    if found["ratio"] < 1:
        bounds.append(found["gain"] * found["ratio"] / (1 - found["ratio"]))
    return min(bounds)
