"""Iterative computations on graphs: page scores and connected components.

Every turn is written to the shared folder, so plans stay short and a lost
executor costs one turn. Sums and minima combine before the shuffle; the few rows of a
hub that are left are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyframe.session import stored, stored_by_key

#: Most turns after which page values are scaled. Without scaling, rests only shrink.
SCALED_TURNS = 20
#: Later turns that are planned together before the result is written.
STEPS = 3


def _pass_on(state: DataFrame, shares: DataFrame, damping: float, least: float) -> DataFrame:
    """Nodes whose rest exceeds ``least`` times their base add it to their value and pass it on."""
    large = F.abs("rest") > least * F.col("base")
    kept = state.select("node", "base", F.when(large, F.col("value") + F.col("rest")).otherwise(F.col("value")).alias("value"),
                        F.when(large, 0.0).otherwise(F.col("rest")).alias("rest"))
    passed = state.where(large).select(F.col("node").alias("src"), "rest").join(shares, "src").select(
        F.col("dst").alias("node"), F.lit(0.0).alias("base"), F.lit(0.0).alias("value"),
        (damping * F.col("share") * F.col("rest")).alias("rest"))
    return kept.unionByName(passed).groupBy("node").agg(*(F.sum(c).alias(c) for c in ("base", "value", "rest")))


def page_scores(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.00045) -> DataFrame:
    """Importance ``node, score`` of each node of the links ``src, dst``.

    A node's score is ``(1 - damping) / N`` and ``damping`` times what its links
    bring: each node shares its score among the links that leave it, and one
    without any shares it among all nodes. Repeated links and self-links count.

    Sharing among all nodes only scales the scores. So this solves
    ``y = 1 + damping * (what links bring)``, and ``y`` is divided by its sum at the
    end. Nodes that no link enters have ``y = 1``, and what they bring is the fixed
    ``base`` of the others. These have a ``value`` and a ``rest``, by which the value
    misses its equation. In each turn, nodes with a large rest add it to their value
    and pass it on along their links; the links stay where they are stored.

    If no rest exceeds ``tolerance`` times its base, every value is within that share
    of the exact one, since the bases bring forth ``y`` itself. The division can
    double the error.
    """
    spark = edges.sparkSession
    links = edges.groupBy("src", "dst").agg(F.count("*").alias("n")).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "src")
    leaving = links.groupBy("src").agg(F.sum("n").alias("all"))
    with stored_by_key(links.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share")),
                       "src", "page-shares") as shares:
        entered = shares.select(F.col("dst").alias("src")).distinct().withColumn("entered", F.lit(True))
        fixed = F.when(F.col("entered").isNull(), F.col("share")).otherwise(0.0)
        state = shares.join(entered, "src", "left").groupBy(F.col("dst").alias("node")).agg(
            (1 + damping * F.sum(fixed)).alias("base")).select("node", "base", F.lit(0.0).alias("value"), F.col("base").alias("rest"))
        state = stored(state, "page-values")
        scaled = 0
        while True:
            for _ in range(1 if scaled < SCALED_TURNS else STEPS):
                state = _pass_on(state, shares, damping, tolerance / 2)
            seen = Observation()
            state = stored(state.observe(seen, F.sum("base").alias("base"), F.sum("rest").alias("rest"),
                                         F.max(F.abs("rest") / F.col("base")).alias("worst")), "page-values")
            if (seen.get["worst"] or 0) <= tolerance:
                break
            # One factor for all values that lets the rests cancel out saves most turns.
            factor = seen.get["base"] / (seen.get["base"] - seen.get["rest"])
            if scaled < SCALED_TURNS and abs(factor - 1) > tolerance / 4:
                scaled += 1
                state = state.select("node", "base", (factor * F.col("value")).alias("value"),
                                     ((1 - factor) * F.col("base") + factor * F.col("rest")).alias("rest"))
            else:
                scaled = SCALED_TURNS
        others = stored(shares.select(F.col("src").alias("node")).distinct().join(state, "node", "left_anti"), "page-values")
    found = state.select("node", "value").unionByName(others.select("node", F.lit(1.0).alias("value")))
    total = found.agg(F.sum("value").alias("total"))
    return found.crossJoin(F.broadcast(total)).select("node", (F.col("value") / F.col("total")).alias("score"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: the smallest node that a chain of edges connects with each node.

    Direction and repetition make no difference. In turn, all larger neighbours
    of a node are linked to its smallest one, then the node and its smaller
    neighbours are. This flattens chains quickly, and a hub's edges are never
    gathered.
    """
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    nodes = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    links = stored(pairs.where("high <> low").distinct(), "components")
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        outer = (both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.where("least < high").select("high", F.col("least").alias("low"))).distinct())
        lowest = outer.groupBy("high").agg(F.min("low").alias("least"))
        inner = (outer.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(lowest.select("high", F.col("least").alias("low"))).distinct())
        after = stored(inner, "components")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))
