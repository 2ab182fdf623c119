"""Graph algorithms as iterated DataFrame joins and aggregations.

Both algorithms keep every vertex and edge in DataFrames; each round is a
join plus a hash aggregation, and the driver only loops over rounds and
reads one convergence number per round.  Lineage is cut by checkpointing
to the session's shared checkpoint folder every round, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def component_roots(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``node, root`` for every node with an edge to another.

    ``edges``: ``src, dst`` of any one ordered type; the root is the smallest node of the component.
    Each round links all larger neighbours of a node to its smallest one, then does the same for the
    smaller neighbours, until only stars are left. Paths shrink by a constant factor a round, so long
    chains need few rounds, and the loop ends only when nothing changes any more.
    """
    links = _cut(edges.where(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
    mark = None
    while True:
        ends = links.select(F.col("hi").alias("lo"), F.col("lo").alias("least")).unionAll(
            links.select("lo", F.col("lo").alias("least")))
        smallest = ends.groupBy("lo").agg(F.min("least").alias("least"))
        links = links.join(smallest, "lo").select("hi", F.col("least").alias("lo")).distinct()
        smallest = links.groupBy("hi").agg(F.min("lo").alias("least"))
        links = links.join(smallest, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        )).alias("e")).select("e.hi", "e.lo").where("hi != lo").distinct()
        links = _cut(links)
        last, mark = mark, links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == last:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionAll(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def min_label_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connected components labelled by the smallest seed label they contain.

    ``edges``: ``src, dst`` (undirected; one direction is enough).
    ``labels``: ``node, label`` for every node; ``label`` is null for nodes
    that carry no label of their own.  Returns ``node, label`` where label is
    the minimum label in the node's component (null if it has none).
    """
    rooted = labels.join(component_roots(edges), "node", "left").select(
        "node", "label", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("smallest"))
    return rooted.join(smallest, "root").select("node", F.col("smallest").alias("label"))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 1000) -> DataFrame:
    """PageRank of a weighted directed graph; ``edges``: ``src, dst, weight``.

    rank(p) = (1-d)/N + d * (sum over q->p of rank(q) * w(q,p) / out(q) + dangling / N),
    iterated from the uniform vector until the largest change is below ``tol / N``, a part of the
    average rank (the remaining error is then below tol / N * d / (1 - d)).  Each round is one
    Spark job: the new ranks are checkpointed (each round reads the previous
    ranks twice, so without a cut the plan would double every round) and a
    single aggregation over them yields both the largest change and the
    dangling mass for the next round.
    """
    spark = edges.sparkSession
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = _cut(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")))
    nodes = _cut(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
                 .join(out.withColumnRenamed("src", "node"), "node", "left")
                 .select("node", F.col("out_weight").isNull().alias("dangling")))
    stats = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("dangling"), F.lit(1)))).first()
    n = stats[0]
    if n == 0:
        return spark.createDataFrame([], "page string, rank double")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling = stats[1] / n
    for _ in range(max_rounds):
        incoming = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        base = (1 - damping) / n + damping * dangling / n
        new = ranks.join(incoming, "node", "left").select(
            "node", "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = _cut(new)
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.select("node", "dangling", "rank")
        if delta < tol / n:
            break
    else:
        raise RuntimeError(f"PageRank has not converged in {max_rounds} rounds; the last change was {delta}")
    return ranks.select(F.col("node").alias("page"), "rank")
