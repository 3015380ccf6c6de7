"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregate, so a round is as parallel as the
edge table.  The driver only loops over rounds and reads one number per
round (how much changed).  The per-node state of every round is written
with ``checkpoint()`` to the shared ``spark.checkpoint.dir``, which cuts the
lineage: a lost executor never replays earlier rounds.

Edges are undirected: columns ``src`` and ``dst``, each edge once.
Nodes with a very high degree are skewed join keys; adaptive execution
splits their partitions (the join inputs are large for such nodes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised under ``spark.checkpoint.dir``, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def directed(edges: DataFrame, *extra: str) -> DataFrame:
    """Both directions of every undirected edge: src, dst, extra columns."""
    return edges.select("src", "dst", *extra).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *extra)
    )


def few_edges(links: DataFrame, node: str, other: str) -> DataFrame:
    """Edges (src, dst) with the same connected groups as ``links``, where every ``node`` is linked to a few smaller nodes.

    A node keeps its link to the smallest one only, to which its other
    neighbours are linked instead.  Nodes of a large group mostly have the
    same neighbours, so these edges are few.
    """
    stars = links.groupBy(F.col(node).alias("node")).agg(F.collect_set(other).alias("others"))
    edges = stars.select(F.explode(F.array_append("others", F.col("node"))).alias("src"), F.array_min("others").alias("dst"))
    return edges.where("src != dst").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Each node of ``edges`` with ``component``, the smallest node id of its component.

    Min-label propagation with pointer jumping: every round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label.  Labels only decrease and stay inside the component, so at the
    fixed point every node holds its component's minimum.
    """
    both = checkpointed(directed(edges))
    labels = checkpointed(
        both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.min("src")).alias("label"))
    )
    for _ in range(max_rounds):
        seen = (
            both.join(labels, both["dst"] == labels["node"])
            .groupBy(both["src"].alias("node"))
            .agg(F.min("label").alias("m"))
        )
        stepped = labels.join(seen, "node").select("node", F.least("label", "m").alias("label"))
        target = stepped.select(F.col("node").alias("t"), F.col("label").alias("tl"))
        jumped = checkpointed(
            stepped.join(target, stepped["label"] == target["t"], "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("tl"), F.col("label"))).alias("label")
            )
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError("connected components did not converge")


WEDGE_BLOCK = 2048


def _wedges(oriented: DataFrame, block_size: int) -> DataFrame:
    """Pairs (v1, v2) of out-neighbours of each node u, each pair once.

    A node's out-neighbours are cut into ceil(out-degree / block_size) hash
    blocks and the self-join runs per (node, block, block), so no join key
    pairs more than ``block_size ** 2`` rows.
    """
    out_degree = oriented.groupBy("u").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("_blocks")
    )
    tagged = oriented.join(out_degree, "u").withColumn(
        "_block", F.pmod(F.xxhash64("v"), F.col("_blocks")).cast("int")
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = tagged.select(
        "u", F.col("v").alias("v1"), F.col("dv").alias("d1"), F.col("_block").alias("_bi"), every_block.alias("_bj")
    )
    b = tagged.select(
        F.col("u").alias("u2"), F.col("v").alias("v2"), F.col("dv").alias("d2"),
        every_block.alias("_bi2"), F.col("_block").alias("_bj2"),
    )
    cond = (
        (a["u"] == b["u2"])
        & (a["_bi"] == b["_bi2"])
        & (a["_bj"] == b["_bj2"])
        & (F.struct("d1", "v1") < F.struct("d2", "v2"))
    )
    return a.join(b.hint("merge"), cond).select("u", "v1", "v2")


def triangle_counts(edges: DataFrame, block_size: int = WEDGE_BLOCK) -> DataFrame:
    """Each node of ``edges`` with the number of triangles containing it (0 allowed).

    Edges are oriented from the lower-ranked to the higher-ranked end, rank
    being (degree, id).  Every triangle is then found exactly once, as two
    out-edges of its lowest-ranked node closed by the third edge, and no
    node has more than about sqrt(2 * edges) out-edges: a hub's edges mostly
    point into it, so it never opens a quadratic number of wedges.  Nodes
    with many out-edges still have their wedges formed in blocks
    (``block_size``), spread over many join keys.
    """
    both = directed(edges)
    degree = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    ranked = (
        edges.join(degree.select(F.col("node").alias("src"), F.col("deg").alias("ds")), "src")
        .join(degree.select(F.col("node").alias("dst"), F.col("deg").alias("dd")), "dst")
    )
    src_first = F.struct("ds", "src") < F.struct("dd", "dst")
    oriented = ranked.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.when(src_first, F.col("dd")).otherwise(F.col("ds")).alias("dv"),
    )
    wedges = _wedges(oriented, block_size)
    closing = edges.select(F.col("src").alias("lo"), F.col("dst").alias("hi"))
    triangles = wedges.join(
        closing,
        (F.least("v1", "v2") == closing["lo"]) & (F.greatest("v1", "v2") == closing["hi"]),
    ).select("u", "v1", "v2")
    per_node = triangles.select(F.explode(F.array("u", "v1", "v2")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return degree.select("node").join(per_node, "node", "left").select(
        "node", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")
    )


def pagerank(
    edges: DataFrame,
    weight: str,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    rounds_per_check: int = 5,
    max_rounds: int = 10_000,
) -> DataFrame:
    """Weighted PageRank of an undirected graph in which every node has an edge.

    score(v) = (1 - d)/N + d * sum over neighbours u of score(u) * w(u,v) / W(u),
    with W(u) the total weight at u; scores sum to 1.  The iteration starts
    from the weighted-degree distribution (the walk's own stationary
    distribution without teleporting).  A walk on an undirected graph has only
    real eigenvalues, so Chebyshev's method applies: a round goes on from the
    two rounds before it and comes as near as three or four plain ones.  Every
    ``rounds_per_check`` rounds the scores are checkpointed and compared with
    the previous checkpoint; the loop stops once no score moved by more than
    ``tolerance`` relative to itself.  The two totals (N and the weight sum)
    are single numbers read by the driver.
    """
    both = directed(edges, weight)
    total = checkpointed(both.groupBy("src").agg(F.sum(weight).alias("_w")))
    # A row without ``p`` leads from every node to itself and keeps its earlier scores.
    steps = both.join(total, "src").select("src", "dst", (F.col(weight) / F.col("_w")).alias("p"))
    walk = checkpointed(steps.unionByName(total.select("src", F.col("src").alias("dst"), F.lit(None).cast("double").alias("p"))))
    sums = total.agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("w")).first()
    nodes, grand = sums["n"], float(sums["w"] or 0)
    start = (F.col("_w") / F.lit(grand)).alias("score")
    scores = checkpointed(total.select(F.col("src").alias("node"), start, F.lit(0.0).alias("before")))
    done, step = 0, 1.0
    while done < max_rounds:
        nxt = scores
        for _ in range(rounds_per_check):
            own = F.lit(step * (1 - damping) / nodes) + F.lit(1 - step) * F.col("before")
            flow = F.coalesce(F.lit(step * damping) * F.col("score") * F.col("p"), own)
            nxt = (
                walk.join(nxt, walk["src"] == nxt["node"])
                .select(F.col("dst").alias("node"), flow.alias("next"), F.when(F.col("p").isNull(), F.col("score")).alias("last"))
                .groupBy("node")
                .agg(F.sum("next").alias("score"), F.max("last").alias("before"))
            )
            step = 1 / (1 - damping**2 * step / (4 if done or step > 1 else 2))
        nxt = checkpointed(nxt)
        done += rounds_per_check
        moved = (
            nxt.join(scores.select("node", F.col("score").alias("old")), "node")
            .agg(F.max(F.abs((F.col("score") - F.col("old")) / F.col("score"))).alias("m"))
            .first()["m"]
        )
        scores = nxt
        if moved is None or moved <= tolerance:
            return scores.drop("before")
    raise RuntimeError("pagerank did not converge")


UNION_ROUNDS = 20


def hops_through_groups(members: DataFrame, source: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Breadth-first distances between nodes that share a group, from the node in ``source``.

    ``members`` has the columns ``node`` and ``group``.  Returns node, hops for
    every node reachable, the source itself with 0.  A round goes from the
    newest nodes to their groups and back to the groups' members, so no pair
    of nodes is formed.  Groups of the newest nodes were used in the round
    before or never, and their members are new or among the newest nodes, so
    each round only looks back by one.
    """
    members = checkpointed(members.select("node", "group").distinct())
    newest = checkpointed(source.select("node", F.lit(0).alias("hops")))
    reached, used = newest, None
    for round_no in range(1, max_rounds + 1):
        groups = members.join(newest.select("node"), "node").select("group").distinct()
        if used is not None:
            groups = groups.join(used, "group", "left_anti")
        used = checkpointed(groups)
        newest = checkpointed(
            members.join(used, "group").select("node").distinct()
            .join(newest.select("node"), "node", "left_anti")
            .select("node", F.lit(round_no).alias("hops"))
        )
        if newest.isEmpty():
            return reached
        reached = reached.unionByName(newest)
        if round_no % UNION_ROUNDS == 0:
            reached = checkpointed(reached)
    raise RuntimeError("breadth-first search did not finish")
