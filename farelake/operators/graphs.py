"""Graph algorithms implemented as iterative joins and aggregations over a `source`/`target` edge table.

Neither the graph nor a node's adjacency list is ever collected in one place. State is checkpointed to shared
storage every few iterations, which truncates lineage and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import semi_join, anti_join, lookup_join, union_by_name
from farelake.scratch import materialize, materialize_with_metric

CHECKPOINT_INTERVAL = 5
BITS_PER_MASK = 64


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply `step` a fixed number of times. It must reference the state only once, or the plan grows exponentially."""
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
        state = step(state)
    return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` with its component's smallest node (`component`) and `size`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the lowest hash, and the edges are relabelled. This removes a constant fraction of the nodes regardless
    of topology, so even a long chain needs only a logarithmic number of progressively cheaper iterations.
    Each hash seed is used twice: a hub first takes its lowest neighbour's label, then its other neighbours do.
    """
    endpoints = ("source", "target")
    contractions = []
    for iteration in count():
        non_loop_edges = edges.filter(F.col("source") != F.col("target"))
        distinct_edges = (
            non_loop_edges.select(F.least(*endpoints), F.greatest(*endpoints))
            .toDF(*endpoints)
            .distinct()
        )
        edges, edge_count = materialize_with_metric(distinct_edges, F.count("*"))
        if contractions and not edge_count:
            break
        seed = F.lit(iteration // 2)
        candidate = F.least(
            *(
                F.struct(F.xxhash64(c, seed).alias("hash"), F.col(c).alias("id"))
                for c in endpoints
            )
        )
        leaders = materialize(
            edges.select(
                F.explode(F.array(*endpoints)).alias("node"),
                candidate.alias("candidate"),
            )
            .groupBy("node")
            .agg(F.min("candidate")["id"].alias("leader"))
        )
        contractions.append(leaders)
        for endpoint in endpoints:
            relabelled = lookup_join(
                edges, leaders.withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)

    def undo_last_contraction(labels: DataFrame) -> DataFrame:
        with_roots = lookup_join(
            contractions.pop(), labels.toDF("leader", "root"), "leader"
        )
        return with_roots.select("node", F.coalesce("root", "leader").alias("leader"))

    roots = contractions.pop()
    labels = materialize(iterate(roots, undo_last_contraction, len(contractions)))
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "leader").drop("leader")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `node` in a directed graph with one edge per pair, weighted by `weight`.

    Dangling nodes (those without outgoing edges) distribute their score evenly across all nodes. Their total
    is tracked in a virtual node with a null ID, which also distributes the teleport probability. Each
    iteration is then a single join and sum, with no separate pass to compute that total.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_with_metric(
        edges.select(F.explode(F.array("source", "target")).alias("target")).distinct(),
        F.count("*"),
    )
    uniform_share = 1 / max(node_count, 1)
    virtual_node = F.lit(None).cast(edges.schema["target"].dataType)

    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    normalized_edges = lookup_join(edges, outflow, "source").select(
        "source",
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
        F.lit(0.0).alias("base"),
    )
    virtual_out_links = nodes.withColumns(
        {
            "source": virtual_node,
            "share": F.lit(uniform_share),
            "base": F.lit((1 - damping) * uniform_share),
        }
    )
    node_links = normalized_edges.unionByName(virtual_out_links)
    # Links into dangling nodes also feed the virtual node. A zero-weight self-loop retains it if there are none.
    dangling_nodes = anti_join(
        nodes, edges.select(F.col("source").alias("target")), "target"
    )
    virtual_in_links = semi_join(node_links, dangling_nodes, "target").withColumn(
        "target", virtual_node
    )
    virtual_self_loop = edges.sparkSession.range(1).select(
        virtual_node, virtual_node, F.lit(0.0), F.lit(0.0)
    )
    links = materialize(
        union_by_name(
            [node_links, virtual_in_links, virtual_self_loop.toDF(*node_links.columns)]
        )
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contribution = F.col("base") + damping * F.col("share") * F.col("score")
        scored_links = lookup_join(
            links, scores.withColumnRenamed("target", "source"), "source", how="inner"
        )
        return scored_links.groupBy("target").agg(F.sum(contribution).alias("score"))

    initial_scores = (
        links.filter(F.col("source").isNull())
        .groupBy("target")
        .agg(F.sum("share").alias("score"))
    )
    scores = iterate(initial_scores, propagate_scores, iterations)
    return scores.filter(F.col("target").isNotNull()).withColumnRenamed(
        "target", "node"
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum total `cost` to each reachable `node` from any `node` in `origins`.

    Costs must be non-negative. Uses Bellman-Ford, relaxing only edges from nodes that improved in the previous
    iteration. A zero-cost self-loop on every node carries its best cost forward through the same join.
    """
    nodes = (
        edges.select(F.col("target").alias("node"))
        .unionByName(origins.select("node"))
        .distinct()
    )
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0).alias("cost"),
    )
    non_loop_edges = edges.filter(F.col("source") != F.col("target")).select(
        self_loops.columns
    )
    links = materialize(
        non_loop_edges.unionByName(self_loops).withColumnRenamed("cost", "link_cost")
    )
    is_self_loop = F.col("source") == F.col("target")

    def relax(costs: DataFrame) -> DataFrame:
        candidates = lookup_join(
            links, costs.withColumnRenamed("node", "source"), "source", how="inner"
        )
        min_cost = F.min(F.col("cost") + F.col("link_cost"))
        previous_cost = F.min(F.when(is_self_loop, F.col("cost")))
        return (
            candidates.filter(is_self_loop | F.col("improved"))
            .groupBy(F.col("target").alias("node"))
            .agg(
                min_cost.alias("cost"),
                (~min_cost.eqNullSafe(previous_cost)).alias("improved"),
            )
        )

    costs = origins.select(
        "node", F.lit(0).alias("cost"), F.lit(True).alias("improved")
    )
    improving = True
    while improving:
        costs, improving = materialize_with_metric(
            iterate(costs, relax, CHECKPOINT_INTERVAL), F.bool_or("improved")
        )
    return costs.drop("improved")


def reach_by_hops(memberships: DataFrame) -> DataFrame:
    """For each `node`, count the other nodes (`reached`) that are exactly `hops` away.

    Any two nodes in a `group` are one hop apart; `memberships` has one row per node and group. Pairs within
    a group are never enumerated. This is a multi-source breadth-first search in which each node is one bit
    of a 64-bit mask, and a hop is two bitwise ORs: from nodes to their groups and back. Reachability is
    symmetric, so the number of bits set at a node equals the number of nodes that it can reach.
    """
    memberships = materialize(memberships)
    # These IDs are consecutive within a partition, and materializing them keeps them stable.
    indexed_nodes = (
        memberships.select("node")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    initial_masks = indexed_nodes.select(
        "node",
        F.expr(f"number DIV {BITS_PER_MASK}").alias("block"),
        F.expr(f"shiftleft(1L, int(number % {BITS_PER_MASK}))").alias("mask"),
    )
    bit_count_metric = F.sum(F.bit_count("mask"))

    def propagate_masks(masks: DataFrame, from_col: str, to_col: str) -> DataFrame:
        return (
            memberships.join(masks, from_col)
            .groupBy(to_col, "block")
            .agg(F.bit_or("mask").alias("mask"))
        )

    def count_bits(masks: DataFrame, hops: int, sign: int) -> DataFrame:
        return masks.select(
            "node",
            F.lit(hops).alias("hops"),
            (F.bit_count("mask") * sign).alias("bits"),
        )

    masks, total = materialize_with_metric(initial_masks, bit_count_metric)
    deltas = []
    for hops in count(1):
        group_masks = propagate_masks(masks, "node", "group")
        new_masks, new_total = materialize_with_metric(
            propagate_masks(group_masks, "group", "node"), bit_count_metric
        )
        deltas += [count_bits(new_masks, hops, 1), count_bits(masks, hops, -1)]
        if new_total == total:
            break
        masks, total = new_masks, new_total
    reached = (
        union_by_name(deltas)
        .groupBy("node", "hops")
        .agg(F.sum("bits").alias("reached"))
    )
    return reached.filter(F.col("reached") > 0)
