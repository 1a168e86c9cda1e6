"""Aggregate each node's descendants in a hierarchy that may have cycles or multiple parents.

A transitive closure would be quadratic in the length of a chain. Instead, single-parent nodes form
a forest whose subtree totals are computed by pointer doubling, using one row per node and
O(log depth) iterations. This is exact except on cycles and for ancestors of multi-parent nodes,
where a descendant can be reached by more than one path. In this non-tree subgraph (flagged by the
`tangled` column), ordinary subtrees are collapsed into their parent and unbranched chains are
contracted to single edges. Shortest paths are computed only between the remaining junction nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.operators.blocks import with_running_aggregates
from perkmill.operators.joins import join_lookup
from perkmill.sources.scratch import materialize

_CHAIN_BLOCK_BITS = 16


def aggregate_descendants(links: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate each node's direct and indirect descendants, excluding the node itself.

    Args:
        links: Edges from `node` to `parent`. Duplicates, nulls and self-loops are ignored.
        weights: `node` and `weight`, at most one row per node. Missing weights default to zero.

    Returns:
        One row per `node` that has descendants, with `children` (direct child count), `members`
        (descendant count), `depth` (maximum shortest-path distance to a descendant) and `weight`
        (total descendant weight).
    """
    links = links.filter(F.col("node") != F.col("parent")).select("node", "parent")
    links = materialize(links.distinct())
    nodes = _sum_subtrees(_init_subtrees(links, weights))
    non_tree_nodes = nodes.filter("tangled")
    totals = nodes.filter(~F.col("tangled"))
    if not non_tree_nodes.isEmpty():
        non_tree_links = materialize(
            join_lookup(links, non_tree_nodes.select("node"), "node", "semi")
        )
        totals = (
            _sum_non_tree_nodes(non_tree_links, _collapse_subtrees(nodes))
            .join(non_tree_nodes.select("node", "children", "own_weight"), "node")
            .unionByName(totals, allowMissingColumns=True)
        )
    return totals.filter(F.col("children") > 0).select(
        "node",
        "children",
        (F.col("size") - 1).alias("members"),
        F.col("height").alias("depth"),
        (F.col("weight") - F.col("own_weight")).alias("weight"),
    )


def _init_subtrees(links: DataFrame, weights: DataFrame) -> DataFrame:
    """Initialize single-node subtrees. Flag multi-parent nodes and their parents as `tangled`."""
    multi_parent_flags = links.groupBy("node").agg((F.count("*") > 1).alias("forks"))
    endpoints = join_lookup(links, multi_parent_flags, "node").select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "node"),
        "parent",
        "forks",
    )
    single_parent = F.when((F.col("is_parent") == 0) & ~F.col("forks"), F.col("parent"))
    nodes = endpoints.groupBy("node").agg(
        F.min(single_parent).alias("parent"),
        F.sum("is_parent").alias("children"),
        F.max("forks").alias("tangled"),
    )
    weight = F.coalesce("weight", F.lit(0))
    return nodes.join(weights, "node", "left").withColumns(
        {
            "own_weight": weight,
            "weight": weight,
            "size": F.lit(1).cast("bigint"),
            "height": F.lit(0).cast("bigint"),
            "ancestor": F.col("parent"),
        }
    )


def _sum_subtrees(nodes: DataFrame) -> DataFrame:
    """Compute subtree totals by pointer doubling, and flag nodes on cycles as `tangled`.

    Before each iteration, a node holds the totals of descendants fewer than `stride` edges away and
    points to the ancestor exactly `stride` edges up. The set of referenced ancestors shrinks with
    every iteration until only nodes on cycles remain.
    """
    stride, ancestor_count = 1, None
    while True:
        descendant_totals = (
            nodes.filter(all_not_null("ancestor"))
            .groupBy(F.col("ancestor").alias("node"))
            .agg(
                F.struct(
                    *_subtree_aggregates(), F.max("tangled").alias("tangled")
                ).alias("deeper")
            )
        )
        next_ancestors = nodes.select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("onward")
        )
        nodes = materialize(
            join_lookup(
                nodes.join(descendant_totals, "node", "left"),
                next_ancestors,
                "ancestor",
            )
            .withColumns(
                {
                    "size": F.col("size") + F.coalesce("deeper.size", F.lit(0)),
                    "weight": F.col("weight") + F.coalesce("deeper.weight", F.lit(0)),
                    "height": F.coalesce(F.col("deeper.height") + stride, "height"),
                    "tangled": F.greatest("tangled", "deeper.tangled"),
                    "received": F.col("deeper").isNotNull(),
                    "ancestor": F.col("onward"),
                }
            )
            .drop("deeper", "onward")
        )
        previous_count = ancestor_count
        ancestor_count = nodes.filter("received").count()
        if ancestor_count in (0, previous_count):
            return nodes.withColumn("tangled", F.col("tangled") | F.col("received"))
        stride *= 2


def _collapse_subtrees(nodes: DataFrame) -> DataFrame:
    """Aggregate each non-tree node with the ordinary subtrees attached to it."""
    non_tree_nodes = nodes.filter("tangled")
    own_totals = non_tree_nodes.select(
        "node", F.col("own_weight").alias("weight")
    ).withColumns({"size": F.lit(1), "height": F.lit(0)})
    subtrees = _merge(
        nodes.filter(~F.col("tangled")).select(*_parent_rollup_columns(F.lit(1)))
    )
    return _merge(own_totals.unionByName(subtrees.join(non_tree_nodes, "node", "semi")))


def _sum_non_tree_nodes(links: DataFrame, collapsed_nodes: DataFrame) -> DataFrame:
    """Compute `size`, `weight` and `height` over each non-tree node and its descendants."""
    rank, height = F.col("rank"), F.col("height")
    ranked_nodes = materialize(_rank_chain_nodes(links).join(collapsed_nodes, "node"))
    junctions = ranked_nodes.filter(rank == 0).drop("foot", "rank")
    chain_nodes = ranked_nodes.filter(rank > 0)
    contracted_links = materialize(
        join_lookup(links, ranked_nodes, "node")
        .join(junctions.select(F.col("node").alias("parent")), "parent", "semi")
        .select(F.col("foot").alias("node"), "parent", (rank + 1).alias("links"))
    )
    chain_nodes = join_lookup(
        chain_nodes, contracted_links.withColumnRenamed("node", "foot"), "foot"
    )
    local_totals = _merge(
        junctions.unionByName(
            chain_nodes.select(*_parent_rollup_columns(F.col("links") - rank))
        )
    )
    local_totals = local_totals.join(
        junctions.select("node", height.alias("own_height")), "node"
    )
    self_paths = junctions.select(
        "node", F.col("node").alias("parent"), F.lit(0).alias("links")
    )
    paths = materialize(
        join_lookup(
            _find_shortest_paths(contracted_links).union(self_paths),
            local_totals,
            "node",
        )
    )
    junction_totals = _merge(paths.select(*_parent_rollup_columns(F.col("links"))))
    return junction_totals.unionByName(_sum_chains(chain_nodes, paths))


def _rank_chain_nodes(links: DataFrame) -> DataFrame:
    """Find each node's base junction (`foot`) and distance from it (`rank`, zero for junctions).

    A node is inside a chain if it has exactly one incoming and one outgoing edge, and neither edge
    branches at either end. Ranks are computed by pointer doubling. On a cycle with no junction, the
    node with the lowest ID is used as the base.
    """
    single_parent_nodes = (
        links.groupBy("node").count().filter(F.col("count") == 1).select("node")
    )
    single_child_nodes = (
        links.groupBy("parent").count().filter(F.col("count") == 1).select("parent")
    )
    chain_links = join_lookup(
        join_lookup(links, single_parent_nodes, "node", "semi"),
        single_child_nodes,
        "parent",
        "semi",
    )
    inner_nodes = chain_links.toDF("below", "node").join(chain_links, "node", "semi")
    nodes = links.select(F.explode(F.array("node", "parent")).alias("node")).distinct()

    def build_candidate(is_inner: Column, node: Column, rank: Column) -> Column:
        return F.struct(
            is_inner.alias("is_inner"), node.alias("foot"), rank.alias("rank")
        )

    initial_candidate = build_candidate(
        all_not_null("below"), F.col("node"), F.lit(0).cast("bigint")
    )
    nodes = materialize(
        nodes.join(inner_nodes, "node", "left").withColumn("best", initial_candidate)
    )
    stride, descendant_best = 1, F.col("further")
    max_chain_length = nodes.filter("best.is_inner").count()
    while stride <= max_chain_length and not nodes.filter("best.is_inner").isEmpty():
        candidate = build_candidate(
            descendant_best["is_inner"],
            descendant_best["foot"],
            descendant_best["rank"] + stride,
        )
        best = F.least("best", F.when(descendant_best.isNotNull(), candidate))
        nodes = materialize(
            join_lookup(
                nodes, nodes.toDF("below", "onward", "further"), "below"
            ).select("node", F.col("onward").alias("below"), best.alias("best"))
        )
        stride *= 2
    return nodes.select("node", "best.foot", "best.rank")


def _sum_chains(chain_nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute chain node totals as the base junction's totals plus the chain's running totals.

    If the junction above the chain (`parent`) has a path back to the base, the chain is part of a
    cycle. The base totals then already include the whole chain, and distances from nodes higher up
    the chain are measured around the cycle.
    """
    rank = F.col("rank")
    is_top = F.col("node") == F.col("top")
    chains = chain_nodes.filter(rank == 1).select("foot", F.col("parent").alias("top"))
    off_chain_height = F.when(is_top, F.col("own_height")).otherwise(
        F.col("height")
    ) + F.col("links")
    base_totals = (
        join_lookup(paths.withColumnRenamed("parent", "foot"), chains, "foot", "inner")
        .groupBy("foot")
        .agg(
            F.sum("size").alias("foot_size"),
            F.sum("weight").alias("foot_weight"),
            F.max(off_chain_height).alias("foot_height"),
            F.max(F.when(is_top, F.col("links"))).alias("way_back"),
        )
    )
    block = F.shiftright(rank, _CHAIN_BLOCK_BITS)
    bucketed = materialize(
        chain_nodes.withColumns({"block": block, "depth": rank - F.col("height")})
    )
    prefix_aggs = with_running_aggregates(
        bucketed, ["foot"], rank, ["size", "weight"], ["depth"]
    )
    suffix_aggs = with_running_aggregates(
        bucketed.withColumn("block", -block), ["foot"], -rank, [], ["depth"]
    )
    suffix_aggs = suffix_aggs.select(
        "foot", (rank - 1).alias("rank"), F.col("running_depth").alias("upper")
    )

    def compute_total(name: str) -> Column:
        chain_total = F.when(
            F.col("way_back").isNull(), F.col(f"running_{name}")
        ).otherwise(0)
        return (F.col(f"foot_{name}") + chain_total).alias(name)

    cycle_height = F.col("links") - F.col("upper") + F.col("way_back")
    height = rank + F.greatest("foot_height", -F.col("running_depth"), cycle_height)
    return join_lookup(
        prefix_aggs.join(suffix_aggs, ["foot", "rank"], "left"), base_totals, "foot"
    ).select(
        "node", compute_total("size"), compute_total("weight"), height.alias("height")
    )


def _find_shortest_paths(contracted_links: DataFrame) -> DataFrame:
    """Find the shortest distance (`links`) from each `node` to each ancestor by path doubling."""
    paths = materialize(contracted_links.withColumn("hops", F.lit(1)))
    stride = 1
    while not (frontier := paths.filter(F.col("hops") == stride)).isEmpty():
        extended = (
            frontier.select(
                "node", F.col("parent").alias("via"), F.col("links").alias("before")
            )
            .join(paths.withColumnRenamed("node", "via"), "via")
            .select(
                "node",
                "parent",
                F.col("links") + F.col("before"),
                F.col("hops") + stride,
            )
        )
        candidates = paths.union(extended).filter(F.col("node") != F.col("parent"))
        shortest = candidates.groupBy("node", "parent").agg(
            F.min(F.struct("links", "hops")).alias("best")
        )
        paths = materialize(shortest.select("node", "parent", "best.*"))
        stride = stride * 2
    return paths.drop("hops")


def _parent_rollup_columns(links: Column) -> list[Column | str]:
    height = F.col("height") + links
    return [F.col("parent").alias("node"), "size", "weight", height.alias("height")]


def _subtree_aggregates() -> list[Column]:
    return [
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("height").alias("height"),
    ]


def _merge(subtrees: DataFrame) -> DataFrame:
    return subtrees.groupBy("node").agg(*_subtree_aggregates())
