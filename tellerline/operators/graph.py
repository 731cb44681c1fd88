"""Graph algorithms over (`node`, `group`) membership rows, where nodes that share a group are neighbours.

Groups are never expanded into pairwise edges, so a group of any size costs one row per member. Each iteration is
materialized to shared scratch storage, which truncates the lineage and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tellerline.operators.reshaping import union_by_name
from tellerline.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    skew_aware_join,
    salted_join,
)
from tellerline.sources.scratch import materialize_with_count


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a `component` label to every node that has a neighbour. Connected nodes share a label.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each member is first linked to its group's minimum node. Every node then merges into the node with the lowest hash
    among itself and its neighbours, using a new seed per iteration. Each iteration eliminates a constant fraction of the
    nodes, so even long chains converge quickly.
    """
    representatives = memberships.groupBy("group").agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    star_edges = salted_join(
        memberships,
        representatives.filter(col("members") > 1),
        ["group"],
        size="members",
    )
    edges, edge_count = _build_undirected_edges(star_edges)
    mappings = []
    while edge_count:
        mappings.append(_find_min_hash_neighbours(edges, seed=len(mappings)))
        # The mapping has at most two nodes per edge, which bounds its size for the broadcast check.
        edges, edge_count = _build_undirected_edges(
            _contract_edges(edges, broadcast_if_small(mappings[-1], 2 * edge_count))
        )

    labels = (
        mappings.pop() if mappings else edges.withColumnRenamed("other", "component")
    )
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = skew_aware_join(mapping, final_labels, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for every node reachable from a `node` in `sources`.

    Runs a multi-source breadth-first search, with ties going to the smallest source. Single-member groups connect nothing
    and are dropped up front. Visited groups are pruned whenever the frontier is large enough to justify the rewrite.
    """
    distinct_memberships = memberships.distinct()
    shared_groups = (
        distinct_memberships.groupBy("group").count().filter(col("count") > 1)
    )
    links, link_count = materialize_with_count(
        skew_aware_join(distinct_memberships, shared_groups, ["group"], "left_semi"),
        "shared-groups",
    )
    min_source = F.min("source").alias("source")

    frontier, frontier_size = materialize_with_count(
        sources.select("node", col("node").alias("source")).distinct(), "frontier"
    )
    levels = [frontier]
    while frontier_size:
        frontier_links = skew_aware_join(
            links, broadcast_if_small(frontier, frontier_size), ["node"], "inner"
        )
        groups = frontier_links.groupBy("group").agg(min_source)
        # A small frontier can span many groups, so check their count too, unless the whole link table is broadcastable.
        groups = (
            broadcast(groups)
            if is_broadcastable(link_count)
            else broadcast_if_small(groups)
        )
        neighbours = (
            skew_aware_join(links, groups, ["group"], "inner")
            .groupBy("node")
            .agg(min_source)
        )
        if frontier_size * 10 > link_count:
            links, link_count = materialize_with_count(
                skew_aware_join(links, groups, ["group"], "left_anti"),
                "unvisited-groups",
            )
        # An already visited neighbour can only be in the current or previous level.
        unvisited = neighbours.join(union_by_name(*levels[-2:]), "node", "left_anti")
        frontier, frontier_size = materialize_with_count(unvisited, "frontier")
        levels.append(frontier)
    return union_by_name(
        *(
            level.select("node", lit(hops).alias("hops"), "source")
            for hops, level in enumerate(levels)
        )
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a `component`: the node with the lowest hash among itself and its neighbours."""
    endpoints = [col("node"), col("other")]
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), endpoint.alias("id"))
        for endpoint in endpoints
    )
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"),
        least(*hashed_endpoints).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["id"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    # Each pass relabels `node` and reverses the edge, so two passes relabel both endpoints.
    for _ in range(2):
        edges = (
            skew_aware_join(edges, mapping, ["node"], "inner")
            .select("other", "component")
            .toDF("node", "other")
        )
    return edges


def _build_undirected_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges between `node` and `other`, excluding self-loops, and their count."""
    edges = pairs.filter(col("node") != col("other")).select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize_with_count(edges.distinct(), "edges")
