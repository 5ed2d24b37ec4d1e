"""Connected components by graph contraction.

Each iteration merges every node into the lowest-ranked node in its neighbourhood. Ranking by id collapses stars and
dense clusters quickly, but converges slowly on a sorted chain. Once an iteration fails to halve the edge count, nodes
are ranked by a reseeded hash instead, which shrinks any graph by a constant fraction per iteration (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020). Either way the number of iterations is logarithmic.

Neighbours are aggregated with a map-side minimum and never collected, and joins on hub nodes are salted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kinledger.operators.skew import HeavyKeys, find_heavy_keys, salted_join


def connected_components(
    edges: DataFrame, stage: Callable[[DataFrame], DataFrame], hub_edges: int
) -> DataFrame:
    """Label each `node` with its `component` (the id of one member), given edges between non-null nodes `a` and `b`.

    Nodes with no edge to another node are omitted, and nodes with more than `hub_edges` edges are treated as hubs.
    `stage` writes a DataFrame to durable storage and reads it back, which truncates lineage and lets an iteration
    survive executor loss.
    """

    def find_hubs(df: DataFrame, column: str, edge_count: int) -> HeavyKeys:
        return (
            find_heavy_keys(df, column, hub_edges)
            if edge_count > hub_edges
            else HeavyKeys(column)
        )

    iterations = []
    remaining_edges = stage(_normalize_edges(edges))
    num_edges = remaining_edges.count()
    rank_by_id = True
    while num_edges:
        merge_targets = stage(
            _select_merge_targets(
                remaining_edges, seed=None if rank_by_id else len(iterations)
            )
        )
        iterations.append((merge_targets, num_edges))
        contracted = remaining_edges
        for node_col, other_col in (("a", "b"), ("b", "a")):
            contracted = _relabel_nodes(
                contracted,
                find_hubs(remaining_edges, node_col, num_edges),
                other_col,
                merge_targets,
            )
        remaining_edges = stage(_normalize_edges(contracted))
        prev_num_edges = num_edges
        num_edges = remaining_edges.count()
        rank_by_id = rank_by_id and num_edges <= prev_num_edges / 2
    if not iterations:
        return remaining_edges.selectExpr("a AS node", "b AS component")

    components, _ = iterations.pop()
    for merge_targets, num_edges in reversed(iterations):
        components = _relabel_nodes(
            merge_targets,
            find_hubs(merge_targets, "component", num_edges),
            "node",
            components,
        )
    return components.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank(node: str) -> str:
        return node if seed is None else f"xxhash64({seed}, {node})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"IF({rank('a')} < {rank('b')}, a, b) AS target"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, {rank('target')}) AS component")
    )


def _relabel_nodes(
    df: DataFrame, heavy_keys: HeavyKeys, salt_by: str, components: DataFrame
) -> DataFrame:
    """Replace each node in `heavy_keys.column` with its component label, if it has one."""
    labels = components.selectExpr(f"node AS {heavy_keys.column}", "component AS _name")
    joined = salted_join(df, labels, heavy_keys, salt_by, "left")
    return joined.withColumn(
        heavy_keys.column, coalesce("_name", heavy_keys.column)
    ).drop("_name")
