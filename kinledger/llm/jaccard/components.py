"""Connected components, labelled by their minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.llm.frames import join_stored
from kinledger.operators.components import connected_components
from kinledger.settings import Limits
from kinledger.sources.scratch import Scratch


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory graph with nodes 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def find_connected_components(
    edges: DataFrame, scratch: Scratch, task_edges: int
) -> DataFrame:
    """Return each `node` and its `component`, given edges with long columns `a` and `b`. Self-loops are ignored.

    Each task first contracts its own edges to stars, in chunks of about `task_edges`. If at most that many edges remain,
    a final single-partition pass completes the labelling; otherwise distributed contraction is used.
    """

    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        nodes, endpoints = np.unique(
            np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        return pa.record_batch(
            {
                "a": nodes,
                "b": nodes[find_local_components(len(nodes), *np.split(endpoints, 2))],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > task_edges:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    forest = scratch.stage(
        edges.filter("a <> b").mapInArrow(contract_partition, "a long, b long")
    )
    if forest.count() <= task_edges:
        return scratch.stage(
            forest.coalesce(1)
            .mapInArrow(contract_partition, "a long, b long")
            .toDF("node", "component")
        )
    labelled = scratch.stage(
        connected_components(
            forest, scratch.stage, Limits.of(edges.sparkSession).heavy_key_rows
        )
    )
    min_nodes = scratch.stage(
        labelled.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    joined = join_stored(labelled, min_nodes, ["component"], spread_by="node")
    return scratch.stage(joined.selectExpr("node", "lowest AS component"))
