import pytest

from kinledger.llm.jaccard.components import find_connected_components
from kinledger.sources.scratch import Scratch
from tests.llm.corpus import frame


@pytest.mark.parametrize("task_edges", [10, 10_000])
def test_labels_components_by_min_node_id_regardless_of_task_size(spark, task_edges):
    edges = (
        [(node, node + 1) for node in range(-3, 5)]
        + [(500, node) for node in range(100, 160)]
        + [(900, 900)]
    )
    with Scratch(spark) as scratch:
        actual = sorted(
            find_connected_components(
                frame(spark, edges, "a long, b long"), scratch, task_edges
            ).collect()
        )
    assert actual == [(node, -3) for node in range(-3, 6)] + [
        (node, 100) for node in (*range(100, 160), 500)
    ]
