import random

import pytest

from meteomart.llm.components import connected_components
from tests.builders import table, collect_sorted_tuples
from tests.llm.graphs import reference_connected_components

RNG = random.Random(5)
SHUFFLED_NODES = RNG.sample(range(-150, 150), 300)
GRAPHS = {
    "none": [],
    "path": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub with repeats and a loop": [(500, leaf) for leaf in range(150)] * 2 + [(7, 7)],
    "sparse": [(RNG.randrange(500), RNG.randrange(500)) for _ in range(300)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_finds_components_when_edges_span_multiple_tasks(spark, tmp_path, name):
    edges = GRAPHS[name]
    result = connected_components(
        table(spark, "a long, b long", edges), str(tmp_path), links_per_task=120
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
