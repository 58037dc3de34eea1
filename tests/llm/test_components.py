import random

import pyarrow as pa

from shoptrail.llm import components
from shoptrail.llm.corpus import ScratchDirectory
from tests.llm.samples import component_ids
from tests.support import make_df


def test_finds_components_of_path_star_and_random_graphs_across_partitions(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(300, leaf) for leaf in range(301, 400)],
        *[(499, leaf) for leaf in range(400, 499)],
        *[(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)],
    ]
    degenerate_edges = [(950, 950), (951, None), (None, None), edges[0]]
    with ScratchDirectory(spark) as scratch:
        edges_df = make_df(
            spark, "a bigint, b bigint", edges + degenerate_edges
        ).repartition(8)
        roots = sorted(
            map(tuple, components.connected_components(edges_df, scratch).collect())
        )
    expected = enumerate(component_ids(range(1000), edges))
    assert roots == [(node, root) for node, root in expected if node != root]


def test_contraction_keeps_one_edge_for_node_spanning_batches(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 2)
    batches = [
        pa.record_batch({"id": [9, 9], "root": roots}) for roots in ([4, 3], [2, 1])
    ]
    contracted = pa.Table.from_batches(
        components._contract_partition(iter(batches))
    ).to_pydict()
    edges = list(zip(*contracted.values()))
    assert [root for node, root in edges if node == 9] == [1]
    assert {component_ids(range(10), edges)[node] for node in (1, 2, 3, 4, 9)} == {1}
