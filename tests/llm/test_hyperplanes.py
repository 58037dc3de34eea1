import itertools
import math
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm import buckets
from shoptrail.llm.hyperplanes import HyperplaneLSH, find_near_duplicate_vectors
from shoptrail.llm.queries import embedding_dedup
from tests.llm.samples import component_ids, documents, read_table_rows, to_row_multiset
from tests.support import data_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_clusters(rows):
    unit_vectors = {}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [0], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vectors[i] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (i, j)
        for (i, (block_key_a, a)), (j, (block_key_b, b)) in itertools.combinations(
            unit_vectors.items(), 2
        )
        if block_key_a == block_key_b and a @ b >= 0.93
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(itertools.chain(*edges))
    assignments = enumerate(zip(ids, component_ids(ids, edges)))
    return Counter(
        (vec_id, degrees[i], root, vec_id == root) for i, (vec_id, root) in assignments
    )


def test_clusters_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ITEMS", 16)
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=32)
    cluster = [
        centroid + rng.normal(size=32) * stddev for stddev in np.linspace(0, 0.5, 200)
    ]
    arc = [
        [math.cos(step * 0.3), math.sin(step * 0.3), *[0] * 30] for step in range(15)
    ]
    vectors = [
        list(vector)
        for vector in [*cluster, *cluster[::7], *arc, *rng.normal(size=(200, 32))]
    ]
    rows = [
        (int(vec_id), vector, 1)
        for vec_id, vector in zip(rng.permutation(1000), vectors)
    ]
    base = list(centroid)
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, *base[1:]],
        [math.nan, *base[1:]],
        [math.inf, *base[1:]],
    ]
    rows += [
        (2_000 + i, vector, 1)
        for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (3_000, base, 2),
        (3_001, base, None),
        (3_002, base, None),
        (3_003, base[:31], 1),
    ]
    rows += [(None, base, 1), rows[0], (3_004, [3e38] * 4, 1), (3_005, [1e-40] * 4, 1)]
    result_df = find_near_duplicate_vectors(
        documents(spark, rows, VECTORS_SCHEMA), miss_rate=1e-7
    )
    assert to_row_multiset(result_df) == brute_force_clusters(rows)


def test_query_matches_brute_force(spark):
    rows = read_table_rows("embeddings", "vec_id", "embedding", "label")
    assert to_row_multiset(
        embedding_dedup(spark, data_dir("sf0.01"))
    ) == brute_force_clusters(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(documents(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("vectors", [0, 10**4, 10**9])
def test_meets_target_miss_rate_at_any_input_size(vectors):
    lsh = HyperplaneLSH.sized(0.93, vectors, 1e-4)
    collision_probability = (1 - math.acos(0.93) / math.pi) ** lsh.bits
    assert 0.5e-4 < (1 - collision_probability) ** lsh.tables <= 1e-4
