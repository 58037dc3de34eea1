"""Distributed connected components for graphs too large for a single task or machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from shoptrail.llm.corpus import ScratchDirectory
from shoptrail.operators.joins import salted_lookup

LINKS_AT_ONCE = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``id`` in a bigint edge list to its ``root``, the smallest id in its component.

    Roots get no row of their own, and edges with a null endpoint are dropped. Two steps alternate
    until every component is a star. First, each task contracts its local edges, which are
    partitioned by their larger endpoint so that a star's edges do not pile up in one task. Then
    pointer jumping redirects each edge to its root's own root.
    """
    edges = edges.dropna().select(
        greatest(*edges.columns).alias("id"), least(*edges.columns).alias("root")
    )
    edges = edges.where("id != root").mapInArrow(_contract_partition, edges.schema)
    while True:
        partitioned = edges.repartition("id").sortWithinPartitions("id")
        edges = scratch.keep(partitioned.mapInArrow(_contract_partition, edges.schema))
        endpoints = edges.selectExpr("stack(2, id, root, root, NULL) AS (root, above)")
        unconverged = scratch.keep(
            endpoints.groupBy("root")
            .agg(F.min("above").alias("above"), F.count("*").alias("uses"))
            .where("above IS NOT NULL AND uses > 1")
        )
        if unconverged.isEmpty():
            return edges
        edges_with_parent = salted_lookup(edges, unconverged, ["root"])
        edges = edges_with_parent.select("id", coalesce("above", "root").alias("root"))


def label_components(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Label each node from 0 to ``count - 1`` with the smallest node in its component."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= LINKS_AT_ONCE:
            # The largest id may have more edges in the next batch, so keep its edge buffered.
            star_edges = _to_star_edges(np.hstack(buffer))
            yield pa.record_batch(list(star_edges[:, :-1]), ["id", "root"])
            buffer = [star_edges[:, -1:]]
    if buffer:
        yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["id", "root"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = ids[label_components(*endpoints.reshape(2, -1), len(ids))]
    return np.stack([ids[ids != roots], roots[ids != roots]])
