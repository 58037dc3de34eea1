"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, STOC 2002)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm import buckets
from shoptrail.llm.arrays import to_struct_array, flatten_lists, mix, matrix_to_lists
from shoptrail.llm.components import connected_components
from shoptrail.llm.corpus import ScratchDirectory, materialize
from shoptrail.llm.tasks import apply_arrow_kernel
from shoptrail.operators.joins import lookup, salted_lookup

# Target number of unrelated vectors per bucket, used to choose the number of bits per table.
BUCKET_SIZE = 16
MIN_BITS = 8

# A candidate pair is pruned only if its Hamming distance is more than this many standard errors
# above the distance expected at the similarity threshold.
SAFETY_MARGIN = 5.5
ROUNDING_MARGIN = 1e-9

VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(value, x -> x != 0)
    AND forall(value, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``tables`` hash tables, each keyed by the signs of ``bits`` random projections."""

    threshold: float
    bits: int
    tables: int

    @classmethod
    def sized(cls, threshold: float, n_vectors: int, miss_rate: float) -> HyperplaneLSH:
        """Choose the number of bits from ``n_vectors``, then enough tables to meet ``miss_rate``."""
        bits = max(MIN_BITS, (n_vectors // BUCKET_SIZE).bit_length())
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            threshold,
            bits,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
        )

    def sketch(self, vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        """Return each vector's bucket keys, namespaced by scope, and its packed sign bits."""
        values, offsets = _normalise_vectors(vectors)
        dims = np.diff(offsets)
        n_planes = self.bits * self.tables
        signs = np.zeros((len(vectors), 64 * math.ceil(n_planes / 64)), bool)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            planes = np.random.RandomState(dim).standard_normal((dim, n_planes))
            signs[rows, :n_planes] = (
                values[offsets[rows, None] + np.arange(dim)] @ planes > 0
            )
        sketches = np.packbits(signs, axis=1).view(np.int64)
        table_seeds = mix(
            mix(scopes.to_numpy())[:, None] + np.arange(self.tables, dtype=np.uint64)
        )
        keys = mix(table_seeds + self.band_keys(sketches))
        return to_struct_array(
            buckets=matrix_to_lists(keys.view(np.int64)),
            sketch=matrix_to_lists(sketches),
        )

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        signs = np.unpackbits(
            sketches.view(np.uint8), axis=1, count=self.bits * self.tables
        )
        return sum(
            signs[:, bit :: self.bits].astype(np.uint64) << bit
            for bit in range(self.bits)
        )

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_planes = self.bits * self.tables
        flip_prob = math.acos(self.threshold) / math.pi
        max_distance = n_planes * flip_prob + SAFETY_MARGIN * math.sqrt(
            n_planes * flip_prob * (1 - flip_prob) + 1
        )
        return (
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1) <= max_distance
        )

    def links(
        self, values: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        unit_vectors = _normalise_vectors(values)[0].reshape(len(values), -1)
        return (unit_vectors @ unit_vectors.T)[left, right] >= self.threshold

    def within_half_angle(self, vectors: pa.Array, centres: pa.Array) -> pa.Array:
        """Check whether each vector is within half the threshold angle of its centre.

        Such vectors are guaranteed to be linked to that centre and to each other.
        """
        (vector_values, offsets), (centre_values, _) = _normalise_vectors(
            vectors
        ), _normalise_vectors(centres)
        cosines = np.add.reduceat(vector_values * centre_values, offsets[:-1])
        return pa.array(
            cosines >= math.sqrt((1 + self.threshold) / 2) + ROUNDING_MARGIN
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, miss_rate: float = 1e-4
) -> DataFrame:
    """Cluster near-duplicate ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same label and dimension are linked if their cosine similarity, computed in double
    precision, is at least ``threshold``. There are no false positives. A pair exactly at the
    threshold is missed with probability ``miss_rate``, and more similar pairs far less often.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Duplicate rows are linked to each other and get identical results.
    Null ids sort last. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    digest = struct(xxhash64("label", "value"), xxhash64(lit(1), "value", "label"))
    rows = embeddings.select("vec_id", "label", col("embedding").alias("value"))
    rows = rows.withColumn("digest", when(expr(VALID_VECTOR_FILTER), digest))
    with ScratchDirectory(embeddings.sparkSession) as scratch:
        distinct_vectors = scratch.keep(
            rows.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("vec_id"),
                count("*").alias("copies"),
                first("value").alias("value"),
                first(xxhash64("label", size("value"))).alias("scope"),
            )
            .withColumn("id", monotonically_increasing_id())
        )
        (max_scope_size,) = (
            distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()
        )
        scheme = HyperplaneLSH.sized(threshold, max_scope_size or 0, miss_rate)
        clustered = _cluster_vectors(distinct_vectors, scheme, scratch).select(
            "digest", "n_links", "component_id"
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize(
            salted_lookup(
                scratch.keep(rows.select("vec_id", "digest")), clustered, ["digest"]
            ).select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _cluster_vectors(
    vectors: DataFrame, scheme: HyperplaneLSH, scratch: ScratchDirectory
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to distinct vectors.

    Vectors within half the threshold angle of their leader form a clique (the ``ball`` column),
    so their links can be counted without pairwise comparisons.
    """
    sketch_schema = "struct<buckets: array<bigint>, sketch: array<bigint>>"
    sketched = vectors.withColumn(
        "sketched", apply_arrow_kernel(scheme.sketch, sketch_schema, "value", "scope")
    )
    sketches = sketched.select(
        "id", "copies", size("value").alias("length"), "sketched.*"
    )
    members = buckets.build_neighbourhoods(scratch.keep(sketches), scratch)
    values = vectors.select("id", "value")
    cliques = scratch.keep(
        buckets.find_leader_pairs(members, values, scheme, scratch)
        .where(
            apply_arrow_kernel(
                scheme.within_half_angle, "boolean", "value", "leader_value"
            )
        )
        .select("id", col("leader").alias("root"))
    )
    cross_edges = buckets.find_cross_group_edges(
        members, cliques, values, scheme, scratch
    )

    assigned = lookup(vectors, cliques, ["id"]).withColumn(
        "ball", coalesce("root", "id")
    )
    assigned = scratch.keep(assigned.select("id", "vec_id", "digest", "copies", "ball"))
    internal_counts = assigned.groupBy("ball").agg(
        (F.sum("copies") - 1).alias("inside")
    )
    external_counts = cross_edges.groupBy("id").agg(F.sum("n_links").alias("outside"))
    link_counts = lookup(
        salted_lookup(assigned, internal_counts, ["ball"]), external_counts, ["id"]
    ).selectExpr("id", "vec_id", "digest", "inside + coalesce(outside, 0) AS n_links")
    roots = connected_components(
        cliques.unionByName(cross_edges.select("id", "root")), scratch
    )
    return buckets.with_component_id(link_counts, roots, "vec_id", scratch)


def _normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, L2-normalised vectors and their offsets.

    Each vector is first divided by its largest absolute value to avoid overflow when squaring.
    """
    values, offsets = flatten_lists(vectors)
    values = values.astype(np.float64)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths),
        offsets,
    )
