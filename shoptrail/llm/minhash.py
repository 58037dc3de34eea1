"""Near-duplicate document detection using b-bit MinHash (Li and König, WWW 2010)."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    min_by,
    monotonically_increasing_id,
    struct,
)

from shoptrail.llm import buckets
from shoptrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_lists,
    mix,
    concat_ranges,
    matrix_to_lists,
)
from shoptrail.llm.components import connected_components
from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    ScratchDirectory,
    document_order,
    keyed,
    materialize,
    join_document_results,
)
from shoptrail.llm.tasks import apply_arrow_kernel
from shoptrail.llm.words import WHITESPACE, WordBatch
from shoptrail.operators.joins import salted_lookup

ArrayOrColumn = np.ndarray | Column

SKETCH_SCHEMA = "struct<length: bigint, digest: binary, buckets: array<bigint>, sketch: array<bigint>>"

# A candidate pair is pruned only if its estimated similarity is more than this many standard
# errors below the threshold.
SAFETY_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme for sketching texts and comparing candidate pairs.

    The signature holds the lowest ``bits`` bits of each of ``minima`` MinHash values; ``minima``
    must be a multiple of 64. The band length is the largest for which a pair exactly at
    ``threshold`` has a probability of at most ``miss_rate`` of sharing no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 192
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.minima % 64 or not 1 <= self.bits <= 32 or self.shingle_words < 1:
            raise ValueError(
                "MinHash needs 64, 128, ... minima, 1 to 32 bits and whole words."
            )
        if not 0 < self.threshold <= 1 or not self.band_length:
            raise ValueError(
                f"{self.minima} minima can't find a similarity of {self.threshold}."
            )

    @property
    def band_length(self) -> int:
        lengths = range(1, self.minima + 1)
        miss_probs = (
            (1 - self.threshold**length) ** (self.minima // length)
            for length in lengths
        )
        return sum(prob <= self.miss_rate for prob in miss_probs)

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = WordBatch(texts, WHITESPACE)
        starts, ends, offsets = words.windows(self.shingle_words)
        shingles = words.phrases().between(starts, ends).view(np.int64)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return to_list_array(
            shingles[is_first[:-1]], sizes_to_offsets(is_first)[offsets]
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, set digest, buckets, and signature with band keys."""
        shingles, offsets = flatten_lists(self.shingle_sets(texts))
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]
        minhashes = self._minima(shingles, offsets)
        n_bands = self.minima // self.band_length
        keys = (
            minhashes[:, : n_bands * self.band_length]
            .reshape(len(texts), n_bands, -1)
            .sum(axis=2)
        )
        bit_planes = [
            np.packbits(minhashes >> bit & 1 == 1, axis=1) for bit in range(self.bits)
        ]
        short_keys = np.pad(keys.astype(np.uint32), ((0, 0), (0, n_bands % 2)))
        return to_struct_array(
            length=np.diff(offsets),
            digest=pa.array(digests),
            buckets=matrix_to_lists(keys.view(np.int64)),
            sketch=matrix_to_lists(
                np.hstack([*bit_planes, short_keys.view(np.uint8)]).view(np.int64)
            ),
        )

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        short_keys = sketches.view(np.uint32)[:, self.bits * self.minima // 32 :]
        return short_keys[:, : self.minima // self.band_length]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random b-bit collisions."""
        size = self.bits * self.minima // 64
        bit_planes = (left[:, :size] ^ right[:, :size]).reshape(
            len(left), self.bits, size // self.bits
        )
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(bit_planes, axis=1).view(np.uint64)
        ).sum(axis=1)
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return self.estimate(left, right) >= self.threshold - SAFETY_MARGIN * std_error

    def reached(
        self, intersection_size: ArrayOrColumn, total_size: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Check the Jaccard threshold, where ``total_size`` is the sum of the two set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= (total_size - intersection_size) * threshold.numerator
        )

    def links(
        self, values: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs by exact Jaccard similarity, skipping already connected pairs."""
        shingles, offsets = flatten_lists(values)
        distinct, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        present = np.zeros(len(distinct), bool)
        component = np.arange(len(values))
        linked = np.zeros(len(left), bool)
        for item, first, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            pairs = first + np.flatnonzero(
                component[right[first : first + count]] != component[item]
            )
            candidates = right[pairs]
            item_codes = codes[offsets[item] : offsets[item + 1]]
            present[item_codes] = True
            is_shared = present[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            present[item_codes] = False
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            linked[pairs] = self.reached(
                intersection_sizes, sizes[item] + sizes[candidates]
            )
            component[np.isin(component, component[candidates[linked[pairs]]])] = (
                component[item]
            )
        return linked

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum per permutation, rehashed for uniformly distributed bits."""
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = mix(np.arange(1, self.minima + 1))
        hashes32 = shingles.astype(np.uint32) | np.uint32(1)
        starts = offsets[non_empty]
        minhashes = np.zeros((len(offsets) - 1, self.minima), np.uint64)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            minhashes[non_empty, i] = np.minimum.reduceat(hashes32 * multiplier, starts)
        return mix(minhashes + seeds)


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicate documents in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    becomes a single shingle. Documents are linked if the Jaccard similarity of their shingle sets
    meets the threshold. Candidate pairs are generated by LSH banding, pruned by signature and
    verified against the full sets. ``component_id`` is the smallest id in the document's connected
    component, and ``kept`` is true if that is the document's own id.

    Null or blank texts have no shingles and no links. Long texts are not truncated. Each row is
    evaluated on its own text, so duplicate rows get identical results. A null id sorts last and is
    kept only if its component has no other id. Other columns are ignored.
    """
    return _cluster_documents(docs, scheme).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    Kept rows are also deduplicated by id and text, unless they have no words.
    """
    duplicates = (
        _cluster_documents(docs, scheme)
        .where("n_shingles > 0")
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    joined = join_document_results(docs, duplicates)
    deduplicated = joined.where("kept IS NULL")
    if not duplicates.where("kept").isEmpty():
        deduplicated = deduplicated.union(
            joined.where("kept").dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("document.*")


def _cluster_documents(docs: DataFrame, scheme: MinHash) -> DataFrame:
    with ScratchDirectory(docs.sparkSession) as scratch:
        sketch = apply_arrow_kernel(scheme.sketch, SKETCH_SCHEMA, "text").alias(
            "sketched"
        )
        sketches = scratch.keep(keyed(docs, sketch).select(*DOCUMENT_KEY, "sketched.*"))
        distinct_sketches = scratch.keep(
            sketches.where("length > 0")
            .groupBy("digest")
            .agg(
                min_by(struct("*"), struct(*document_order())).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("first.*", "copies", monotonically_increasing_id().alias("id"))
        )
        roots = _roots(docs, distinct_sketches, scheme, scratch)
        id_mapping = distinct_sketches.select("id", "doc_id", "digest")
        components = buckets.with_component_id(id_mapping, roots, "doc_id", scratch)
        component_id = coalesce("component_id", "doc_id")
        return materialize(
            salted_lookup(
                sketches, components.select("digest", "component_id"), ["digest"]
            ).select(
                *DOCUMENT_KEY,
                col("length").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def _roots(
    docs: DataFrame, sketches: DataFrame, scheme: MinHash, scratch: ScratchDirectory
) -> DataFrame:
    """Return the connected component ``root`` of each linked document.

    Full shingle sets are built only for documents that share a bucket.
    """
    members = buckets.build_neighbourhoods(sketches, scratch)
    candidates = sketches.select("id", *DOCUMENT_KEY).join(members, "id", "left_semi")
    shingle_sets = scratch.keep(
        join_document_results(docs, candidates)
        .where("id IS NOT NULL")
        .select(
            "id",
            apply_arrow_kernel(scheme.shingle_sets, "array<bigint>", "text").alias(
                "value"
            ),
        )
        .dropDuplicates(["id"])
    )
    intersection_size = F.size(array_intersect("value", "leader_value")).cast("bigint")
    total_size = F.size("value").cast("bigint") + F.size("leader_value")
    leader_edges = buckets.find_leader_pairs(
        members, shingle_sets, scheme, scratch
    ).where(scheme.reached(intersection_size, total_size))
    groups = connected_components(leader_edges.select("id", "leader"), scratch)
    cross_edges = buckets.find_cross_group_edges(
        members, groups, shingle_sets, scheme, scratch
    )
    if cross_edges.isEmpty():
        return groups
    return connected_components(
        groups.unionByName(cross_edges.select("id", "root")), scratch
    )
