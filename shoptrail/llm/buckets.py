"""Build verified near-duplicate groups from LSH buckets, for any sketch type.

An *item* is one distinct value, however many rows contain it. Items that share a bucket are
candidates, but candidate pairs are never materialized and no bucket is collected into one task:

1. Each bucket's most central item is its *leader*. A leader's buckets form its *neighbourhood*.
2. Each item is compared with one leader, which resolves copies of one original in linear time.
3. The rest of a neighbourhood is split into blocks of bounded size. A task compares a pair of
   blocks, a *tile*: first by sketch, then by full value for the items that pass that prefilter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.llm.arrays import (
    lists_to_matrix,
    flatten_lists,
    list_offsets,
    offsets_to_group_ids,
    batch_slices,
    concat_ranges,
)
from shoptrail.llm.components import label_components
from shoptrail.llm.corpus import ScratchDirectory
from shoptrail.llm.repeats import find_duplicates
from shoptrail.llm.tasks import apply_arrow_kernel
from shoptrail.operators.joins import lookup, salted_lookup

# A block holds about BLOCK_ITEMS items, or fewer if their total length exceeds BLOCK_LENGTH.
BLOCK_ITEMS = 512
BLOCK_LENGTH = 2**18
PAIRS_PER_BATCH = 2**15

TILE_KEY = ["leader", "low", "high"]


class Similarity(Protocol):
    """Operations that tasks need for one sketch type. Sketches are rows of 64-bit integers."""

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return a key per sketch and band. Items in the same bucket have equal keys."""

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the sketch pairs that are similar enough to be worth verifying."""

    def links(
        self, values: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return which pairs of indices into ``values`` match. Pairs are sorted by ``left``."""


def build_neighbourhoods(items: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return one row per item and ``leader`` of a bucket that the item shares with others.

    ``items`` has ``id``, ``copies``, ``length``, ``sketch`` and one bucket per band in ``buckets``.
    The output column ``bands`` lists the bands in which the item's bucket has that leader.
    """
    memberships = find_duplicates(
        items.select("id", posexplode("buckets").alias("band", "bucket")), "bucket"
    )
    centrality = F.sum("occurrences").over(Window.partitionBy("id"))
    memberships = scratch.keep(
        memberships.select("id", "band", "bucket", centrality.alias("company"))
    )
    leaders = memberships.groupBy("bucket").agg(
        max_by("id", struct("company", "id")).alias("leader")
    )
    members = (
        salted_lookup(memberships, leaders, ["bucket"])
        .groupBy("id", "leader")
        .agg(collect_list("band").alias("bands"))
    )
    return scratch.keep(
        members.join(items.select("id", "copies", "length", "sketch"), "id")
    )


def find_leader_pairs(
    members: DataFrame,
    values: DataFrame,
    similarity: Similarity,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return at most one candidate ``leader`` per ``id``, with ``value`` and ``leader_value``."""
    leaders = members.where("id = leader").select(
        "leader", col("sketch").alias("leader_sketch")
    )
    is_candidate = apply_arrow_kernel(
        lambda left, right: pa.array(
            similarity.may_link(lists_to_matrix(left), lists_to_matrix(right))
        ),
        "boolean",
        "sketch",
        "leader_sketch",
    )
    pairs = scratch.keep(
        salted_lookup(members.where("id != leader"), leaders, ["leader"])
        .where(is_candidate)
        .groupBy("id")
        .agg(max_by("leader", struct(size("bands"), "leader")).alias("leader"))
    )
    leader_values = values.selectExpr("id AS leader", "value AS leader_value")
    return salted_lookup(
        pairs.join(values, "id"), leader_values, ["leader"], like=pairs
    )


def find_cross_group_edges(
    members: DataFrame,
    groups: DataFrame,
    values: DataFrame,
    similarity: Similarity,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Verify each candidate pair whose items have different roots in ``groups`` exactly once.

    Returns one row per tile and matched ``id``, with its ``root`` within the tile and ``n_links``,
    the total ``copies`` of its matches there. An item missing from ``groups`` is its own root.
    """
    members_with_root = lookup(members, groups, ["id"]).withColumn(
        "root", coalesce("root", "id")
    )
    tiles = _group_by_tile(_replicate_to_tiles(scratch.keep(members_with_root)))
    candidates = tiles.mapInArrow(
        partial(_prefilter_candidates, similarity), tiles.select(inline("seats")).schema
    )
    return scratch.keep(
        _group_by_tile(candidates.join(values, "id")).mapInArrow(
            partial(_verify_candidates, similarity),
            "id bigint, root bigint, n_links bigint",
        )
    )


def with_component_id(
    items: DataFrame, roots: DataFrame, name: str, scratch: ScratchDirectory
) -> DataFrame:
    """Add ``component_id``, the minimum of column ``name`` over the items with the same root."""
    items_with_root = scratch.keep(
        lookup(items, roots, ["id"]).withColumn("root", coalesce("root", "id"))
    )
    component_ids = items_with_root.groupBy("root").agg(
        F.min(name).alias("component_id")
    )
    return salted_lookup(items_with_root, component_ids, ["root"]).drop("root")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block.

    A neighbourhood's largest group, the core, gets dedicated blocks that are never paired with each
    other. The remaining blocks are paired with every block. A neighbourhood that fits in one block
    is a single tile.
    """
    load = greatest("length", lit(BLOCK_LENGTH // BLOCK_ITEMS))
    core_load = when(col("load") > BLOCK_LENGTH, col("core.load")).otherwise(0)
    layouts = (
        members.groupBy("leader", "root")
        .agg(F.sum(load).alias("load"))
        .groupBy("leader")
        .agg(F.sum("load").alias("load"), F.max(struct("load", "root")).alias("core"))
        .where("core.load < load")
        .select(
            "leader",
            when(core_load > 0, col("core.root")).alias("core"),
            ceil(core_load / BLOCK_LENGTH).alias("core_blocks"),
            ceil((col("load") - core_load) / BLOCK_LENGTH).alias("other_blocks"),
        )
    )
    members_with_layout = salted_lookup(members, layouts, ["leader"]).where(
        "other_blocks > 0"
    )
    return members_with_layout.selectExpr(
        "*",
        """IF(root = core, other_blocks + pmod(xxhash64(id), core_blocks),
                           pmod(xxhash64(id), other_blocks)) AS block""",
        "explode(sequence(0, other_blocks + IF(root = core, 0, core_blocks) - 1)) AS met",
    ).selectExpr(
        "leader",
        "least(block, met) AS low",
        "greatest(block, met) AS high",
        *["block", "id", "root", "copies", "bands", "sketch"],
    )


def _group_by_tile(members: DataFrame) -> DataFrame:
    """Return one row per tile, with its members sorted by block."""
    member = struct("block", *members.drop("block").columns)
    return members.groupBy(*TILE_KEY).agg(
        sort_array(collect_list(member)).alias("seats")
    )


def _iter_candidate_pairs(
    similarity: Similarity, tiles: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member index pairs to verify, each only in the tile of its first shared bucket."""
    members = tiles.flatten()
    offsets = list_offsets(tiles)
    low, high, block, root = (
        members.field(name).to_numpy() for name in ("low", "high", "block", "root")
    )
    sketches = lists_to_matrix(members.field("sketch"))
    keys = similarity.band_keys(sketches)
    bands, band_offsets = flatten_lists(members.field("bands"))
    in_neighbourhood = np.zeros(keys.shape, bool)
    in_neighbourhood[offsets_to_group_ids(band_offsets), bands] = True

    positions = np.arange(len(members))
    tile_ids = offsets_to_group_ids(offsets)
    high_block_starts = offsets[:-1] + np.bincount(
        tile_ids[block == low], minlength=len(tiles)
    )
    right_starts = np.where(low == high, positions + 1, high_block_starts[tile_ids])
    pair_counts = np.where(block == low, offsets[tile_ids + 1] - right_starts, 0)
    for batch_slice in batch_slices(pair_counts, PAIRS_PER_BATCH):
        left = np.repeat(positions[batch_slice], pair_counts[batch_slice])
        right = concat_ranges(right_starts[batch_slice], pair_counts[batch_slice])
        is_candidate = (root[left] != root[right]) & similarity.may_link(
            sketches[left], sketches[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        shared_bands = keys[left] == keys[right]
        belongs_to_tile = (
            shared_bands.any(axis=1)
            & in_neighbourhood[left, shared_bands.argmax(axis=1)]
        )
        yield left[belongs_to_tile], right[belongs_to_tile]


def _prefilter_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["seats"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for left, right in _iter_candidate_pairs(similarity, batch["seats"]):
            is_candidate[left] = is_candidate[right] = True
        yield pa.RecordBatch.from_struct_array(members.filter(is_candidate))


def _verify_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            tile = batch["seats"][i : i + 1]
            members = tile.flatten()
            left, right = map(
                np.concatenate, zip(*_iter_candidate_pairs(similarity, tile))
            )
            is_match = similarity.links(members.field("value"), left, right)
            left, right = left[is_match], right[is_match]

            ids = members.field("id").to_numpy()
            copies = members.field("copies").to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = ids[label_components(left, right, len(ids))]
            result = pa.record_batch({"id": ids, "root": roots, "n_links": n_links})
            yield result.filter(n_links > 0)
