"""Detect benchmark contamination in training documents with a broadcast index of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    collect_set,
    flatten,
    inline,
    lit,
    sort_array,
)

from shoptrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    ranges_to_mask,
    flatten_lists,
    offsets_to_group_ids,
    concat_ranges,
)
from shoptrail.llm.corpus import DOCUMENT_KEY, keyed, materialize, join_document_results
from shoptrail.llm.tasks import broadcast, apply_arrow_kernel
from shoptrail.llm.words import NOT_ALPHANUMERIC, SPANS_SCHEMA, WordBatch

NGRAM_SIZE = 10
PART_BYTES = 8 * 2**20

HITS_SCHEMA = "struct<hit_words: array<int>, items: array<string>>"
REPORT_SCHEMA = f"""struct<
    n_words: bigint, n_hit: bigint, items: array<string>, spans: {SPANS_SCHEMA}, remaining: string>"""


class NgramIndex:
    """Index of the distinct word n-grams in a set of benchmark items, sorted by hash."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], size: int):
        words = WordBatch(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        starts, ends, offsets = words.windows(size)
        hashes = words.phrases().between(starts, ends)
        order = np.argsort(hashes)
        hashes, starts, lengths = hashes[order], starts[order], (ends - starts)[order]
        self._words = words.strings()
        self._item_ids = pa.array(item_ids, pa.string())

        duplicates = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1]))
            + 1
        )
        duplicates = duplicates[
            self._equal(
                starts[duplicates - 1],
                lengths[duplicates],
                self._words,
                starts[duplicates],
            )
        ]
        distinct = np.delete(np.arange(len(hashes)), duplicates)
        self._hashes = hashes[distinct]
        self._starts = starts[distinct]
        self._lengths = lengths[distinct].astype(np.int32)
        self._items = offsets_to_group_ids(offsets)[order].astype(np.int32)
        self._item_bounds = np.append(distinct, len(hashes))

        # A lookup table on the low hash bits rejects most n-grams without a binary search.
        self._low_bits = np.zeros(2 ** (len(distinct).bit_length() + 4), bool)
        self._low_bits[self._slots(self._hashes)] = True
        self._window_sizes = np.unique(self._lengths).tolist()

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return a ``HITS_SCHEMA`` struct per text: matched word positions and benchmark items."""
        words = WordBatch(texts, NOT_ALPHANUMERIC)
        is_hit, items = self._scan(words)
        hit_indices = np.flatnonzero(is_hit)
        positions = hit_indices - words.bounds[words.text_of(hit_indices)]
        hit_words = to_list_array(positions, np.searchsorted(hit_indices, words.bounds))
        return to_struct_array(hit_words=hit_words, items=items)

    def report(self, texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        """Return a ``REPORT_SCHEMA`` struct per text, including other indexes' ``hit_words``."""
        words = WordBatch(texts, NOT_ALPHANUMERIC)
        is_hit, items = self._scan(words)
        positions, offsets = flatten_lists(hit_words)
        is_hit[words.bounds[offsets_to_group_ids(offsets)] + positions] = True
        n_hit = np.diff(sizes_to_offsets(is_hit)[words.bounds])
        runs = words.runs(is_hit)
        return to_struct_array(
            n_words=words.counts,
            n_hit=n_hit,
            items=items,
            spans=words.spans(*runs),
            remaining=pc.if_else(n_hit > 0, words.texts_without(*runs), None),
        )

    def _scan(self, words: WordBatch) -> tuple[np.ndarray, pa.Array]:
        starts, ngram_ids = self._occurrences(words)
        is_hit = ranges_to_mask(starts, starts + self._lengths[ngram_ids], len(words))
        text_ids, ngram_ids = np.unique(
            np.stack([words.text_of(starts), ngram_ids]), axis=1
        )
        counts = self._item_bounds[ngram_ids + 1] - self._item_bounds[ngram_ids]
        items = self._items[concat_ranges(self._item_bounds[ngram_ids], counts)]
        text_ids, items = np.unique(
            np.stack([np.repeat(text_ids, counts), items]), axis=1
        )
        offsets = np.searchsorted(text_ids, np.arange(len(words.bounds)))
        return is_hit, to_list_array(self._item_ids.take(items), offsets)

    def _occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and n-gram id of each match, verified word by word."""
        hasher = words.phrases()
        candidates = [np.empty((2, 0), np.int64)]
        for size in self._window_sizes:
            hashes = hasher.sliding(size)
            starts = np.flatnonzero(self._low_bits[self._slots(hashes)])
            first_match = np.searchsorted(self._hashes, hashes[starts])
            counts = (
                np.searchsorted(self._hashes, hashes[starts], "right") - first_match
            )
            starts = np.repeat(starts, counts)
            ngram_ids = concat_ranges(first_match, counts)
            within_text = starts + size <= words.bounds[words.text_of(starts) + 1]
            candidates.append(
                np.stack([starts, ngram_ids])[
                    :, within_text & (self._lengths[ngram_ids] == size)
                ]
            )
        starts, ngram_ids = np.hstack(candidates)
        is_match = self._equal(
            self._starts[ngram_ids], self._lengths[ngram_ids], words.strings(), starts
        )
        return starts[is_match], ngram_ids[is_match]

    def _equal(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        other_words: pa.Array,
        other_starts: np.ndarray,
    ) -> np.ndarray:
        """Return whether each benchmark n-gram equals the corresponding one in ``other_words``."""
        is_match = np.ones(len(starts), bool)
        for i in range(lengths.max(initial=0)):
            positions = np.minimum(i, lengths - 1)
            words_equal = pc.equal(
                self._words.take(starts + positions),
                other_words.take(other_starts + positions),
            )
            is_match &= words_equal.to_numpy(zero_copy_only=False)
        return is_match

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._low_bits) - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Scan ``docs`` (``doc_id``, ``text``) for n-grams from ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_hit`` (the number of words
    covered by a benchmark n-gram), the matched ``items`` as sorted strings, the matched ``spans``
    as character offsets, the ``text`` with those spans removed, and the input row as ``document``.
    Words are runs of ASCII letters, digits and characters of any other script, with A-Z lowercased.
    An item shorter than ``ngram_size`` is treated as a single n-gram.

    The benchmark is broadcast in parts of at most ``part_bytes`` of text, each of which takes about
    ten times that in memory. A single part needs no shuffle; each extra part adds another scan.

    Null and empty texts have no words and are returned unchanged; long texts are scanned in full.
    Rows are scanned independently, including duplicates and rows with a null id. Items that share
    an id are listed once; items with a null id still match but are not listed. Other columns are
    only passed through in ``document``.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    report_index, *other_indexes = _broadcast_ngram_indexes(
        benchmark, ngram_size, part_bytes
    )
    if other_indexes:
        docs_with_hits = join_document_results(docs, _find_hits(docs, other_indexes))
    else:
        docs_with_hits = keyed(docs, lit(None).cast(HITS_SCHEMA).alias("hits")).select(
            "*", "hits.*"
        )
    report = apply_arrow_kernel(
        lambda *columns: report_index.value.report(*columns),
        REPORT_SCHEMA,
        "text",
        "hit_words",
    )
    items = array_union(coalesce("items", array()), "report.items")
    return docs_with_hits.withColumn("report", report).select(
        "doc_id",
        "report.n_words",
        "report.n_hit",
        sort_array(array_compact(items)).alias("items"),
        "report.spans",
        coalesce("report.remaining", "text").alias("text"),
        "document",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with columns unchanged."""
    return (
        find_contamination(docs, benchmark, ngram_size)
        .where("n_hit = 0")
        .select("document.*")
    )


def _broadcast_ngram_indexes(
    benchmark: DataFrame, size: int, part_bytes: int
) -> Iterator[Broadcast]:
    """Yield at least one broadcast index. An item larger than ``part_bytes`` gets its own index."""
    spark = benchmark.sparkSession
    item_ids = []
    texts = []
    buffered_bytes = 0
    items = benchmark.selectExpr(
        "string(item_id)", "text", "octet_length(text) AS bytes"
    )
    for item_id, text, n_bytes in items.where("bytes > 0").toLocalIterator():
        if texts and buffered_bytes + n_bytes > part_bytes:
            yield broadcast(spark, NgramIndex(item_ids, texts, size))
            item_ids, texts, buffered_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        buffered_bytes += n_bytes
    yield broadcast(spark, NgramIndex(item_ids, texts, size))


def _find_hits(docs: DataFrame, indexes: list[Broadcast]) -> DataFrame:
    """Return the merged hits for each matching document. A task holds only one index at a time."""

    def scan(index: Broadcast) -> Column:
        hits = apply_arrow_kernel(
            lambda texts: index.value.hits(texts), HITS_SCHEMA, "text"
        )
        return inline(
            F.filter(array(hits), lambda result: F.size(result["hit_words"]) > 0)
        )

    scans = [
        materialize(keyed(docs).select(*DOCUMENT_KEY, scan(index))) for index in indexes
    ]
    aggregations = [
        flatten(collect_set(name)).alias(name) for name in ("hit_words", "items")
    ]
    return reduce(DataFrame.union, scans).groupBy(*DOCUMENT_KEY).agg(*aggregations)
