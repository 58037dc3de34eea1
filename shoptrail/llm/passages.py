"""Passage-level deduplication by hashing text units and grouping by digest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    struct,
    transform,
)

from shoptrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    ranges_to_mask,
    list_offsets,
    mix,
    offsets_to_group_ids,
    concat_ranges,
)
from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    ScratchDirectory,
    document_order,
    keyed,
    materialize,
    join_document_results,
)
from shoptrail.llm.repeats import (
    HOT_KEY_THRESHOLD,
    find_later_occurrences,
    find_duplicates,
)
from shoptrail.llm.tasks import apply_arrow_kernel
from shoptrail.llm.words import SPANS_SCHEMA, WHITESPACE, SpanHasher, WordBatch
from shoptrail.operators.joins import lookup, salted_lookup

UNITS_SCHEMA = (
    "array<struct<digest: bigint, first_word: int, length: int, whole: boolean>>"
)
NEARBY_NGRAMS_SCHEMA = (
    "array<struct<digest: bigint, first_word: int, uncovered: boolean>>"
)
CLEANED_SCHEMA = (
    f"struct<text: string, n_words_removed: bigint, removed: {SPANS_SCHEMA}>"
)

HashedSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PassageSegmenter:
    """Splits texts into hashed units for deduplication.

    Each line is a unit, or each paragraph if ``paragraphs`` is set. These miss passages pasted into
    the middle of a line, so selected n-grams of ``min_words`` words are units too. They are chosen
    by winnowing: any ``sure_words`` consecutive words contain an n-gram that is selected wherever
    those words occur. A shorter text is also emitted as a single ``whole`` unit, which matches only
    copies of the entire text.
    """

    paragraphs: bool = False
    min_words: int = 35
    sure_words: int = 50
    frequent_places: int = HOT_KEY_THRESHOLD

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.sure_words:
            raise ValueError("min_words must lie between 1 and sure_words.")

    @property
    def slack(self) -> int:
        """Maximum number of words a repeated passage can extend past its selected n-grams."""
        return self.sure_words - self.min_words

    def of(self, texts: pa.Array) -> pa.Array:
        """Return the units of each text as ``UNITS_SCHEMA``."""
        words = WordBatch(texts, WHITESPACE)
        hasher = words.phrases()
        whole_texts = self._wholes(words, hasher)
        spans_by_type = (
            whole_texts,
            self._lines(words, hasher),
            self._stretches(words, hasher),
        )
        digests, starts, ends = map(np.concatenate, zip(*spans_by_type))
        order = np.argsort(starts, kind="stable")
        lengths = (ends - starts)[order]
        is_whole = order < len(whole_texts[0])
        return _group_spans_by_text(
            words, digests[order], starts[order], length=lengths, whole=is_whole
        )

    def at_edges(self, repeated: pa.Array) -> pa.Array:
        """Return the digests of each text's ``repeated`` n-grams near a passage boundary."""
        units = repeated.flatten()
        offsets = list_offsets(repeated)
        text_starts = offsets_to_group_ids(offsets) << 32
        starts = text_starts + units.field("first_word").to_numpy()
        order = np.argsort(starts)
        starts = starts[order]
        lengths = units.field("length").to_numpy()[order]
        max_ends = np.maximum.accumulate(starts + lengths)
        is_run_start = starts > np.r_[-1, max_ends][:-1]
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = starts[is_run_start][run_ids]
        run_ends = max_ends[np.roll(is_run_start, -1)][run_ids]
        near_start = (starts - run_starts < self.slack) & (run_starts > text_starts)
        near_end = run_ends - starts - lengths < self.slack
        selected = (near_start | near_end) & (lengths >= self.min_words)
        return to_list_array(
            units.field("digest").take(order[selected]),
            sizes_to_offsets(selected)[offsets],
        )

    def around(
        self, texts: pa.Array, anchors: pa.Array, repeated: pa.Array
    ) -> pa.Array:
        """Return each text's n-grams within ``slack`` words of either end of an anchor.

        The result follows ``NEARBY_NGRAMS_SCHEMA``. An n-gram is ``uncovered`` if any of its words
        is outside the ``repeated`` units.
        """
        words = WordBatch(texts, WHITESPACE)
        starts, ends = _get_unit_offsets(words, anchors)
        centres = np.concatenate([starts, ends - self.min_words])
        text_ids = words.text_of(centres)
        first = np.maximum(centres - self.slack, words.bounds[text_ids])
        last = np.minimum(
            centres + self.slack, words.bounds[text_ids + 1] - self.min_words
        )
        starts = np.flatnonzero(ranges_to_mask(first, last + 1, len(words)))
        ends = starts + self.min_words
        uncovered_cumsum = sizes_to_offsets(
            ~ranges_to_mask(*_get_unit_offsets(words, repeated), len(words))
        )
        digests = words.phrases().between(starts, ends)
        return _group_spans_by_text(
            words,
            digests,
            starts,
            uncovered=uncovered_cumsum[ends] > uncovered_cumsum[starts],
        )

    def remove(self, texts: pa.Array, repeated: pa.Array) -> pa.Array:
        """Remove ``repeated`` units flagged ``outright`` or in runs of at least ``min_words`` words."""
        words = WordBatch(texts, WHITESPACE)
        starts, ends = _get_unit_offsets(words, repeated)
        always_remove = (
            repeated.flatten().field("outright").to_numpy(zero_copy_only=False)
        )
        remove_mask = ranges_to_mask(
            starts[always_remove], ends[always_remove], len(words)
        )
        starts, ends = words.runs(ranges_to_mask(starts, ends, len(words)))
        is_long = ends - starts >= self.min_words
        starts, ends = words.runs(
            remove_mask | ranges_to_mask(starts[is_long], ends[is_long], len(words))
        )
        counts = np.bincount(words.text_of(starts), ends - starts, len(texts))
        return to_struct_array(
            text=words.texts_without(starts, ends),
            n_words_removed=counts.astype(np.int64),
            removed=words.spans(starts, ends),
        )

    def _wholes(self, words: WordBatch, hasher: SpanHasher) -> HashedSpans:
        is_short = (words.counts > 0) & (words.counts < self.sure_words)
        starts = words.bounds[:-1][is_short]
        ends = words.bounds[1:][is_short]
        return mix(hasher.between(starts, ends)), starts, ends

    def _lines(self, words: WordBatch, hasher: SpanHasher) -> HashedSpans:
        breaks = np.searchsorted(words.starts, np.flatnonzero(words.raw == ord("\n")))
        if self.paragraphs:
            breaks = breaks[1:][breaks[1:] == breaks[:-1]]
        offsets = np.union1d(breaks, words.bounds)
        return hasher.between(offsets[:-1], offsets[1:]), offsets[:-1], offsets[1:]

    def _stretches(self, words: WordBatch, hasher: SpanHasher) -> HashedSpans:
        hashes = hasher.sliding(self.min_words)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.sure_words + 1, 0)
        )
        if not len(window_starts):
            return hashes[:0], window_starts, window_starts
        hash_windows = sliding_window_view(hashes, self.sure_words - self.min_words + 1)
        min_positions = window_starts + hash_windows.argmin(axis=1)[window_starts]
        starts = min_positions[np.diff(min_positions, prepend=-1) > 0]
        digests = hashes[starts]

        # A long run of one word yields identical overlapping n-grams; merge the repeats into one span.
        is_repeat = np.r_[
            False, (digests[1:] == digests[:-1]) & (np.diff(starts) < self.min_words)
        ]
        first = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
        last = np.r_[first[1:], len(starts)] - 1
        return digests[first], starts[first], starts[last] + self.min_words


def remove_repeated_passages(
    docs: DataFrame,
    segmenter: PassageSegmenter = PassageSegmenter(),
    rank: Column | None = None,
) -> DataFrame:
    """Keep only the first occurrence of each repeated passage in ``docs`` (``doc_id``, ``text``).

    Returns each row's ``doc_id``, the remaining ``text``, ``n_words_removed``, the ``removed``
    spans as character offsets in the original text, and the input row as ``document``.

    Units are compared by 64-bit digests of their words, ignoring ASCII case and whitespace.
    Occurrences are ordered by ``rank`` (an expression over ``docs``), then id, then position. Later
    occurrences of at least ``sure_words`` words are always removed in full. Copies of an entire
    text and lines occurring at least ``frequent_places`` times are deduplicated regardless of
    length. Other repeats shorter than ``min_words`` are kept. A first pass over the selected units
    detects repeats; a second groups all n-grams around their outermost units to find the exact
    boundaries.

    Null and empty texts are returned unchanged, and long texts are not truncated. Null ranks and
    ids sort last, and texts sharing an id are ordered by hash. Duplicate rows count as one
    document, not as repeats of each other. Other columns are passed through in ``document``.
    """
    rank = lit(0) if rank is None else struct(rank.isNull(), rank)
    with ScratchDirectory(docs.sparkSession) as scratch:
        ranked = keyed(docs, rank.alias("rank"))
        duplicate_units = _find_duplicate_units(ranked, segmenter, scratch)
        always_remove = col("whole") | (col("places") >= segmenter.frequent_places)
        fields = struct(
            "digest", "first_word", "length", always_remove.alias("outright")
        )
        repeated_units = scratch.keep(
            _collect_repeated_units(duplicate_units, fields, counted=True)
        )
        spans = transform("repeated", lambda unit: unit.dropFields("digest"))
        seed_spans = repeated_units.withColumn("repeated", spans)
        anchors = lookup(
            _find_anchors(duplicate_units, repeated_units, segmenter),
            seed_spans,
            DOCUMENT_KEY,
        )
        repeated = materialize(
            seed_spans.union(_find_boundary_repeats(docs, anchors, segmenter, scratch))
            .groupBy(*DOCUMENT_KEY)
            .agg(flatten(collect_list("repeated")).alias("repeated"))
        )
    cleaned = apply_arrow_kernel(segmenter.remove, CLEANED_SCHEMA, "text", "repeated")
    rows = join_document_results(docs, repeated).withColumn("cleaned", cleaned)
    return rows.select("doc_id", "cleaned.*", "document")


def _find_duplicate_units(
    ranked: DataFrame, segmenter: PassageSegmenter, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per occurrence of each unit that occurs more than once."""
    units = ranked.select(
        *DOCUMENT_KEY,
        "rank",
        inline(apply_arrow_kernel(segmenter.of, UNITS_SCHEMA, "text")),
    )
    with ScratchDirectory(ranked.sparkSession) as temp_scratch:
        return scratch.keep(
            find_duplicates(temp_scratch.keep(units), "digest").drop("occurrences")
        )


def _collect_repeated_units(
    units: DataFrame,
    unit_struct: Column,
    among: str | None = None,
    counted: bool = False,
) -> DataFrame:
    """Collect each document's units that have an earlier occurrence into a ``repeated`` array."""
    order_by = *document_order(), "first_word"
    repeats = find_later_occurrences(
        units, "digest", *order_by, rank="rank", among=among, counted=counted
    )
    return repeats.groupBy(*DOCUMENT_KEY).agg(
        collect_set(unit_struct).alias("repeated")
    )


def _find_boundary_repeats(
    docs: DataFrame,
    anchors: DataFrame,
    segmenter: PassageSegmenter,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each document's ``repeated`` n-grams that extend past its known repeated units."""
    anchored = join_document_results(docs, anchors).where("anchors IS NOT NULL")
    nearby = inline(
        apply_arrow_kernel(
            segmenter.around, NEARBY_NGRAMS_SCHEMA, "text", "anchors", "repeated"
        )
    )
    ngrams = scratch.keep(anchored.select(*DOCUMENT_KEY, "rank", nearby))
    length = lit(segmenter.min_words).alias("length")
    always_remove = lit(False).alias("outright")
    unit_struct = struct("first_word", length, always_remove)
    return _collect_repeated_units(ngrams, unit_struct, among="uncovered")


def _find_anchors(
    duplicate_units: DataFrame, repeated_units: DataFrame, segmenter: PassageSegmenter
) -> DataFrame:
    """Return each document's ``anchors``: n-grams at the boundary of a repeat in any document."""
    digests = explode(
        apply_arrow_kernel(segmenter.at_edges, "array<bigint>", "repeated")
    ).alias("digest")
    boundary_digests = (
        repeated_units.select(digests).distinct().withColumn("at_edge", lit(True))
    )
    anchors = collect_set(struct("first_word", "length")).alias("anchors")
    return (
        salted_lookup(duplicate_units, boundary_digests, ["digest"])
        .where("at_edge")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("rank").alias("rank"), anchors)
    )


def _group_spans_by_text(
    words: WordBatch,
    digests: np.ndarray,
    starts: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Group the batch's spans into one list per text. ``starts`` must be sorted."""
    first_words = starts - words.bounds[words.text_of(starts)]
    units = to_struct_array(
        digest=digests.view(np.int64), first_word=first_words, **extra_fields
    )
    return to_list_array(units, np.searchsorted(starts, words.bounds))


def _get_unit_offsets(
    words: WordBatch, unit_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of each text's units, relative to the batch."""
    units = unit_lists.flatten()
    starts = (
        words.bounds[offsets_to_group_ids(list_offsets(unit_lists))]
        + units.field("first_word").to_numpy()
    )
    return starts, starts + units.field("length").to_numpy()
