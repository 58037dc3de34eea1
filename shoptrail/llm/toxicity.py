"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, xxhash64

from shoptrail.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    mix,
    offsets_to_group_ids,
    concat_ranges,
)
from shoptrail.llm.corpus import ScratchDirectory
from shoptrail.llm.crf import CrfTagger, extract_features, minimise_lbfgs
from shoptrail.llm.tasks import broadcast, apply_arrow_kernel, slices
from shoptrail.llm.words import NOT_ALPHANUMERIC, SPANS_SCHEMA, WordBatch
from shoptrail.operators.ranking import top

THRESHOLD = 0.7
SCORE_SCHEMA = f"struct<score: double, spans: {SPANS_SCHEMA}>"

MAX_SAMPLE_ROWS = 4_000
MAX_SAMPLE_BYTES = 6 * 2**20

# Minimum ratio of a feature's frequency in toxic versus clean texts for it to be a toxicity marker.
MARKER_LIFT = 8

# The CRF trains on word segments: all that contain a marker word, plus a sample of the others.
SEGMENT_WORDS = 8
UNMARKED_SEGMENTS = 15_000


@dataclass(frozen=True)
class ToxicityModel:
    """A span ``tagger`` and the logistic weights applied to ``compute_score_features`` output.

    A model without a tagger classifies nothing as toxic.
    """

    tagger: CrfTagger | None = None
    calibration: tuple[float, float, float] = (0.0, 3.0, 0.0)

    def rate(self, texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, NOT_ALPHANUMERIC)
        marginals = np.zeros(len(words))
        scores = np.zeros(len(texts))
        if self.tagger:
            marginals = self.tagger.marginals(tokens(words.strings()), words.bounds)
            scores = _sigmoid(
                compute_score_features(marginals, words.bounds) @ self.calibration
            )
        spans = words.spans(*words.runs(marginals >= 0.5))
        return to_struct_array(score=np.where(words.counts > 0, scores, 0), spans=spans)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on a sample of whole texts, limited to ``max_rows`` rows and ``max_bytes``
    bytes per class. Labels are per document, so word labels are derived first: a word is toxic if
    it has a toxicity marker and occurs in a toxic text. ``CrfTagger.fit`` also accepts manually
    labelled words.

    Labels other than 0 and 1, null ids and empty texts are excluded. An id with both labels is
    treated as toxic. If a class is missing or no word distinguishes the classes, the model
    classifies nothing as toxic.
    """
    texts, is_toxic = _deduplicate_sample(
        *_sample_by_class(docs, labels, max_rows, max_bytes)
    )
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    strings, word_counts = zip(
        *[(words.strings(), words.counts) for words in _split(texts)]
    )
    all_tokens = tokens(pa.concat_arrays(strings))
    word_counts = np.concatenate(word_counts)
    is_marker = _find_marker_words(all_tokens, word_counts, is_toxic)
    if not is_marker.any():
        return ToxicityModel()

    train_indices, segment_offsets = _stretches(
        is_marker, sizes_to_offsets(word_counts)
    )
    train_tokens = (
        all_tokens.take(train_indices).dictionary_decode().dictionary_encode()
    )
    tagger = CrfTagger.fit(
        train_tokens,
        segment_offsets,
        (is_marker & np.repeat(is_toxic, word_counts))[train_indices],
    )
    features = [
        compute_score_features(
            tagger.marginals(tokens(words.strings()), words.bounds), words.bounds
        )
        for words in _split(texts)
    ]
    return ToxicityModel(tagger, _calibrate(np.vstack(features), is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a 0-1 ``score`` and toxic ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    Only the text is scored, without truncation. Spans are the character offsets of consecutive
    words with a toxic probability of at least 0.5. A text that is null or has no words scores 0.
    Rows are scored independently, including duplicates and null ids. Other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _score_column(docs.sparkSession, model).alias("rating")
    )
    return scored.select("doc_id", "rating.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.where(_score_column(docs.sparkSession, model)["score"] < threshold)


def tokens(words: pa.Array) -> pa.DictionaryArray:
    """Lowercase words (Unicode-aware) and strip any attached quotes and symbols."""
    encoded = words.dictionary_encode()
    stripped = pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pM\pN]+", "")
    return pa.DictionaryArray.from_arrays(encoded.indices, pc.utf8_lower(stripped))


def compute_score_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return three features per text: an intercept, log toxic mass and log length.

    The mass sums squared marginals, so that tiny values don't accumulate over a long clean text.
    """
    mass = np.bincount(offsets_to_group_ids(offsets), marginals**2, len(offsets) - 1)
    return np.column_stack(
        [np.ones(len(mass)), np.log(mass + 0.05), np.log1p(np.diff(offsets))]
    )


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = broadcast(spark, model)
    return apply_arrow_kernel(
        lambda texts: broadcast_model.value.rate(texts),
        SCORE_SCHEMA,
        make_valid_utf8("text"),
    )


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts from each class by id hash, and return them with their labels."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    toxic, clean = (
        top(valid_labels.where(predicate), ["draw"], max_rows)
        for predicate in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    with ScratchDirectory(docs.sparkSession) as scratch:
        candidates = scratch.keep(
            texts.join(F.broadcast(toxic.union(clean)), "doc_id")
            .groupBy("draw", "toxic")
            .agg(F.max("text").alias("text"))
        )
        sizes = (
            candidates.select("draw", "toxic", octet_length("text")).dropna().collect()
        )
        remaining_bytes = {True: max_bytes, False: max_bytes}
        selected_hashes = ["NULL"]
        for id_hash, is_toxic, size in sorted(sizes):
            if 0 < size <= remaining_bytes[is_toxic]:
                remaining_bytes[is_toxic] -= size
                selected_hashes.append(str(id_hash))
        sample = (
            candidates.where(f"draw IN ({', '.join(selected_hashes)})")
            .toArrow()
            .sort_by("draw")
        )
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool)


def _split(texts: pa.Array) -> Iterator[WordBatch]:
    return (WordBatch(batch, NOT_ALPHANUMERIC) for batch in slices(texts))


def _deduplicate_sample(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop texts that share any of three MinHash values with an earlier text of the same class.

    Otherwise every word of a heavily duplicated text would become a marker.
    """
    signatures = [np.empty((3, 0), np.uint64)]
    for words in _split(texts):
        starts, ends, offsets = words.windows(5)
        shingles = words.phrases().between(starts, ends)
        non_empty = np.flatnonzero(words.counts)
        signatures.append(np.zeros((3, len(words.counts)), np.uint64))
        for row in signatures[-1]:
            shingles = mix(shingles)
            row[non_empty] = np.minimum.reduceat(shingles, offsets[non_empty])
    first_indices = [
        np.unique(row + is_toxic, return_index=True)[1] for row in np.hstack(signatures)
    ]
    unique_indices = reduce(
        np.intersect1d, first_indices, np.flatnonzero(np.hstack(signatures)[0])
    )
    return texts.take(unique_indices), is_toxic[unique_indices]


def _find_marker_words(
    words: pa.DictionaryArray, word_counts: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of words with a marker: a feature significantly more frequent in toxic texts.

    Markers are selected greedily, strongest first, rescoring the rest on the still unmarked words.
    """
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    clean_freqs, toxic_freqs = doc_freqs = np.zeros((2, vocab_size))
    for doc_word_ids, label in zip(
        np.split(word_ids, sizes_to_offsets(word_counts)[1:-1]), is_toxic
    ):
        doc_freqs[int(label), np.unique(doc_word_ids)] += 1
    base_rate = toxic_freqs.sum() / doc_freqs.sum()
    min_llr = math.log(vocab_size) + 2

    def score_features(features: np.ndarray, vocab_ids: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each entry's feature, or 0 if its lift is too low."""
        feature_ids = np.unique(features, return_inverse=True)[1]
        n_toxic, n_clean = (
            np.bincount(feature_ids, freqs[vocab_ids]) + 1e-9
            for freqs in (toxic_freqs, clean_freqs)
        )
        toxic_rate = n_toxic / (n_toxic + n_clean)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        return np.where(
            n_toxic * (1 - base_rate) >= MARKER_LIFT * n_clean * base_rate, llr, 0
        )[feature_ids]

    def filter_significant(
        features: np.ndarray, vocab_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_significant = score_features(features, vocab_ids) > min_llr
        return features[is_significant], vocab_ids[is_significant]

    feature_groups = [
        filter_significant(*group) for group in extract_features(words.dictionary)
    ]
    (features, vocab_ids), is_marker = map(
        np.concatenate, zip(*feature_groups)
    ), np.zeros(vocab_size, bool)
    while len(features):
        is_marker[
            vocab_ids[
                features == features[score_features(features, vocab_ids).argmax()]
            ]
        ] = True
        features, vocab_ids = filter_significant(
            features[~is_marker[vocab_ids]], vocab_ids[~is_marker[vocab_ids]]
        )
    return is_marker[word_ids]


def _stretches(
    is_marker: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the CRF training segments and return their word indices and segment offsets."""
    boundaries = np.union1d(offsets, np.arange(0, len(is_marker), SEGMENT_WORDS))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    is_selected = np.logical_or.reduceat(is_marker, starts)
    is_selected[np.argsort(mix(starts))[:UNMARKED_SEGMENTS]] = True
    return concat_ranges(starts[is_selected], sizes[is_selected]), sizes_to_offsets(
        sizes[is_selected]
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit logistic weights, lightly regularised towards the defaults in case classes separate."""
    default_weights = np.array(ToxicityModel().calibration)
    penalty = np.array([0.01, 1, 1])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - default_weights
        value = (
            np.logaddexp(0, log_odds).sum()
            - log_odds[is_toxic].sum()
            + penalty @ delta**2 / 2
        )
        return value, (_sigmoid(log_odds) - is_toxic) @ features + penalty * delta

    return tuple(minimise_lbfgs(loss, default_weights))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
