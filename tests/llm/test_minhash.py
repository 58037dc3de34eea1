import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import buckets
from shoptrail.llm.arrays import lists_to_matrix
from shoptrail.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    ASCII_LOWERCASE_TABLE,
    component_ids,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    to_row_multiset,
)


def shingles(doc_text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (doc_text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(doc_text) for _, doc_text in rows]
    edges = []
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            edges.append((i, j))
    assignments = zip(ids, shingle_sets, component_ids(ids, edges))
    return Counter(
        (doc_id, len(shingle_set), root, doc_id == root)
        for doc_id, shingle_set, root in assignments
    )


def apply_random_edits(words, num_edits, seed):
    words, rng = list(words), random.Random(seed)
    for replacement in generate_words(("edit", seed), num_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def test_groups_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ITEMS", 16)
    original = generate_words("original", 200)
    chain = generate_words("chain", 500)
    borderline = generate_words("edge", 24)
    texts = [
        *[text(apply_random_edits(original, seed % 6, seed)) for seed in range(150)],
        *[
            text(
                apply_random_edits(apply_random_edits(original, 5, seed // 3), 1, -seed)
            )
            for seed in range(900, 960)
        ],
        *[text(chain[start : start + 150]) for start in range(0, 350, 10)],
        *[text(borderline), text(borderline[:21]), text(borderline[4:])],
        *["Two words", "two\tWORDS ", "two words more", "É", "é"],
    ]
    rows = [
        *zip(random.Random(0).sample(range(-50, 5_000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    rows += [(None, text(original)), (9_006, text(borderline))]
    result_df = find_near_duplicate_groups(documents(spark, rows), MinHash(0.85))
    assert to_row_multiset(result_df) == brute_force_clusters(rows, 85)


def test_dedup_keeps_first_row_per_group_and_preserves_columns(spark):
    words = generate_words("kept", 200)
    rows = [
        (3, text(words)),
        (1, text(apply_random_edits(words, 2, 0))),
        (3, "other"),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows + rows[:3])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_row_multiset(deduped_df, "doc_id", "text", "kept") == Counter(
        (*row, "extra") for row in rows[1:]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(bits=bits)
    for shift in (0, 10, 60, 200):
        word_lists = [generate_words(seed, 400) for seed in range(100)]
        left, right = (
            [text(words[start : start + 200]) for words in word_lists]
            for start in (0, shift)
        )
        sketches = [
            lists_to_matrix(minhash.sketch(pa.array(texts)).field("sketch"))
            for texts in (left, right)
        ]
        a, b = shingles(left[0]), shingles(right[0])
        similarity = len(a & b) / len(a | b)
        assert np.mean(minhash.estimate(*sketches)) == pytest.approx(
            similarity, abs=0.02
        )


def test_pairs_at_threshold_share_a_band_and_pass_similarity_prefilter():
    minhash = MinHash(0.85)
    word_lists = [generate_words(seed, 24) for seed in range(5_000)]
    left, right = (
        lists_to_matrix(
            minhash.sketch(
                pa.array([text(words[:size]) for words in word_lists])
            ).field("sketch")
        )
        for size in (24, 21)
    )
    band_matches = minhash.band_keys(left) == minhash.band_keys(right)
    assert band_matches.mean() == pytest.approx(0.85**minhash.band_length, abs=0.01)
    assert band_matches.any(axis=1).all() and minhash.may_link(left, right).all()


def test_rejects_threshold_too_low_for_lsh_banding():
    with pytest.raises(ValueError, match="can't find"):
        MinHash(0.01)
