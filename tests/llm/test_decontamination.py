import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import words as word_arrays
from shoptrail.llm.decontamination import (
    PART_BYTES,
    NgramIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import (
    alphanumeric_words,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    to_row_multiset,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items):
    items_by_ngram = {}
    for item_id, content in items:
        words = alphanumeric_words(content)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, content in rows:
        words = alphanumeric_words(content)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 900])
def test_hits_match_brute_force_with_single_or_multipart_index(spark, part_bytes):
    rng = random.Random(0)
    item_words = [generate_words(("item", i), 3 + 3 * i) for i in range(12)]
    items = [(item_id, text(words)) for item_id, words in enumerate(item_words)]
    items += [
        (20, text(item_words[9][5:])),
        (None, text(item_words[5])),
        (3, "Solo!"),
        items[4],
    ]
    items += [(21, None), (22, ""), (23, "..."), (None, "nameless item")]
    rows = [
        (
            i,
            ", ".join(
                [
                    *generate_words(i, i % 3),
                    *rng.choice(item_words)[i % 4 :][: 1 + i % 29],
                ]
            ),
        )
        for i in range(200)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, "SOLO solo é"),
        (500, "a nameless"),
        (501, "item; nameless item"),
    ]
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(spark, rows), benchmark, part_bytes=part_bytes
    )
    expected = Counter(brute_force_contamination(rows, items))
    assert to_row_multiset(result_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(
        spark, [(1, "é: What is TWO plus two? End"), (2, "what is two"), (3, None)]
    )
    benchmark = documents(spark, [(7, "what is two plus two")], ITEMS_SCHEMA)
    assert to_row_multiset(
        find_contamination(docs, benchmark), "doc_id", "text", "spans"
    ) == Counter([(1, "é: ? End", ((3, 23),)), (2, "what is two", ()), (3, None, ())])
    assert to_row_multiset(drop_contaminated(docs, benchmark)) == to_row_multiset(
        docs.where("doc_id > 1")
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = documents(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert to_row_multiset(
        find_contamination(docs, benchmark.limit(0)), "n_words", "n_hit"
    ) == {(2, 0): 1}


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        word_arrays, "mix", lambda values: np.zeros(len(values), np.uint64)
    )
    index = NgramIndex(["1", "2"], ["a b c", "d e"], 2)
    hits = index.hits(pa.array(["x y z", "x d e"])).to_pylist()
    assert hits == [
        {"hit_words": [], "items": []},
        {"hit_words": [1, 2], "items": ["2"]},
    ]
