import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.crf import CrfTagger, forward_backward
from shoptrail.llm.queries import toxicity_scores
from shoptrail.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    text,
    to_row_multiset,
    write_table,
)
from tests.support import data_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic placeholders for insults.
INSULTS = ["zzyx", "zzyxer", "qwopf"]


def make_labelled_corpus(num_docs=240):
    """Return document rows and their toxicity labels. Every fourth document contains insults."""
    rng = random.Random(0)
    vocabulary = generate_words("vocabulary", 300)
    rows = []
    for doc_id in range(num_docs):
        words = rng.choices(vocabulary, k=40) + rng.choices(
            INSULTS, k=3 * (doc_id % 4 == 0)
        )
        rows.append((doc_id, text(rng.sample(words, len(words)))))
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(num_docs)]


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force(coupling):
    scores = np.random.default_rng(0).normal(-1, 2, 16)
    offsets = np.array([0, 1, 1, 7, 16])
    expected = []
    for sequence_scores in np.split(scores, [1, 7]):
        tags = np.array(list(itertools.product([0, 1], repeat=len(sequence_scores))))
        weights = np.exp(
            tags @ sequence_scores + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ tags / weights.sum())
    assert forward_backward(scores, offsets, coupling)[0] == pytest.approx(expected)


def test_tagger_learns_context_dependent_toxicity():
    words = pa.array("so you zzyx go if you can go".split() * 50).dictionary_encode()
    tags = np.array([0, 1, 1, 0, 0, 0, 0, 0] * 50, bool)
    offsets = np.arange(0, 401, 4)
    tagger = CrfTagger.fit(words, offsets, tags)
    assert (
        tagger.coupling > 1 and ((tagger.marginals(words, offsets) > 0.5) == tags).all()
    )


def test_locates_toxic_spans_and_retains_edge_case_rows(spark):
    rows, labels = make_labelled_corpus()
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        labels[0],
        (9_000, 1),
        (9_001, 0),
        (77_777, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + make_edge_case_rows()),
        documents(spark, labels, LABELS_SCHEMA),
    )
    clean_text = rows[1][1]
    docs = documents(
        spark,
        [
            (-1, f"é “ZZYX” {clean_text}, qwopf!"),
            (-2, clean_text),
            *make_edge_case_rows(),
        ],
    )

    scored_df = score_toxicity(docs, model)
    expected_spans = ((2, 8), (11 + len(clean_text), 16 + len(clean_text)))
    assert to_row_multiset(
        scored_df.where("score >= 0.7 OR size(spans) > 0"), "doc_id", "spans"
    ) == {(-1, expected_spans): 1}
    assert to_row_multiset(
        scored_df.where("doc_id BETWEEN 9000 AND 9002"), "score"
    ) == {(0.0,): 3}
    assert to_row_multiset(drop_toxic(docs, model)) == to_row_multiset(
        docs.where("NOT doc_id <=> -1")
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)], [(0, 1), (1, 0)]])
def test_insufficient_labels_yield_zero_scores(spark, labels):
    docs = documents(spark, make_labelled_corpus(4)[0])
    model = fit_toxicity(docs, documents(spark, labels, LABELS_SCHEMA))
    assert to_row_multiset(score_toxicity(docs, model), "score", "spans") == {
        (0.0, ()): 4
    }


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    held_out_ids = {
        doc_id for doc_id, _ in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    input_dir = write_table(tmp_path, "documents", DOCS_SCHEMA, rows)
    results = []
    for label_rows in (
        labels,
        [(doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels],
    ):
        write_table(tmp_path, "labels", LABELS_SCHEMA, label_rows)
        results.append(sorted(toxicity_scores(spark, input_dir).collect()))
    assert results[0] == results[1]
    assert {row.doc_id for row in results[0] if row.held_out} == held_out_ids
    assert [(row.doc_id, row.predicted) for row in results[0]] == labels


def test_query_meets_precision_and_recall_targets_on_held_out_documents(spark):
    true_labels = dict(read_table_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scored_rows = toxicity_scores(spark, data_dir("sf0.1")).where("held_out").collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in true_labels
    )
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
