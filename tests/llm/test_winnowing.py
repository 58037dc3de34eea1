import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shoptrail.llm.queries import line_dedup
from shoptrail.llm.winnowing import delete_repeated_runs, compute_fingerprints
from tests.llm.samples import (
    assert_native_plan,
    documents,
    make_edge_case_rows,
    to_row_multiset,
)
from tests.support import make_df


def brute_force_matching_runs(rows, run_length):
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        non_blank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines) - run_length + 1):
            line_numbers, run = zip(*non_blank_lines[start : start + run_length])
            if run in seen:
                deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        results[doc_id, cleaned_text, tuple(sorted(deleted))] += 1
    return results


@pytest.mark.parametrize(("gram_lines", "window"), [(2, 2), (1, 1), (1, 4), (3, 3)])
def test_deletes_only_later_occurrences_of_repeated_runs(spark, gram_lines, window):
    rng = random.Random(window)
    lines = ["a", " a\r", "A", "b", "c", "d", "é", "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(150)
    ]
    result_df = delete_repeated_runs(documents(spark, rows), gram_lines, window)
    assert_native_plan(result_df)
    expected = brute_force_matching_runs(rows, gram_lines + window - 1)
    assert to_row_multiset(result_df, "doc_id", "text", "deleted_lines") == expected


def test_dedup_removes_pairs_and_long_frequent_or_sole_lines_but_keeps_rare_short_lines(
    spark, tmp_path
):
    long_line, short_line = "é" * 100, "é" * 99
    rows = [
        (0, f"a\nb\n{long_line}\n{short_line}\nsole\nmenu\nrare"),
        (1, "a\n\nb"),
        (2, f"two\n {long_line}"),
    ]
    rows += [(3, "sole\n"), (4, f"four\n{short_line}")]
    rows += [(doc_id, f"menu\nown {doc_id}") for doc_id in range(100, 149)]
    # Duplicate rows count once, so this line has 49 distinct occurrences in 97 rows.
    rows += [(doc_id, f"rare\nown {doc_id}") for doc_id in range(200, 248)] * 2
    cleaned_texts = {1: "", 2: "two", 3: ""} | {
        doc_id: f"own {doc_id}" for doc_id in range(100, 149)
    }
    expected = [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in rows]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = line_dedup(spark, str(tmp_path))
    assert_native_plan(result_df)
    assert to_row_multiset(result_df, "doc_id", "text") == Counter(expected)
    stage_df = corpus_pipeline.line_dedup(spark, docs, str(tmp_path))
    assert to_row_multiset(stage_df, "doc_id", "text") == Counter(
        row for row in expected if row[1]
    )


def test_retains_edge_case_rows_and_deduplicates_long_text_with_null_id(spark):
    rows = make_edge_case_rows()
    result_df = delete_repeated_runs(
        documents(spark, [*rows, (None, rows[3][1] + "\nown line")])
    )
    assert to_row_multiset(result_df, "doc_id", "text") == Counter(
        [*rows, (None, "own line")]
    )


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []


def test_fingerprints_cover_every_window_at_expected_density(spark):
    schema = "doc_id bigint, text_hash bigint, hashes array<bigint>"
    fingerprints = compute_fingerprints(
        make_df(spark, schema, [(1, 1, list(range(2_000)))]), 2, 9
    ).collect()
    positions = sorted(row.position for row in fingerprints)
    assert np.diff([-1, *positions, 1_999]).max() <= 9
    assert len(positions) == pytest.approx(2_000 * 2 / 10, rel=0.1)
