import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col

from shoptrail.llm.passages import PassageSegmenter, remove_repeated_passages
from shoptrail.llm.queries import passage_dedup
from tests.llm.samples import (
    ASCII_LOWERCASE_TABLE,
    documents,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    text,
    to_row_multiset,
)
from tests.support import data_dir

WORD = re.compile(r"\S+", re.ASCII)


def find_repeated_words(rows, ngram_size):
    """Return (doc_id, offset) for each word in a previously seen n-gram, using brute force."""
    seen, repeated = set(), set()
    for doc_id, doc_text in sorted(rows):
        matches = list(WORD.finditer(doc_text.translate(ASCII_LOWERCASE_TABLE)))
        words = [match.group() for match in matches]
        for start in range(len(words) - ngram_size + 1):
            if (ngram_hash := hash(tuple(words[start : start + ngram_size]))) in seen:
                repeated.update(
                    (doc_id, match.start())
                    for match in matches[start : start + ngram_size]
                )
            seen.add(ngram_hash)
    return repeated


def get_removed_words(rows, cleaned_df):
    text_by_id = dict(rows)
    return {
        (doc_id, match.start())
        for doc_id, spans in cleaned_df.select("doc_id", "removed").collect()
        for span in spans
        for match in WORD.finditer(text_by_id[doc_id], *span)
    }


def test_deduplicates_repeated_line_and_reports_removed_offsets(spark):
    line = text(generate_words("line", 40))
    short_line = text(generate_words("short", 20))
    reformatted_line = "  ".join(word.replace("a", "A") for word in line.split())
    rows = [
        (2, f"é first\n{reformatted_line}\nlast"),
        (1, f"{short_line}\n-\n{line}"),
        (3, short_line),
        (None, line),
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert to_row_multiset(
        result_df, "doc_id", "text", "n_words_removed", "removed"
    ) == Counter(
        [
            (1, rows[1][1], 0, ()),
            (2, "é first\n\nlast", 40, ((8, 8 + len(reformatted_line)),)),
            (3, short_line, 0, ()),
            (None, "", 40, ((0, len(line)),)),
        ]
    )


def test_removes_frequent_lines_and_duplicate_short_texts(spark):
    rows = [
        (0, "top menu\nown\nrare"),
        (1, "a short\ntext"),
        (2, "a short\ntext"),
        (3, "word"),
    ]
    rows += [(4, "A short text"), (None, "word")]
    rows += [(doc_id, f"own {doc_id}\ntop menu") for doc_id in range(100, 149)]
    # Duplicate rows count once, so this line has 49 distinct occurrences in 97 rows.
    rows += [(doc_id, f"rare\nown {doc_id}") for doc_id in range(200, 248)] * 2
    expected_changes = {
        2: ("", 3, ((0, 12),)),
        4: ("", 3, ((0, 12),)),
        None: ("", 1, ((0, 4),)),
    }
    expected_changes |= {
        doc_id: (f"own {doc_id}\n", 2, ((8, 16),)) for doc_id in range(100, 149)
    }
    result_df = remove_repeated_passages(documents(spark, rows))
    assert to_row_multiset(
        result_df, "doc_id", "text", "n_words_removed", "removed"
    ) == Counter(
        (doc_id, *expected_changes.get(doc_id, (doc_text, 0, ())))
        for doc_id, doc_text in rows
    )


def test_removes_only_duplicate_passages_embedded_in_lines(spark):
    passages = [generate_words(("passage", i), 50 + i) for i in range(20)]
    passage_rows = [
        (
            i,
            text(
                generate_words(i, 1 + i), passages[i % 20], generate_words(-i - 1, 30)
            ),
        )
        for i in range(100)
    ]
    rows = [*passage_rows, *make_edge_case_rows()]
    result_rows = remove_repeated_passages(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.document.text) for row in result_rows) == Counter(
        rows
    )
    for row in result_rows:
        if row.doc_id in range(20, 100):
            ((start, end),) = row.removed
            assert row.document.text[start:end] == text(passages[row.doc_id % 20])
            assert row.n_words_removed == len(passages[row.doc_id % 20])
            assert row.text == row.document.text[:start] + row.document.text[end:]
        else:
            assert (row.text, row.removed) == (row.document.text, [])


def test_removes_full_extent_of_overlapping_and_periodic_repeats(spark):
    rng = random.Random(0)
    word_lists = [generate_words("first", 200)]
    for i in range(300):
        words = generate_words(i, 1)
        for segment in range(rng.randint(1, 5)):
            source = rng.choice(
                [*word_lists[-20:], words, ["ha", "ho", "hi"][: 1 + segment] * 40]
            )
            start = rng.randrange(len(source))
            words = words + source[start : start + rng.randint(3, 40)]
            words += generate_words((i, segment), rng.choice([0, 0, 1, 9]))
        word_lists.append([f"start{i}", *words])
    rows = list(enumerate(map(text, word_lists)))
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageSegmenter(min_words=8, sure_words=14)
    )
    assert (
        find_repeated_words(rows, 14)
        <= get_removed_words(rows, result_df)
        <= find_repeated_words(rows, 8)
    )


def test_document_with_two_ranks_is_not_its_own_duplicate(spark):
    doc_text = text(generate_words("ranked", 60))
    rows = [(2, doc_text, "a"), (2, doc_text, "c"), (1, doc_text, "b")]
    docs = documents(spark, rows, "doc_id bigint, text string, source string")
    result_df = remove_repeated_passages(docs, rank=col("source"))
    assert to_row_multiset(result_df, "doc_id", "text") == Counter(
        [(2, doc_text), (2, doc_text), (1, "")]
    )


def test_keeps_best_ranked_paragraph_regardless_of_line_wrapping(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "e\n \na\nb c"), (3, "a b c\nf")]
    segmenter = PassageSegmenter(paragraphs=True, min_words=3)
    result_df = remove_repeated_passages(
        documents(spark, rows), segmenter, rank=-col("doc_id")
    )
    assert to_row_multiset(result_df, "doc_id", "text") == Counter(
        [(1, "\n\nd"), *rows[1:]]
    )


def test_long_run_of_one_word_is_covered_by_few_segments():
    (segments,) = PassageSegmenter().of(pa.array(["ha " * 5_000])).to_pylist()
    spans = sorted((segment["first_word"], segment["length"]) for segment in segments)
    assert spans == [(0, 35), (0, 5_000), (1, 4_984)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_fully_removes_all_repeated_50_grams(spark):
    rows = read_table_rows("documents", "doc_id", "text")
    repeated = find_repeated_words(rows, 50)
    assert repeated and repeated <= get_removed_words(
        rows, passage_dedup(spark, data_dir("sf0.01"))
    )
