from collections import Counter

import corpus_pipeline
from shoptrail.llm.queries import DEFAULT_TOKENIZER
from tests.llm.samples import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    to_row_multiset,
    write_table,
)
from tests.llm.test_bpe import reference_token_ids
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.llm.test_toxicity import LABELS_SCHEMA, make_labelled_corpus


def test_pipeline_applies_each_stage_and_retains_edge_case_rows(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    repeated_lines = "first line\nsecond line\nthird line"
    item_words = generate_words("item", 12)
    words = generate_words("near", 99)
    rows += [
        (300, repeated_lines),
        (301, f"{repeated_lines}\nown line"),
        (302, repeated_lines),
        (303, text(["see"], item_words)),
    ]
    rows += [(304, text(words)), (305, text(words, ["again"])), *make_edge_case_rows()]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_table(tmp_path, "labels", LABELS_SCHEMA, labels)
    input_dir = write_table(
        tmp_path, "benchmark", ITEMS_SCHEMA, [(1, text(item_words))]
    )

    tokens_df = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")

    dropped_ids_by_stage = [
        {doc_id for doc_id, toxic in labels if toxic},
        {302},
        {305},
        {303},
    ]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        rows = [row for row in rows if row[0] not in dropped_ids]
        rows = list(set(rows)) if stage_name == "near_dedup" else rows
        stage_df = spark.read.parquet(f"{input_dir}/out/{stage_name}.parquet")
        assert stage_df.dtypes == docs.dtypes
        assert to_row_multiset(
            stage_df, "doc_id", "text", "n_chars", "document"
        ) == Counter(
            (doc_id, doc_text, None if doc_text is None else len(doc_text), "extra")
            for doc_id, doc_text in rows
        )
        rows = [
            (doc_id, "own line" if doc_id == 301 else doc_text)
            for doc_id, doc_text in rows
        ]
    expected = Counter(
        (doc_id, tuple(reference_token_ids(DEFAULT_TOKENIZER, doc_text)))
        for doc_id, doc_text in rows
    )
    assert to_row_multiset(tokens_df, "doc_id", "token_ids") == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in {
        "documents": DOCS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": ITEMS_SCHEMA,
    }.items():
        write_table(tmp_path, name, schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
