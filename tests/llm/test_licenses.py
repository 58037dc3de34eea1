import random
from collections import Counter

import pytest

from shoptrail.llm.licenses import (
    NOTICES,
    LicenseTemplate,
    build_rare_word_index,
    scan_licenses,
)
from shoptrail.llm.queries import license_scan
from tests.llm.samples import (
    DOCS_SCHEMA,
    alphanumeric_words,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    read_table_rows,
    to_row_multiset,
    write_table,
)

LICENSE_FAMILIES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_license_matches(doc_id, text):
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_FAMILIES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_query_finds_all_occurrences_of_license_family_phrases(spark, tmp_path):
    rng = random.Random(0)
    fragments = (
        "CC-BY cc by All_rights reserved general\nPublic license licenseé İ 4.0".split(
            " "
        )
    )
    rows = [(-i, " ".join(rng.choices(fragments, k=i % 40))) for i in range(1, 200)]
    rows += [
        *make_edge_case_rows(),
        (9_100, "cc by " * 20_000),
        *read_table_rows("documents", "doc_id", "text"),
    ]
    result_df = license_scan(
        spark, write_table(tmp_path, "documents", DOCS_SCHEMA, rows)
    )
    assert_native_plan(result_df)
    result_rows = result_df.collect()
    assert Counter(row[:6] for row in result_rows) == Counter(
        brute_force_license_matches(*row) for row in rows
    )
    for row in result_rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_each_notice_matches_with_full_coverage(spark):
    rows = [
        (i, f"Some words.\n{template.notice.upper()} More.")
        for i, template in enumerate(NOTICES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        full_match_labels = {
            match.label for match in row.matches if match.coverage == 1
        }
        assert NOTICES[row.doc_id].label in full_match_labels


def test_key_phrases_are_required_and_other_words_are_idf_weighted(spark):
    template = LicenseTemplate("x", "the [shared terms] of zeta, [as is]")
    rows = [
        (1, "the shared terms of zeta as is"),
        (2, "a shared terms for zeta as is"),
        (3, "see the shared terms of other as is"),
        (4, "the shared terms of zeta as was"),
        (5, "the shared terms of the zeta as is"),
        *[(None, "the of")] * 100,
    ]
    matches_df = scan_licenses(documents(spark, rows), [template]).selectExpr(
        "*", "inline(matches)"
    )
    assert to_row_multiset(matches_df, "doc_id", "word") == Counter(
        [(1, 1), (2, 1), (3, 2)]
    )
    coverage = dict(matches_df.select("doc_id", "coverage").collect())
    assert 1 == coverage[1] > coverage[2] > coverage[3]


def test_template_is_indexed_by_rarest_required_word():
    idf = {"rarest": 9, "common": 1, "rare": 5}
    assert list(
        build_rare_word_index([LicenseTemplate("x", "rarest [common rare]")], idf)
    ) == ["rare"]
    with pytest.raises(ValueError, match="no key phrase"):
        build_rare_word_index([LicenseTemplate("x", "rare")], idf)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
