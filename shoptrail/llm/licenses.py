"""Licence notice detection using a positional index keyed by each template's rarest word.

The corpus is processed entirely with built-in Spark SQL functions, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

INDEX_SCHEMA = """map<string, array<struct<
    template: int, label: string, key_shift: int,
    postings: array<struct<word: string, shift: int, idf: double, mandatory: boolean>>>>>"""


class LicenseTemplate(NamedTuple):
    """A licence notice with one or more mandatory key phrases marked by square brackets."""

    label: str
    notice: str

    def words(self) -> list[tuple[str, bool]]:
        """Split the notice into ``(word, mandatory)`` pairs."""
        parts = enumerate(
            re.split(r"[\[\]]", self.notice.translate(ASCII_LOWERCASE_TABLE))
        )
        return [
            (word, i % 2 == 1)
            for i, part in parts
            for word in re.findall(WORD_PATTERN, part)
        ]


# Phrases that identify a licence family regardless of context.
FAMILY_PHRASES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Standard notices for common public licences, labelled with their SPDX names.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2].0"),
    LicenseTemplate(
        "bsd", "[Redistribution and use in source and binary forms], with or without"
    ),
    LicenseTemplate("cc-by-4.0", "under [CC BY 4.0]"),
    LicenseTemplate(
        "cc-by-4.0", "under a [Creative Commons Attribution 4.0] International License"
    ),
    LicenseTemplate("cc-by-nc", "under [CC BY-NC] 4.0"),
    LicenseTemplate(
        "cc-by-nc", "under a [Creative Commons Attribution-NonCommercial] 4.0"
    ),
    LicenseTemplate("cc-by-nd", "under [CC BY-ND] 4.0"),
    LicenseTemplate("cc-by-sa", "under [CC BY-SA] 4.0"),
    LicenseTemplate(
        "cc-by-sa", "under a [Creative Commons Attribution-ShareAlike] 4.0"
    ),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2.0", "under the GNU [General Public License, version 2]"),
    LicenseTemplate("gpl-3.0", "under the GNU [General Public License, version 3]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate("mit", "under the [MIT License]"),
    LicenseTemplate(
        "mit", "[Permission is hereby granted, free of charge], to any person obtaining"
    ),
    LicenseTemplate("mpl-2.0", "terms of the [Mozilla Public License], v. 2.0"),
    LicenseTemplate(
        "unlicense", "This is [free and unencumbered software] released into the public"
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*FAMILY_PHRASES, *NOTICES),
    min_coverage: float = 0.3,
) -> DataFrame:
    """Return ``n_words`` and licence ``matches`` for each row of ``docs`` (``doc_id``, ``text``).

    Each match contains the ``template`` index, its ``label``, the zero-based ``word`` position of
    its first key phrase, and its ``coverage``: the IDF-weighted fraction of template words found at
    their expected positions. All key phrases must match. Each template is indexed by its mandatory
    word with the highest IDF in ``docs``, which limits candidate positions without missing matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or
    empty texts have no words or matches, and long texts are not truncated. Rows are scanned
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)
    vocabulary = {word for template in templates for word, _ in template.words()}
    index = build_rare_word_index(
        templates, _compute_idf(docs.select(words.alias("words")), vocabulary)
    )
    # Bind the words to a lambda variable so each text is split once rather than once per lookup.
    scan = transform(
        array(words),
        lambda doc_words: struct(
            size(doc_words).cast("bigint").alias("n_words"),
            _find_matches(doc_words, index, min_coverage).alias("matches"),
        ),
    )
    return docs.select("doc_id", inline(scan))


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list]:
    """Index each template by its rarest mandatory word, with positions relative to that word."""
    index = {}
    for template_id, template in enumerate(templates):
        words = template.words()
        key_positions = [pos for pos, (_, mandatory) in enumerate(words) if mandatory]
        if not key_positions:
            raise ValueError(f"A template for {template.label} has no key phrase.")
        anchor = max(key_positions, key=lambda pos: idf[words[pos][0]])
        postings = [
            {
                "word": word,
                "shift": pos - anchor,
                "idf": idf[word],
                "mandatory": mandatory,
            }
            for pos, (word, mandatory) in enumerate(words)
        ]
        entry = {
            "template": template_id,
            "label": template.label,
            "key_shift": key_positions[0] - anchor,
        }
        index.setdefault(words[anchor][0], []).append({**entry, "postings": postings})
    return index


def _compute_idf(
    tokenized_docs: DataFrame, vocabulary: Iterable[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. Collects one row per word to the driver."""
    vocabulary = sorted(vocabulary)
    doc_terms = array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # Words are never empty, so the empty string is a safe sentinel for counting documents.
    exploded = tokenized_docs.select(explode(array_append(doc_terms, "")).alias("word"))
    doc_freqs = dict(exploded.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _find_matches(
    words: Column, index: Mapping[str, list], min_coverage: float
) -> Column:
    entries = from_json(lit(json.dumps(index)), INDEX_SCHEMA)
    anchor_positions = transform(
        words, lambda word, pos: when(word.isin(list(index)), pos)
    )
    candidates = transform(
        array_compact(anchor_positions),
        lambda pos: transform(
            entries[words[pos]], lambda entry: _verify_match(words, pos, entry)
        ),
    )
    return F.filter(
        flatten(candidates), lambda match: match["coverage"] >= min_coverage
    )


def _verify_match(words: Column, anchor_pos: Column, entry: Column) -> Column:
    """Return the template match anchored at ``anchor_pos``, or null if a key phrase is missing."""

    def matches_posting(posting: Column) -> Column:
        return get(words, anchor_pos + posting["shift"]).eqNullSafe(posting["word"])

    def sum_idf(postings: Column) -> Column:
        return aggregate(
            postings, lit(0.0), lambda total, posting: total + posting["idf"]
        )

    postings = entry["postings"]
    return when(
        forall(
            postings, lambda posting: ~posting["mandatory"] | matches_posting(posting)
        ),
        struct(
            entry["template"].alias("template"),
            entry["label"].alias("label"),
            (anchor_pos + entry["key_shift"]).cast("bigint").alias("word"),
            (sum_idf(F.filter(postings, matches_posting)) / sum_idf(postings)).alias(
                "coverage"
            ),
        ),
    )
