"""Tests for license scanning against a brute-force search. Text around the notices is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from recordflow.llm import queries
from recordflow.llm.license_texts import (
    BASE_PHRASES,
    NOTICES,
    TEMPLATES,
    make_phrase_template,
)
from recordflow.llm.licenses import MAX_BROADCAST_NGRAMS, scan_licenses
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
)

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_token != target_token),
                )
            )
    return row[-1]


def collect_license_matches(spark, texts, *args):
    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)), *args)
    return sorted(collect_dicts(matches_df), key=lambda row: row["doc_id"])


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST_CONF])
def test_finds_every_phrase_occurrence(spark, changed):
    rng = random.Random(1)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "Under the",
        "MIT\nLicense",
        "Apache License, Version",
    ]
    fragments += ["2.0", "20", "MİT license", "é", "cc_by_nc", "la la", "cc by nc"]
    texts = [" ".join(rng.choices(fragments, k=size % 40)) for size in range(200)]
    templates = [*BASE_PHRASES, make_phrase_template("la la la", "overlapping")]
    with settings(spark, changed):
        results = collect_license_matches(spark, texts, templates)
    for words, row in zip(map(words_of, texts), results, strict=True):
        expected = [
            (start, template.label)
            for start in range(len(words))
            for template in templates
            if words[start : start + len(template.text.split())]
            == template.text.split()
        ]
        assert [(span["start"], span["label"]) for span in row["spans"]] == expected
        assert (row["n_words"], row["score"]) == (len(words), float(bool(expected)))


def test_distinguishes_similar_notices(spark):
    texts = [
        f"some words first. {text} And more." for text in NOTICE_TEXT_BY_LABEL.values()
    ]
    *single_rows, combined_row = collect_license_matches(
        spark, [*texts, " ".join(NOTICE_TEXT_BY_LABEL.values())], NOTICES
    )
    assert [row["labels"] for row in single_rows] == [
        [label] for label in NOTICE_TEXT_BY_LABEL
    ]
    assert all(
        row["score"] == 1 and row["spans"][0]["start"] == 3 for row in single_rows
    )
    assert combined_row["labels"] == sorted(NOTICE_TEXT_BY_LABEL)


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    rng = random.Random(2)
    notice = words_of(NOTICE_TEXT_BY_LABEL["mit"])
    texts = []
    for _ in range(60):
        words = list(notice)
        for pos in sorted(rng.sample(range(4, len(notice) - 4, 6), 4), reverse=True):
            words[pos : pos + rng.randrange(3)] = ["zz"] * rng.randrange(3)
        texts.append(" ".join(["lead"] * 5 + words + ["tail"] * 5))
    for text, row in zip(texts, collect_license_matches(spark, texts), strict=True):
        (span,), words = row["spans"], text.split()
        assert (span["label"], span["start"], span["stop"]) == (
            "mit",
            5,
            len(words) - 5,
        )
        assert span["similarity"] == 1 - edit_distance(words[5:-5], notice) / len(
            notice
        )


@pytest.mark.parametrize("broadcast_places", [MAX_BROADCAST_NGRAMS, 300])
def test_long_gap_without_ngram_matches_is_verified_by_edit_distance(
    spark, broadcast_places
):
    notice = words_of(NOTICE_TEXT_BY_LABEL["mit"])
    max_edits = len(notice) // 5

    def replace_every_third_word(start, num_edits):
        edit_positions = range(start, start + 3 * num_edits, 3)
        return " ".join(
            [
                "lead",
                *("zz" if n in edit_positions else w for n, w in enumerate(notice)),
            ]
        )

    starts = range(len(notice) - 3 * max_edits + 3)
    texts = [replace_every_third_word(start, max_edits) for start in starts]
    texts += [
        replace_every_third_word(5, max_edits + 1),
        f"cc by nc {NOTICE_TEXT_BY_LABEL['unlicense']}",
    ]
    *within_limit, over_limit, multi_license = collect_license_matches(
        spark, texts, TEMPLATES, 3, 8, broadcast_places
    )
    for row in within_limit:
        (span,) = row["spans"]
        assert (span["label"], span["start"], span["stop"]) == (
            "mit",
            1,
            len(notice) + 1,
        )
        assert span["similarity"] == 1 - max_edits / len(notice)
    assert (over_limit["labels"], multi_license["labels"]) == (
        [],
        ["cc-by-nc", "unlicense"],
    )


def test_ngram_matches_alone_do_not_produce_label(spark):
    words = words_of(NOTICE_TEXT_BY_LABEL["mit"])
    padded = " x x x x ".join(
        " ".join(words[pos : pos + 12]) for pos in range(0, len(words), 12)
    )
    texts = [padded, " ".join(words[:25]), " ".join(words[24:] + words[:24])]
    assert [row["labels"] for row in collect_license_matches(spark, texts)] == [
        [],
        [],
        [],
    ]


def test_scans_long_texts_without_truncation(spark):
    long_row, dense_row = collect_license_matches(
        spark, [f"{LONG_TEXT * 5} {NOTICE_TEXT_BY_LABEL['isc']}", "cc by nc " * 20_000]
    )
    assert (
        long_row["labels"] == ["isc"]
        and long_row["spans"][0]["stop"] == long_row["n_words"] > 399_000
    )
    assert [span["start"] for span in dense_row["spans"]] == list(range(0, 60_000, 3))


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    expected = [
        (doc_id, len(words_of(text)), (), 0.0) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    actual = to_multiset(
        scan_licenses(odd_docs), "doc_id", "n_words", "labels", "score"
    )
    assert sorted(actual.elements(), key=str) == sorted(expected, key=str)
    assert scan_licenses(no_docs).isEmpty()
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(no_docs, [make_phrase_template("mit license", "mit")])


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(queries.license_findings(spark, sample_dir))
    assert_same_rows(actual, run_sql(sample_dir, queries.BASE_LICENSE_MATCHES_SQL))
    for row in actual:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
    assert any("gpl-3" in row["labels"] for row in actual)
