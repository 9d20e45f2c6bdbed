"""Test token allocation against a brute-force comparison of every token with every section."""

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from recordflow.llm import queries
from recordflow.llm.token_counts import (
    ALLOCATION_RULES,
    allocate_tokens,
    count_section_tokens,
    concat_fields_with_sections,
    split_title_and_paragraphs,
)
from recordflow.llm.tokenizers import vocabulary_path
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import collect_tuples


def reference_token_allocation(spans, sections, rule):
    token_counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in spans:
        overlaps = {
            index: min(end, section_end) - max(start, section_start)
            for index, (section_start, section_end) in enumerate(sections)
            if min(end, section_end) > max(start, section_start)
        }
        for index, overlap in overlaps.items():
            crossing_counts[index] += len(overlaps) > 1
            token_counts[index] += {
                "first": index == min(overlaps),
                "majority": index == max(overlaps, key=overlaps.get),
                "proportional": overlap / (end - start),
            }[rule]
    return token_counts, crossing_counts


def reference_line_sections(rows):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in rows:
        *terminated_lines, last_line = (text or "").split("\n")
        lengths = [len(line) + 1 for line in terminated_lines] + (
            [len(last_line)] if last_line or not terminated_lines else []
        )
        sections = list(pairwise(accumulate(lengths, initial=0)))
        spans = reference_tokenizer.encode(text or "", add_special_tokens=False).offsets
        allocation = reference_token_allocation(spans, sections, "majority")
        for position, (span, *counts) in enumerate(zip(sections, *allocation)):
            yield doc_id, position, (
                "paragraph" if position else "title"
            ), *span, *counts, len(spans)


@given(
    st.lists(st.integers(1, 6)),
    st.lists(st.integers(0, 60)),
    st.sampled_from(ALLOCATION_RULES),
)
def test_interval_join_matches_brute_force(token_lengths, split_points, rule):
    token_bounds = np.cumsum([0, *token_lengths])
    section_bounds = np.array(
        [
            0,
            *sorted(min(point, token_bounds[-1]) for point in split_points),
            token_bounds[-1],
        ]
    )
    token_counts, crossing_counts = allocate_tokens(
        token_bounds[:-1], token_bounds[1:], section_bounds, rule
    )
    expected = reference_token_allocation(
        pairwise(token_bounds), list(pairwise(section_bounds)), rule
    )
    assert (
        token_counts.tolist() == pytest.approx(expected[0])
        and crossing_counts.tolist() == expected[1]
    )


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("first", [2, 0, 0, 1]),
        ("majority", [1, 0, 1, 1]),
        ("proportional", [4 / 3, 0, 2 / 3, 1]),
    ],
)
def test_boundary_crossing_token_follows_allocation_rule(
    spark, byte_tokenizer, rule, expected
):
    # The tokens are "Hello", " world" and "!", and the first boundary falls after " w".
    sections = expr("array(('a', 7), ('empty', NULL), ('b', 4))")
    docs = create_documents_df(spark, [(1, "Hello world!")])
    counts_df = count_section_tokens(docs, byte_tokenizer, sections, rule)
    rows = collect_tuples(
        counts_df, "position", "section", "start", "end", "crossing_tokens", "tokens"
    )
    assert [row[1:5] for row in rows] == [
        ("a", 0, 7, 1),
        ("empty", 7, 7, 0),
        ("b", 7, 11, 1),
        (None, 11, 12, 0),
    ]
    assert [row[5] for row in rows] == pytest.approx(expected)


def test_counts_tokens_per_field_in_concatenated_text(spark, word_tokenizer):
    text, sections = concat_fields_with_sections(
        {"source": col("source"), "body": col("text")}, " : "
    )
    docs = create_documents_df(
        spark, [(1, "the cat sat", "en", "news"), (2, None, "en", "web")]
    )
    concatenated_df = docs.select(
        "doc_id", text.alias("text"), sections.alias("layout")
    )
    counts_df = count_section_tokens(concatenated_df, word_tokenizer, col("layout"))
    assert collect_tuples(counts_df, "doc_id", "position", "section", "tokens") == [
        (1, 0, "source", 1),
        (1, 1, "separator", 1),
        (1, 2, "body", 3),
        (2, 0, "source", 1),
        (2, 1, "separator", 1),
        (2, 2, "body", 0),
    ]


def test_null_and_oversized_sections_still_cover_full_text(spark, byte_tokenizer):
    sections = expr("if(doc_id = 1, NULL, array(('all', 99), NULL, ('none', -5)))")
    docs = create_documents_df(spark, [(1, "one two"), (2, "one two")])
    counts_df = count_section_tokens(docs, byte_tokenizer, sections)
    assert collect_tuples(
        counts_df, "doc_id", "position", "section", "end", "tokens"
    ) == [
        (1, 0, None, 7, 2),
        (2, 0, "all", 7, 2),
        (2, 1, None, 7, 0),
        (2, 2, "none", 7, 0),
    ]


def test_edge_case_rows_match_brute_force(odd_docs, no_docs, byte_tokenizer):
    expected = Counter(
        (doc_id, position, name if end else None, start, end, *counts)
        for doc_id, position, name, start, end, *counts in reference_line_sections(
            EDGE_CASE_ROWS
        )
    )
    assert (
        to_multiset(
            count_section_tokens(odd_docs, byte_tokenizer, split_title_and_paragraphs())
        )
        == expected
    )
    assert (
        count_section_tokens(
            no_docs, byte_tokenizer, split_title_and_paragraphs()
        ).count()
        == 0
    )


def test_query_matches_brute_force_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert to_multiset(queries.section_token_counts(spark, data_dir)) == Counter(
        reference_line_sections(rows)
    )
