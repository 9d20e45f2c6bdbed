"""Tests for I-Match: lexicon selection by IDF range and fingerprint robustness to edits."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from recordflow.llm.documents import read_documents
from recordflow.llm.imatch import (
    HALVINGS,
    build_lexicon,
    is_empty_fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    to_multiset,
    create_documents_df,
)
from tests.support import (
    NO_BROADCAST_CONF,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

TERMS = [f"t{number}" for number in range(600)]


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", text.lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return create_df(
        spark, {"term": "string"}, [(term,) for term in [*TERMS, "word1", "the"]]
    )


def collect_fingerprints(spark, lexicon, texts, **options):
    fingerprinted_df = with_fingerprint(
        create_documents_df(spark, enumerate(texts)), lexicon, **options
    )
    return [
        fingerprint
        for _, fingerprint in collect_tuples(fingerprinted_df, "doc_id", "fingerprint")
    ]


def test_lexicon_and_full_lexicon_signature_match_python_reference(
    spark, sample_dir, sample_rows
):
    docs = read_documents(spark, sample_dir)
    terms_by_doc = {row["doc_id"]: extract_terms(row["text"]) for row in sample_rows}
    doc_freqs = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    expected_lexicon = {
        term: n
        for term, n in doc_freqs.items()
        if 3 <= math.log(len(terms_by_doc) / n) <= 5.5
    }
    lexicon = build_lexicon(docs, min_idf=3, max_idf=5.5)
    assert dict(collect_tuples(lexicon, "term", "documents")) == expected_lexicon

    pairs = set()
    for doc_id, fingerprint in collect_tuples(
        with_fingerprint(docs, lexicon), "doc_id", "fingerprint"
    ):
        lexicon_terms = terms_by_doc[doc_id] & expected_lexicon.keys()
        pairs.add((frozenset(lexicon_terms), fingerprint[:16]))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({signature for _, signature in pairs})
        < len(terms_by_doc)
    )


def test_fingerprint_ignores_order_repeats_case_and_non_lexicon_terms(spark, lexicon):
    texts = [
        " ".join(TERMS[:50]),
        "Typo! " + ", ".join(reversed(TERMS[:50] * 2)).upper(),
    ]
    first, second = collect_fingerprints(spark, lexicon, texts)
    assert first == second and len(first.split("-")) == len(HALVINGS)


def test_fingerprint_uses_only_lexicon_terms_even_when_few_match(spark, lexicon):
    texts = [
        " ".join([*TERMS[:count], unknown_term])
        for count in range(5)
        for unknown_term in ("one", "two")
    ]
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    assert fingerprints[::2] == fingerprints[1::2] and len(set(fingerprints)) == 5
    empty_fingerprints_df = create_df(
        spark, {"value": "string"}, zip(fingerprints)
    ).where(is_empty_fingerprint("value"))
    assert collect_tuples(empty_fingerprints_df) == [(fingerprints[0],)] * 2


def test_signatures_and_similarities_match_python_reference(spark, lexicon):
    rng = random.Random(0)
    subset_bits = [
        sorted(range(63), key=lambda _: rng.random())[:count] for count in HALVINGS
    ]

    def compute_signatures(text):
        seed = xxh64_intdigest(bytes(4), 42)
        terms = sorted(extract_terms(text) & {*TERMS})
        hashes = [xxh64_intdigest(term.encode(), seed) for term in terms]
        for bits in subset_bits:
            acc = 42
            for term_hash in (
                h for h in hashes if not any(h >> bit & 1 for bit in bits)
            ):
                acc = xxh64_intdigest(term_hash.to_bytes(8, "little"), acc)
            yield acc ^ 42

    texts = [
        " ".join(["typo", *TERMS[shift : shift + 90]])
        for shift in (0, 1, 9, 30, 599, 600)
    ]
    expected = [list(compute_signatures(text)) for text in texts]
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    assert fingerprints == [
        "-".join(f"{value:016x}" for value in signatures) for signatures in expected
    ]

    matches_per_doc = [
        [a == b for a, b in zip(expected[0], signatures) if a or b]
        for signatures in expected
    ]
    pairs_df = create_df(
        spark,
        {"a": "string", "b": "string"},
        [(fingerprints[0], fp) for fp in fingerprints],
    )
    similarities = [
        value
        for (value,) in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ]
    assert similarities == [sum(matches) / len(matches) for matches in matches_per_doc]


def test_large_lexicon_join_salts_common_terms(spark, odd_docs, lexicon):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = with_fingerprint(odd_docs, lexicon, max_broadcast_terms=0)
        assert re.search(
            r"Join \[hash#\w+, _slice#.*LeftSemi", get_physical_plan(joined_df)
        )
        assert to_multiset(joined_df) == to_multiset(
            with_fingerprint(odd_docs, lexicon)
        )


def test_each_subset_contains_expected_fraction_of_lexicon(spark, lexicon):
    fingerprints = collect_fingerprints(spark, lexicon, TERMS, halvings=[0, 1, 1, 3])
    signatures_by_subset = zip(
        *(fingerprint.split("-") for fingerprint in fingerprints)
    )
    full_set, *subsets = (
        {n for n, s in enumerate(signatures) if int(s, 16)}
        for signatures in signatures_by_subset
    )
    assert len(full_set) == 600
    assert [len(subset) for subset in subsets] == pytest.approx(
        [300, 300, 75], rel=0.25
    )
    assert all(left != right for left, right in combinations(subsets, 2))


def test_similarity_decreases_as_more_terms_change(spark, lexicon):
    texts = [" ".join(TERMS[shift : shift + 200]) for shift in (0, 1, 10, 60, 300)] + [
        "",
        "?",
    ]
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    pairs = [(fingerprints[0], fp) for fp in fingerprints[:6]] + [
        (fingerprints[5], fingerprints[6])
    ]
    pairs_df = create_df(spark, {"a": "string", "b": "string"}, pairs)
    identical, shift_1, shift_10, shift_60, disjoint, one_empty, both_empty = (
        value
        for (value,) in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    )
    assert (
        1 == identical > shift_1 > shift_10 > shift_60 > disjoint == one_empty == 0
        and both_empty == 1
    )


def test_broadcast_lookup_and_join_agree_on_edge_case_rows(odd_docs, lexicon):
    lookup_df = with_fingerprint(odd_docs, lexicon)
    joined_df = with_fingerprint(odd_docs, lexicon, max_broadcast_terms=0)
    assert to_multiset(lookup_df) == to_multiset(joined_df)
    assert_columns_preserved(lookup_df, odd_docs, "fingerprint")

    rows = collect_tuples(
        with_fingerprint(odd_docs, build_lexicon(odd_docs)), "doc_id", "fingerprint"
    )
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[10]
        != fingerprints[7]
    )
    assert (
        set(fingerprints[4])
        == set(fingerprints[5])
        == set(fingerprints[6])
        == {"0", "-"}
    )


def test_small_lexicon_avoids_python_udfs_and_per_row_copies(
    spark, lexicon, sample_dir
):
    plan = get_physical_plan(
        with_fingerprint(read_documents(spark, sample_dir), lexicon)
    )
    assert not re.search(r"Python|Arrow|Pandas|AS table#", plan)


def test_empty_input_returns_empty_lexicon_and_no_rows(no_docs):
    lexicon = build_lexicon(no_docs)
    assert lexicon.count() == with_fingerprint(no_docs, lexicon).count() == 0
