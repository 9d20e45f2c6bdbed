"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

import hashlib
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit

from recordflow.llm import exact_dedup, queries
from recordflow.llm.cuckoo import CuckooFilter
from recordflow.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.samples import assert_columns_preserved, to_multiset, create_documents_df
from tests.support import collect_tuples


def make_digests(numbers):
    return [hashlib.sha256(b"%d" % number).digest() for number in numbers]


def query_duplicate_groups(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return Counter(connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall())


def create_numbered_texts_df(spark, start, stop, first_id=0):
    range_df = spark.range(start, stop)
    return range_df.selectExpr(f"id + {first_id} AS doc_id", "'text ' || id AS text")


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(make_digests(range(7000)))))
    assert cuckoo.rows == 2048
    assert all(digest in cuckoo for digest in make_digests(range(7000)))
    assert sum(digest in cuckoo for digest in make_digests(range(7000, 57_000))) < 25

    for digest in make_digests(range(0, 7000, 2)):
        cuckoo.delete(digest)
    assert all(digest in cuckoo for digest in make_digests(range(1, 7000, 2)))
    assert sum(digest in cuckoo for digest in make_digests(range(0, 7000, 2))) < 5


def test_cuckoo_filter_overflows_only_near_capacity():
    cuckoo = CuckooFilter.holding((), rows=256)
    num_inserted = next(
        count
        for count, d in enumerate(make_digests(range(2000)))
        if not cuckoo.insert(d)
    )
    assert 0.9 * 1024 < num_inserted <= 1024


def test_edge_case_rows_match_reference_sql(odd_docs):
    marked = to_multiset(mark_exact_duplicates(odd_docs.repartition(4)))
    assert marked == query_duplicate_groups(odd_docs.select("doc_id", "text").toArrow())
    results = {row[:4] for row in marked}
    assert {
        (2, 1, 2, False),
        (3, 3, 1, True),
        (5, 4, 3, False),
        (6, 6, 1, True),
    } <= results
    assert {(10, 10, 2, True), (10, 10, 2, False), (None, None, 2, True)} <= results


def test_deduplication_keeps_one_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    expected_ids = [None, -(2**63), 1, 3, 4, 6, 7, 8, 9, 10, 11, 11, 2**63 - 1]
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert_columns_preserved(deduplicated_df, odd_docs)


def test_empty_input_returns_no_groups(no_docs):
    assert mark_exact_duplicates(no_docs).count() == 0


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    def open_index():
        return DigestIndex(spark, str(tmp_path / "index"))

    def collect_lookup_results():
        query_df = create_documents_df(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")])
        return collect_tuples(
            open_index().look_up(query_df), "doc_id", "keep_id", "copies"
        )

    open_index().insert(create_documents_df(spark, [(50, "a"), (60, "b"), (70, "b")]))
    open_index().insert(create_documents_df(spark, [(10, "b"), (20, "c")]))
    assert collect_lookup_results() == [
        (1, 50, 1),
        (2, 60, 3),
        (3, 20, 1),
        (4, None, None),
    ]
    open_index().delete(
        create_documents_df(spark, [(0, "b"), (0, "b"), (0, "never inserted")])
    )
    assert collect_lookup_results() == [
        (1, 50, 1),
        (2, None, None),
        (3, 20, 1),
        (4, None, None),
    ]
    open_index().insert(create_documents_df(spark, [(90, "b"), (91, "a")]))
    assert collect_lookup_results() == [
        (1, 50, 2),
        (2, 90, 1),
        (3, 20, 1),
        (4, None, None),
    ]


@pytest.mark.parametrize("bucket_bytes, buckets", [(1 << 20, 256), (8000, 1024)])
def test_filters_and_buckets_are_resized_from_stored_keys(
    spark, tmp_path, bucket_bytes, buckets
):
    index = DigestIndex(spark, str(tmp_path / "index"), bucket_bytes)
    index.insert(create_numbered_texts_df(spark, 0, 500))
    index.insert(create_numbered_texts_df(spark, 250, 20_000, first_id=10**6))
    assert index.filters().count() == buckets
    assert index.filters().agg(F.sum(length("cuckoo"))).first()[0] >= 2 * 20_000
    expected = [
        (n, n if n < 500 else n + 10**6, 1 + (250 <= n < 500)) for n in range(20_000)
    ]
    result_df = index.look_up(create_numbered_texts_df(spark, 0, 20_000))
    assert collect_tuples(result_df, "doc_id", "keep_id", "copies") == expected


def test_single_document_insert_rewrites_one_bucket(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"))
    index.insert(create_numbered_texts_df(spark, 0, 2000))
    index.insert(create_numbered_texts_df(spark, 2000, 2001))
    last_write_df = spark.read.parquet(str(max((tmp_path / "index").iterdir())))
    assert (
        last_write_df.select("bucket").distinct().count() == 1
        and index.keys().count() == 2001
    )


def test_duplicate_groups_match_python_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aAé \t\n\x0b\xa0", k=n % 6)) for n in range(3000)]
    rows = list(zip(rng.sample(range(-9000, 9000), 3001), [*texts, None]))
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    assert collect_tuples(
        mark_exact_duplicates(create_documents_df(spark, rows))
    ) == sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_filter_false_positives_do_not_drop_rows(spark, monkeypatch):
    # A common prefix gives all digests the same bucket, row and tag, so every filter lookup hits.
    original_digest_of = exact_dedup.digest_of
    monkeypatch.setattr(
        exact_dedup,
        "digest_of",
        lambda c: concat(lit(bytes(18)), original_digest_of(c)),
    )
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "c")])
    marked_df = mark_exact_duplicates(docs)
    assert collect_tuples(marked_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 4),
    ]


def test_digest_collision_raises_error(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda content: lit(bytes(32)))
    with pytest.raises(Exception, match="Different texts have the digest"):
        mark_exact_duplicates(create_documents_df(spark, [(1, "a"), (2, "b")]))


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    expected = query_duplicate_groups(
        spark.read.parquet(f"{sample_dir}/documents.parquet").toArrow()
    )
    assert to_multiset(queries.exact_duplicate_groups(spark, sample_dir)) == expected
