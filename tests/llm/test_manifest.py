"""Tests for the Merkle manifest against a pure-Python reference implementation."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lower

from recordflow.llm.documents import DOCUMENTS_SCHEMA
from recordflow.llm.manifest import build_manifest, read_manifest
from tests.llm.plain_python import (
    compute_root_from_proof,
    compute_leaf_hash,
    build_manifest_entries,
)
from tests.llm.samples import create_documents_df
from tests.support import NO_BROADCAST_CONF, collect_dicts, settings, collect_tuples


def assert_manifest_matches_reference(docs, arity=8):
    manifest = build_manifest(docs, arity=arity)
    expected = build_manifest_entries(
        collect_dicts(docs.select(*DOCUMENTS_SCHEMA)), arity
    )
    assert sorted(collect_dicts(manifest.entries()), key=str) == sorted(
        expected, key=str
    )
    assert manifest.root() == expected[0]["root"]
    return manifest


def test_edge_case_rows_have_valid_proofs(odd_docs):
    manifest = assert_manifest_matches_reference(odd_docs)
    assert (
        collect_tuples(manifest.verify(odd_docs), "verified")
        == [(True,)] * odd_docs.count()
    )


def test_handles_varying_group_sizes_without_broadcast(spark):
    sizes = {None: 1, "": 2, "Z": 3, "a": 4, "é": 9, "￿": 10, "🙂": 28}
    rows = [
        (7 * n - 20, f"text {n}", lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert_manifest_matches_reference(
            create_documents_df(spark, rows).repartition(5), arity=3
        )


def test_proofs_for_subset_match_full_manifest(spark):
    rows = [
        (number, f"text {number}", "en" if number else "de") for number in range(90)
    ]
    docs = create_documents_df(spark, [*rows, rows[41], (None, "no id", "en")])
    requested_df = create_documents_df(
        spark, [(doc_id, "") for doc_id in (0, 41, 41, 89, 500, None)]
    )
    all_entries = build_manifest_entries(
        collect_dicts(docs.select(*DOCUMENTS_SCHEMA)), 3
    )
    expected = [entry for entry in all_entries if entry["doc_id"] in (0, 41, 89)]
    actual = collect_dicts(build_manifest(docs, arity=3).entries_of(requested_df))
    assert sorted(actual, key=str) == sorted(expected, key=str) and len(actual) == 4


def test_single_leaf_is_root(spark):
    docs = create_documents_df(spark, [(1, "alone", "en", "web", 5)])
    (entry,) = collect_dicts(build_manifest(docs).verify(docs))
    assert entry["leaf"] == entry["subroot"] == entry["root"] == entry["folded_root"]
    assert entry["proof"] == []


def test_distinguishes_changed_missing_and_added_rows(spark):
    docs = create_documents_df(
        spark, [(number, f"Text {number}", "en") for number in range(9)]
    )
    manifest = build_manifest(docs)
    modified_df = docs.withColumn("text", expr("if(doc_id = 8, lower(text), text)"))
    modified_df = modified_df.withColumn("doc_id", expr("if(doc_id = 2, 99, doc_id)"))

    failed = {
        row["doc_id"]: row
        for row in collect_dicts(manifest.verify(modified_df))
        if not row["verified"]
    }
    changed_leaf = compute_leaf_hash({"doc_id": 8, "text": "text 8", "lang": "en"})
    assert set(failed) == {2, 8} and failed[2]["folded_root"] is None
    assert failed[8]["folded_root"] == compute_root_from_proof(
        changed_leaf, failed[8]["proof"]
    )
    assert collect_tuples(manifest.unlisted(modified_df), "doc_id") == [(8,), (99,)]


def test_empty_input_has_no_root(no_docs):
    manifest = build_manifest(no_docs)
    assert manifest.root() is None and manifest.verify(no_docs).isEmpty()
    with pytest.raises(ValueError):
        build_manifest(no_docs, arity=1)


def test_detects_changes_since_persisted_manifest(spark, tmp_path):
    unchanged_rows = [(number, f"text {number}", "de") for number in range(10)] + [
        (20, "same", "en")
    ]
    old_df = create_documents_df(
        spark,
        [*unchanged_rows, (21, "draft", "en"), (22, "gone", "fr"), (None, "one", "en")],
    )
    new_df = create_documents_df(
        spark,
        [*unchanged_rows, (21, "final", "en"), (23, None), *[(None, "one", "en")] * 2],
    )
    old_manifest = build_manifest(old_df)
    path = str(tmp_path / "release [1]")
    old_manifest.write(path)
    stored_manifest = read_manifest(spark, path, old_manifest.root())
    new_manifest = build_manifest(new_df)
    expected = build_manifest_entries(collect_dicts(old_df))
    assert sorted(collect_dicts(stored_manifest.entries()), key=str) == sorted(
        expected, key=str
    )

    expected_changes = [
        (None, "added"),
        (21, "changed"),
        (22, "removed"),
        (23, "added"),
    ]
    assert (
        collect_tuples(new_manifest.changes_since(stored_manifest)) == expected_changes
    )
    assert stored_manifest.changes_since(old_manifest).isEmpty()
    with pytest.raises(ValueError, match="does not have the root"):
        read_manifest(spark, path, new_manifest.root())


def test_forged_leaves_fail_verification_against_published_root(spark):
    docs = create_documents_df(
        spark, [(number, f"Text {number}", "en") for number in range(3)]
    )
    tampered_df = docs.withColumn("text", lower("text"))
    forged_manifest = replace(
        build_manifest(docs), group_levels=build_manifest(tampered_df).group_levels
    )
    assert (
        collect_tuples(forged_manifest.verify(tampered_df), "verified")
        == [(False,)] * 3
    )
