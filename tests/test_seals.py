"""Tests for snapshot seals against a pure-Python Merkle tree. The inline documents are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, lit, when

from recordflow.cli import main
from recordflow.operators.seals import (
    verify_inclusion_proof,
    verify_absence_proof,
    find_absence_neighbours,
    seal,
)
from recordflow.queries.evidence import (
    SNAPSHOTS,
    evidence_snapshot_seal,
    missing_minutes_proofs,
)
from recordflow.queries.evidence_sql import NEIGHBOURS_OF_MISSING_MINUTES
from tests.support import (
    assert_same_rows,
    create_df,
    read_input_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_files,
)


def reference_seals(documents):
    hashes = sorted((path, sha256(text.encode())) for path, text in documents.items())
    levels = [
        [
            sha256(b"\0" + doc_hash.digest() + path.encode()).digest()
            for path, doc_hash in hashes
        ]
    ]
    while len(nodes := levels[-1]) > 1:
        parents = [
            sha256(b"\1" + left + right).digest()
            for left, right in zip(nodes[::2], nodes[1::2])
        ]
        levels.append(parents + nodes[2 * len(parents) :])
    for leaf_no, (path, doc_hash) in enumerate(hashes):
        siblings = [
            (nodes, leaf_no >> height ^ 1) for height, nodes in enumerate(levels)
        ]
        yield {
            "doc_path": path,
            "sha256": doc_hash.hexdigest(),
            "leaf_no": leaf_no,
            "leaf_count": len(hashes),
            "root": levels[-1][0].hex(),
            "proof": [nodes[i].hex() for nodes, i in siblings if i < len(nodes)],
        }


@pytest.mark.parametrize("count, tier_levels", [(1, 8), (16, 2), (37, 2), (600, 8)])
def test_seals_are_independent_of_tier_levels_and_partitioning(
    spark, count, tier_levels
):
    expected = list(
        reference_seals({f"{'Zaé🙂'[n % 4]}/{n}": "x" * (n % 3) for n in range(count)})
    )
    rows = [(row["doc_path"], row["sha256"]) for row in expected]
    manifest_df = create_df(spark, {"doc_path": "string", "sha256": "string"}, rows)
    sealed_df = seal(manifest_df.repartition(1 + count % 7), tier_levels)
    assert_same_rows(
        collect_dicts(sealed_df.filter(verify_inclusion_proof())), expected
    )


def test_inclusion_proof_rejects_tampered_leaf_index_or_proof(spark):
    sealed_df = seal(
        spark.range(5).selectExpr("string(id) AS doc_path", "sha2('', 256) AS sha256")
    )
    tamper_cases = [
        ("leaf_no", "leaf_no + 8"),
        ("leaf_no", "leaf_no ^ 1"),
        ("proof", "proof || proof"),
    ]
    for column, tampered_expr in tamper_cases:
        assert (
            collect_tuples(
                sealed_df.withColumn(column, expr(tampered_expr)),
                verify_inclusion_proof(),
            )
            == [(False,)] * 5
        )


def test_snapshot_seals_match_reference(spark, data_dir):
    files = {
        row["file_path"]: row["file_text"]
        for row in read_input_rows(data_dir, "raw_files")
    }
    expected = []
    for snapshot in SNAPSHOTS:
        prefix = f"evidence/{snapshot}/"
        documents = {
            path[len(prefix) :]: files[path]
            for path in files
            if path.startswith(prefix)
        }
        expected += [{"snapshot": snapshot} | row for row in reference_seals(documents)]
    assert_same_rows(collect_dicts(evidence_snapshot_seal(spark, data_dir)), expected)


def test_modified_and_renamed_documents_fail_verification(spark, tmp_path, capsys):
    documents = {"a.txt": "aye", "old/b.txt": "no", "empty": "", "same.txt": "aye"}
    warehouse_dir = str(tmp_path / "w")
    minutes_dir = write_files(tmp_path / "minutes", documents)
    assert main(["verify", warehouse_dir, "may", minutes_dir]) == 1
    assert main(["seal", warehouse_dir, "may", minutes_dir]) == 0
    assert capsys.readouterr().out.strip() == next(reference_seals(documents))["root"]
    assert (
        main(
            [
                "verify",
                warehouse_dir,
                "may",
                write_files(tmp_path / "one", {"empty": ""}),
            ]
        )
        == 0
    )

    tampered_dir = write_files(
        tmp_path / "copy", {"a.txt": "ayE", "b.txt": "no", "same.txt": "aye"}
    )
    assert (
        main(
            [
                "verify",
                warehouse_dir,
                "may",
                tampered_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out")), "doc_path") == [
        ("a.txt",),
        ("b.txt",),
    ]
    assert main(["seal", warehouse_dir, "may", tampered_dir]) == 1


def test_absence_proof_requires_valid_adjacent_leaves(spark):
    leaves = list(reference_seals(dict.fromkeys("bdfhé", "text")))
    rows = [(leaf["doc_path"], leaf["sha256"]) for leaf in leaves]
    sealed_df = seal(create_df(spark, {"doc_path": "string", "sha256": "string"}, rows))
    lookup_df = create_df(
        spark, {"doc_path": "string"}, [(path,) for path in [*"deez🙂", "", "e2", None]]
    )
    root_columns = {"root": lit(leaves[0]["root"]), "leaf_count": lit(5)}
    neighbours_df = find_absence_neighbours(sealed_df, lookup_df).withColumns(
        root_columns
    )

    verified_df = neighbours_df.filter(verify_absence_proof()).selectExpr(
        "doc_path", "before.doc_path AS lower", "after.doc_path AS upper"
    )
    interior_rows = [("e", "d", "f"), ("e2", "d", "f"), ("z", "h", "é")]
    assert collect_tuples(verified_df) == [
        ("", None, "b"),
        *interior_rows,
        ("🙂", "é", None),
    ]
    tamper_cases = [
        {"doc_path": col("after.doc_path")},
        {"doc_path": col("before.doc_path")},
        {"after": when(lit(False), col("after"))},
        {"before": col("before").withField("doc_path", lit("a"))},
    ]
    for tampered_columns in tamper_cases:
        tampered_df = neighbours_df.filter("doc_path = 'e'").withColumns(
            tampered_columns
        )
        assert collect_tuples(tampered_df.select(verify_absence_proof())) == [(False,)]


def test_missing_minutes_proofs_match_reference_sql(spark, data_dir):
    proofs = collect_dicts(missing_minutes_proofs(spark, data_dir))
    assert_same_rows(proofs, run_sql(data_dir, NEIGHBOURS_OF_MISSING_MINUTES))
    assert proofs and all(row["verified"] for row in proofs)


def test_prove_absent_command_fails_for_sealed_document(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    minutes_dir = write_files(tmp_path / "minutes", {"b": "x"})
    assert main(["seal", warehouse_dir, "one", minutes_dir]) == 0
    assert main(["prove-absent", warehouse_dir, "one", "a", "c"]) == 0
    assert main(["prove-absent", warehouse_dir, "one", "a", "b"]) == 1
