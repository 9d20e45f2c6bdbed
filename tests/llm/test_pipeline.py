"""End-to-end tests for the five-stage corpus pipeline. The toxic term is a made-up word."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from recordflow.execution import materialize
from recordflow.llm.documents import LABELS_SCHEMA
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
)
from tests.support import create_df, collect_tuples


def generate_text(seed: int, num_words: int = 40) -> str:
    return " ".join(
        f"w{word_id}" for word_id in random.Random(seed).choices(range(30), k=num_words)
    )


CLEAN_DOCS = [
    (100 + n, generate_text(n), "en", "web" if n < 100 else f"small{n % 3}")
    for n in range(124)
]
TOXIC_DOCS = [
    (300 + n, f"{generate_text(300 + n, 20)} zorblax", "en", "small0")
    for n in range(12)
]
ORIGINAL_DOC = (400, generate_text(400, 3000), "en", "books")
EXACT_DUPLICATE_DOC = (401, ORIGINAL_DOC[1].replace(" ", "\n"), "en", "books")
NEAR_DUPLICATE_DOC = (402, ORIGINAL_DOC[1] + " postscript", "en", "books")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        ORIGINAL_DOC,
        EXACT_DUPLICATE_DOC,
        NEAR_DUPLICATE_DOC,
    ]
    create_documents_df(spark, rows, clashing=True).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(row[0], 0) for row in CLEAN_DOCS[::2]] + [
        (row[0], 1) for row in TOXIC_DOCS[:8]
    ]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, plain_ids):
    docs, removed_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.schema == docs.schema
        assert_columns_preserved(filtered_df, docs)
        before, after = (
            set(collect_tuples(df, "doc_id", "source")) for df in (docs, filtered_df)
        )
        docs, removed_by_stage[name] = filtered_df, before - after

    assert {doc_id for doc_id, _ in removed_by_stage["toxicity"]} == {
        row[0] for row in TOXIC_DOCS
    }
    assert {doc_id for doc_id, _ in removed_by_stage["exact_dedup"]} == {
        None,
        2,
        5,
        401,
    }
    assert {doc_id for doc_id, _ in removed_by_stage["simhash_near_dedup"]} == {
        3,
        6,
        402,
    }
    # Given a typical size of 21, the largest source is downsampled from 27 blocks of four to 24.
    assert {source for _, source in removed_by_stage["mixing"]} == {"web"}
    assert docs.filter("source = 'web'").count() == 96

    sequences_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    num_tokens = sum(len(plain_ids(text)) for (text,) in collect_tuples(docs, "text"))
    totals_df = sequences_df.selectExpr("sum(length)", "sum(length(token_ids))")
    assert collect_tuples(totals_df) == [(num_tokens, 4 * num_tokens)]


def test_run_packs_retained_documents_losslessly(spark, folder, plain_ids):
    sequences_df = corpus_pipeline.run(spark, folder)
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_tuples(sequences_df, "doc_id", "start", "token_ids"):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert not tokens_by_doc.keys() & {
        row[0] for row in (*TOXIC_DOCS, EXACT_DUPLICATE_DOC, NEAR_DUPLICATE_DOC)
    }
    for doc_id, text, _, source in (*CLEAN_DOCS, ORIGINAL_DOC):
        if source != "web" or doc_id in tokens_by_doc:
            assert tokens_by_doc[doc_id] == plain_ids(text)


def test_run_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences_df.count() == 0 and "token_ids" in sequences_df.columns


def test_final_stages_accept_unmaterialized_input(spark, folder, odd_docs):
    stored_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id BETWEEN 100 AND 399"
    )
    for docs in (odd_docs, corpus_pipeline.mix(spark, stored_df, folder)):
        first_pieces_df = corpus_pipeline.pack(spark, docs, folder).filter("start = 0")
        assert collect_tuples(first_pieces_df, "doc_id") == collect_tuples(
            docs, "doc_id"
        )
