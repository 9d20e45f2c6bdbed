"""Fixtures for the training-data operators."""

from __future__ import annotations

import pytest
import tokenizers

from recordflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from recordflow.llm.tokenizers import ByteTokenizer, WordTokenizer, vocabulary_path
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df
from tests.support import read_input_rows


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return WordTokenizer(spark, vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return ByteTokenizer(spark, vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text and appends the EOS token ID (2)."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(WORD_VOCABULARY)
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs, tmp_path_factory):
    """Return an empty DataFrame read from disk, so the optimizer cannot tell that it is empty."""
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[dict]:
    return read_input_rows(sample_dir, "documents")
