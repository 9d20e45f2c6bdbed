"""Test the tokenizers against full-text encodings from the underlying libraries."""

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm.tokenizers import WordTokenizer, vocabulary_path

_TEXT_FRAGMENTS = [
    *"aZ9.,' \t\n\r\x0b\x1c\x85\xa0é́Σİ日🙂",
    "'s",
    "  ",
    "<|endoftext|>",
]
text_strategy = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)
plain_text_strategy = st.text(
    st.characters(max_codepoint=255, categories=["L"]) | st.sampled_from(" .,?:")
)


@pytest.fixture(scope="module")
def byte_level():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@settings(deadline=None, max_examples=500)
@given(st.lists(text_strategy | plain_text_strategy, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, plain_ids, batch):
    encoded = word_tokenizer.encode(pa.array(["left out", *batch])[1:])
    assert [ids.tolist() for ids in encoded] == [plain_ids(text)[:-1] for text in batch]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=20).map("".join))
def test_byte_level_ids_and_spans_match_reference(byte_tokenizer, byte_level, text):
    encoded = byte_level.encode(text, add_special_tokens=False)
    assert byte_tokenizer.encode(pa.array([text]))[0].tolist() == encoded.ids
    assert list(zip(*byte_tokenizer.spans(text))) == encoded.offsets


@pytest.mark.parametrize("blanks", [999, 1000, 1001, 1002, 1003, 2002, 2003])
def test_long_whitespace_runs_match_reference(byte_tokenizer, byte_level, blanks):
    for text in ("a" + "\n" * blanks, "\n" * blanks + " a", "\n" * blanks + "a"):
        assert (
            byte_tokenizer.encode(pa.array([text]))[0].tolist()
            == byte_level.encode(text).ids
        )


def test_millions_of_spaces_do_not_overflow_regex_engine(byte_tokenizer):
    assert byte_tokenizer.spans(" " * 2_000_000 + "end")[1][-1] == 2_000_003


def test_word_tokenizer_rejects_whitespace_preserving_vocabulary(spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(spark, vocabulary_path("byte_bpe_50k.json"))
