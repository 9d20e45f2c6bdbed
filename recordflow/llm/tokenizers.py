"""Pretrained tokenizers, broadcast once and loaded once per Python worker."""

from __future__ import annotations

import base64
import os
import re
from abc import ABC, abstractmethod
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex for byte-level BPE. The 1000-whitespace group does not affect the matches;
# it keeps the regex engine's stack small on very long runs of whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1000}(?=\s\s))*\s+(?!\S)|\s+"
)

# Limits for the per-worker token id cache: number of entries and word length in characters.
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 64

# A plain word consists of Latin-1 letters and an optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"[{_LETTERS}]+[{_PUNCTUATION}]?")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Tokenizer(ABC):
    """Base tokenizer for Spark tasks. The vocabulary is broadcast, so executors need no file."""

    size: int

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    @property
    def _engine(self):
        # Workers reuse their copy of a broadcast value across tasks, so cache the engine in it.
        worker_cache = self._shared.value
        if "engine" not in worker_cache:
            worker_cache["engine"] = self._open(worker_cache["file"])
        return worker_cache["engine"]

    @abstractmethod
    def _open(self, vocab_bytes: bytes): ...

    @abstractmethod
    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each non-null text as ``uint32`` ids, without truncation or BOS/EOS tokens."""

    @abstractmethod
    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end code point offsets of every token in ``text``."""


class WordTokenizer(Tokenizer):
    """Tokenizer for a ``tokenizers`` JSON vocabulary that discards whitespace.

    With such a vocabulary, a text's ids are the concatenated ids of its words. Words are therefore
    deduplicated per batch, and each is encoded on first use and cached on the worker.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        hf_tokenizer = self._engine.library
        self.size = hf_tokenizer.get_vocab_size()
        sample = "Two  words,\nand more "
        [sample_ids] = self.encode(pa.array([sample]))
        if (
            sample_ids.tolist()
            != hf_tokenizer.encode(sample, add_special_tokens=False).ids
        ):
            raise ValueError(f"The vocabulary in {path} does not drop white space.")

    def _open(self, vocab_bytes: bytes) -> _WordEncoder:
        hf_tokenizer = tokenizers.Tokenizer.from_buffer(vocab_bytes)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return _WordEncoder(hf_tokenizer)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct_word_ids = map(
            self._engine.__getitem__, dict_encoded.dictionary.to_numpy(False)
        )
        ids_per_word = pa.array(list(distinct_word_ids), pa.large_binary()).take(
            dict_encoded.indices
        )
        _, offsets, ids = ids_per_word.buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        return [
            np.frombuffer(ids[start:stop], np.uint32)
            for start, stop in pairwise(bounds)
        ]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._engine.library.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        return starts, ends


class _WordEncoder(dict):
    """Lazily populated cache mapping words to token ids packed as ``uint32`` bytes.

    Normalization and pre-tokenization dominate encoding time. If they reduce to a per-character
    mapping for plain words, a fast path applies that mapping and calls the model directly.
    """

    def __init__(self, hf_tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self.library = hf_tokenizer
        self._merge = hf_tokenizer.model.tokenize
        self._respelling = {
            ord(letter): "".join(self._cut(letter)) for letter in _LETTERS
        }
        added_tokens = (
            token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
        )
        self._respells = all(
            token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
        ) and all(
            self._cut(_LETTERS + punct)
            == [_LETTERS.translate(self._respelling), *self._cut(punct)]
            for punct in _PUNCTUATION
        )

    def __missing__(self, word: str) -> bytes:
        if not (self._respells and _PLAIN_WORD_PATTERN.fullmatch(word)):
            ids = self.library.encode(word, add_special_tokens=False).ids
        elif word[-1] in _PUNCTUATION:
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = [token.id for token in self._merge(word.translate(self._respelling))]
        packed = array("I", ids).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def _cut(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


class ByteTokenizer(Tokenizer):
    """Byte-level ``.tiktoken`` tokenizer. Encoding is lossless, including whitespace."""

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = BYTE_LEVEL_PATTERN
    ):
        super().__init__(spark, path)
        self._pattern = pattern
        self.size = self._engine[0].n_vocab

    def _open(self, vocab_bytes: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
        lines = map(bytes.split, vocab_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
        )
        token_lengths = np.zeros(encoding.n_vocab, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        return encoding, token_lengths

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return list(map(self._ids, texts.to_pylist()))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token offsets. A token with part of a multi-byte character spans all of it."""
        lengths = self._engine[1][self._ids(text)]
        ends = np.cumsum(lengths)
        if text.isascii():
            return ends - lengths, ends
        is_char_start = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        cumulative_chars = np.cumsum(is_char_start)
        return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]

    def _ids(self, text: str) -> np.ndarray:
        return self._engine[0].encode_to_numpy(text, disallowed_special=())
