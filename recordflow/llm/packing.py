"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

A document of 4096 + 512 + 8 tokens becomes three sequences of those lengths. Sequences of equal
length share a bucket, and each training batch is drawn from one bucket (Pouransari et al., "Dataset
Decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from recordflow.execution import materialize, register_pickle_by_value
from recordflow.llm.batches import iter_batch_slices, to_record_batch
from recordflow.llm.documents import select_id_and_text, unpack_row_struct
from recordflow.llm.tokenizers import Tokenizer
from recordflow.operators.numbering import number_rows, int_divide

register_pickle_by_value(__name__)

_PIECE_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def compute_piece_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Split a token count into ``max_length`` pieces, then the rest into descending powers of two."""
    num_full_pieces, remainder = divmod(num_tokens, max_length)
    powers_of_two = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * num_full_pieces + powers_of_two


def split_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    max_length: int = 4096,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the ids into power-of-two pieces.

    Returns ``doc_id``, the ``extra_columns``, ``start`` (the piece's token offset in the document),
    ``length``, ``doc_tokens`` and ``token_ids`` (little-endian ``uint32``). Requires no shuffle.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def split_token_ids(ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, np.uint32(eos_token_id)).astype("<u4")
        bounds = pairwise(
            accumulate(compute_piece_lengths(len(ids), max_length), initial=0)
        )
        return [
            (start, stop - start, len(ids), ids[start:stop].tobytes())
            for start, stop in bounds
        ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            doc_pieces = list(map(split_token_ids, tokenizer.encode(batch["text"])))
            metadata = batch.drop_columns("text").take(
                np.repeat(range(len(doc_pieces)), [*map(len, doc_pieces)])
            )
            pieces = to_record_batch(
                list(chain.from_iterable(doc_pieces)), _PIECE_SCHEMA
            )
            names = metadata.column_names + pieces.column_names
            yield pa.record_batch(metadata.columns + pieces.columns, names)

    texts = select_id_and_text(docs, *extra_columns)
    schema = StructType([*texts.drop("text").schema, *from_arrow_schema(_PIECE_SCHEMA)])
    return texts.mapInArrow(split_batches, schema)


def bucket_pieces(
    pieces: DataFrame,
    batch_tokens: int = 1 << 19,
    seed: int = 0,
    order: str | None = None,
) -> DataFrame:
    """Bucket pieces by length, with one sequence per piece. Input columns are preserved.

    Adds ``sequence_id`` (consecutive from 0, longest sequences first), ``offset`` (always 0, as a
    piece fills its sequence), ``slot`` (position in the bucket) and ``batch`` (batch index in the
    bucket, where every batch but the last holds ``batch_tokens`` tokens). Each bucket is sorted by
    the ``order`` column if given, and otherwise shuffled using ``seed``. Numbering of large buckets
    is distributed across tasks.
    """
    pieces = materialize(pieces)
    shuffle_key = xxhash64(lit(seed), "doc_id", "start")
    sort_keys = [col(order), col("start")] if order else [shuffle_key]
    numbered, _ = number_rows(pieces, [-col("length"), *sort_keys])

    # There is only one bucket per power of two, so the counts are safe to collect.
    bucket_start = lit(0)
    for length, count in pieces.groupBy("length").count().collect():
        bucket_start += when(
            col("row.length") < length, lit(count).cast("bigint")
        ).otherwise(0)
    slot = col("number") - bucket_start
    new_columns = {
        "sequence_id": col("number"),
        "offset": lit(0).cast("bigint"),
        "slot": slot,
        "batch": int_divide(slot * col("row.length"), batch_tokens),
    }
    return unpack_row_struct(numbered, new_columns)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    max_length: int = 4096,
    order: Column | None = None,
) -> DataFrame:
    """Pack documents into sequences using :func:`split_documents` and :func:`bucket_pieces`.

    Each bucket is sorted by ``order`` if given. Every token belongs to exactly one piece, whatever
    the text length. A null or empty text produces one piece containing only ``eos_token_id``. Null
    document ids are preserved, and duplicate rows produce duplicate pieces. Ties are broken by
    piece content, so the result does not depend on partitioning. Other columns are ignored,
    regardless of their names. Empty input produces no rows.
    """
    if order is None:
        return bucket_pieces(split_documents(docs, tokenizer, eos_token_id, max_length))
    pieces = split_documents(
        docs, tokenizer, eos_token_id, max_length, [order.alias("place")]
    )
    return bucket_pieces(pieces, order="place").drop("place")


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by length. Each batch is stored in one file, in slot order."""
    (
        sequences.repartition("length", "batch")
        .sortWithinPartitions("length", "slot")
        .write.parquet(folder, partitionBy="length")
    )
