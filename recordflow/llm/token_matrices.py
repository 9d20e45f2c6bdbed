"""Write a corpus as packed matrices of token ids that a training job can memory-map.

Documents are hash-partitioned into shards of bounded size, and each shard is packed using best-fit
decreasing. Only documents longer than a row are split, and no tokens are dropped. The output
directory contains:

- ``shard-N.npy``: token ids, one padded row per sequence, as ``uint16`` if the vocabulary fits.
- ``shard-N.npz``: ``position_ids`` of the same shape, which restart at 0 for each segment and are 0
  in the padding, and the cumulative segment lengths of all rows. The lengths for row ``r`` are
  ``cu_seqlens[row_bounds[r]:row_bounds[r + 1]]``; they start at 0 and end where the padding begins.
- ``index``: a Parquet table listing the documents in each row. It is committed last, so a readable
  index means the output is complete.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from operator import attrgetter
from os.path import abspath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow import paths
from recordflow.execution import register_pickle_by_value
from recordflow.llm.batches import iter_batch_slices, rows_of, to_record_batch
from recordflow.llm.best_fit import best_fit_decreasing
from recordflow.llm.documents import select_id_and_text
from recordflow.llm.tokenizers import Tokenizer
from recordflow.sources.file_archive import (
    resolve_filesystem,
    read_file,
    write_file_atomically,
)

register_pickle_by_value(__name__)

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "row": pa.int32(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
)
_SEQUENCES_SCHEMA = pa.schema(
    [*_INDEX_SCHEMA, ("input_ids", pa.binary()), ("position_ids", pa.binary())]
)

# Minimum size counted per document, so that the number of rows in a shard is also bounded.
_DOCUMENT_BYTES = 64
_MAX_TASKS = 1 << 16
_ROWS_PER_BATCH = 512


class _Segment(NamedTuple):
    """At most one row of a document's token ids. ``draw`` is the document's shuffle sort key."""

    draw: int
    doc_id: int | None
    start: int
    ids: np.ndarray


def write_token_matrices(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    eos_id: int,
    row_length: int = 4096,
    shard_bytes: int = 32 << 20,
    seed: int = 0,
) -> None:
    """Tokenize and pack documents into ``output_dir``, which executors must reach through PyArrow.

    ``eos_id`` is appended to each document and is also used for padding. Null or empty text
    produces only that token. Null ids are preserved, duplicate rows are packed separately, and
    other columns are ignored. Segments of equal length are ordered by a hash of their document.
    Empty input produces an empty index. Each shard holds about ``shard_bytes`` of text. Its files
    depend only on the documents and the settings, so task retries are idempotent.
    """
    if row_length < 1:
        raise ValueError(f"row_length must be positive, not {row_length}")
    output_dir = paths.qualify_path(docs.sparkSession, output_dir)
    id_dtype = (
        "<u2" if max(tokenizer.size - 1, eos_id, row_length - 1) < 1 << 16 else "<u4"
    )
    texts_df = select_id_and_text(docs)
    total_bytes = texts_df.agg(
        F.sum(greatest(octet_length("text"), lit(_DOCUMENT_BYTES)))
    ).first()[0]
    num_shards = (total_bytes or 0) // shard_bytes + 1

    def iter_segments(batch: pa.RecordBatch) -> Iterator[_Segment]:
        documents = rows_of(batch.select(["draw", "doc_id"]))
        for (shuffle_key, doc_id), ids in zip(
            documents, tokenizer.encode(batch["text"])
        ):
            ids = np.append(ids, np.uint32(eos_id)).astype(id_dtype)
            for start in range(0, len(ids), row_length):
                yield _Segment(
                    shuffle_key, doc_id, start, ids[start : start + row_length]
                )

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        slices = iter_batch_slices(table.to_batches())
        segments = sorted(
            chain.from_iterable(map(iter_segments, slices)), key=attrgetter("draw")
        )
        rows = best_fit_decreasing(
            [len(segment.ids) for segment in segments], row_length
        )

        input_ids = np.full((len(rows), row_length), eos_id, id_dtype)
        index = []
        for row, segment_indices in enumerate(rows):
            _, doc_ids, starts, token_chunks = zip(
                *(segments[i] for i in segment_indices)
            )
            bounds = list(accumulate(map(len, token_chunks), initial=0))
            input_ids[row, : bounds[-1]] = np.concatenate(token_chunks)
            index.append((shard, row, bounds, doc_ids, starts))
        segments.clear()
        index = to_record_batch(index, _INDEX_SCHEMA)
        _save_shard(output_dir, shard, input_ids, index["cu_seqlens"])
        return pa.table(index)

    (
        texts_df.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn("shard", pmod("draw", num_shards).cast("int"))
        .repartitionById(min(num_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{output_dir}/index")
    )


def load_shard(input_dir: str, shard: int) -> dict[str, np.ndarray]:
    """Load a shard's ``input_ids``, ``position_ids``, ``cu_seqlens`` and ``row_bounds``."""
    file_system, root = resolve_filesystem(
        input_dir if ":/" in input_dir else f"file:{abspath(input_dir)}"
    )
    input_ids, layout = (
        np.load(
            io.BytesIO(
                read_file(file_system, f"{root}/{_shard_file_name(shard, suffix)}")
            )
        )
        for suffix in ("npy", "npz")
    )
    return {"input_ids": input_ids, **layout}


def read_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the packed sequences from all shards in ``input_dir``.

    Each row has ``shard``, ``row`` and ``cu_seqlens``, plus one entry per segment in ``doc_ids``
    and ``doc_starts`` (the segment's token offset in its document). ``input_ids`` and
    ``position_ids`` hold the matrix row as little-endian bytes.
    """
    input_dir = paths.qualify_path(spark, input_dir)

    def add_token_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_cached = lru_cache(1)(lambda shard: load_shard(input_dir, shard))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = [
                    (shard, row, *segment_fields)
                    + tuple(
                        load_cached(shard)[name][row].tobytes()
                        for name in _SEQUENCES_SCHEMA.names[-2:]
                    )
                    for shard, row, *segment_fields in rows_of(
                        batch[start : start + _ROWS_PER_BATCH]
                    )
                ]
                yield to_record_batch(rows, _SEQUENCES_SCHEMA)

    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    index_df = reader.parquet(f"{paths.escape_glob(input_dir)}/index")
    return index_df.mapInArrow(add_token_columns, from_arrow_schema(_SEQUENCES_SCHEMA))


def _shard_file_name(shard: int, suffix: str) -> str:
    return f"shard-{shard:07d}.{suffix}"


def _save_shard(
    output_dir: str, shard: int, input_ids: np.ndarray, cu_seqlens: pa.ListArray
) -> None:
    file_system, root = resolve_filesystem(output_dir)

    def save(suffix: str, write_fn: Callable[[io.BytesIO], None]) -> None:
        buffer = io.BytesIO()
        write_fn(buffer)
        write_file_atomically(
            file_system,
            root,
            _shard_file_name(shard, suffix),
            pa.py_buffer(buffer.getbuffer()),
        )

    save("npy", lambda buffer: np.save(buffer, input_ids))
    position_ids = np.zeros_like(input_ids)
    for positions, bounds in zip(position_ids, cu_seqlens.to_pylist()):
        for start, stop in pairwise(bounds):
            positions[start:stop] = np.arange(stop - start)
    offset_arrays = {"cu_seqlens": cu_seqlens.values, "row_bounds": cu_seqlens.offsets}
    save(
        "npz",
        lambda buffer: np.savez_compressed(
            buffer, position_ids=position_ids, **offset_arrays
        ),
    )
