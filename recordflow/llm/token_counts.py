"""Count the tokens in each field or section of a document, tokenizing the full text once.

Tokenizing sections separately would split tokens at section boundaries, so the counts would not add
up to what a model sees. Instead, each token's character span is joined to the section spans, and a
token that overlaps several sections is allocated by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from recordflow.execution import register_pickle_by_value
from recordflow.llm.batches import iter_batch_slices
from recordflow.llm.documents import select_id_and_text, null_to_empty
from recordflow.llm.tokenizers import Tokenizer

register_pickle_by_value(__name__)

# How to allocate a token that crosses a boundary: to the section with its first character, to the
# section with most of its characters (the earlier one on ties), or in proportion to the overlap.
ALLOCATION_RULES = ("first", "majority", "proportional")

_COUNTS_SCHEMA = (
    "doc_id bigint, position int, section string, start bigint, end bigint, tokens double, "
    "crossing_tokens bigint, doc_tokens bigint"
)


def split_title_and_paragraphs(text: Column | str = "text") -> Column:
    """Split plain text into sections: the first line is the ``title``, each other a ``paragraph``.

    Each line includes its trailing newline.
    """
    lines = regexp_extract_all(null_to_empty(text), lit(r"[^\n]*+\n|[^\n]++"), 0)
    return transform(
        lines,
        lambda line, index: _section_struct(
            when(index == 0, "title").otherwise("paragraph"), line
        ),
    )


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Join fields in order with ``separator``, nulls as empty, and return the text and sections."""
    parts = []
    for name, field in fields.items():
        parts += [(name, null_to_empty(field)), ("separator", lit(separator))]
    text = concat(*(part for _, part in parts[:-1]))
    return text, array(*(_section_struct(lit(name), part) for name, part in parts[:-1]))


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), length(text).alias("length"))


def count_section_tokens(
    docs: DataFrame, tokenizer: Tokenizer, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Return token counts with one row per section. A document's ``tokens`` sum to ``doc_tokens``.

    ``sections`` is an array of ``(name, length)`` structs describing consecutive spans of the text,
    in code points. Lengths are clipped to the text, and null or negative lengths are treated as 0.
    Text after the last section becomes an extra section with a null name, as does a document
    without sections, even if its text is null or empty. Long texts are tokenized in full. Null ids
    are preserved, duplicate rows are counted separately, and other columns are ignored. Empty input
    returns no rows. No shuffle is required.

    The output columns are ``doc_id``, the zero-based ``position``, the ``section`` name, its
    ``start`` and ``end`` offsets, the ``tokens`` allocated by ``rule``, the ``crossing_tokens``
    shared with an adjacent section, and ``doc_tokens``.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            batch_sections = batch["sections"]
            names, lengths = batch_sections.flatten().flatten()
            lengths = np.maximum(lengths.fill_null(0).to_numpy(), 0)
            end_offsets = np.cumsum(
                batch_sections.value_lengths().fill_null(0).to_numpy()
            )
            doc_counts = [
                _count_document_tokens(tokenizer, text.as_py(), section_lengths, rule)
                for text, section_lengths in zip(
                    batch["text"], np.split(lengths, end_offsets[:-1])
                )
            ]
            columns = {
                name: np.concatenate([counts[name] for counts in doc_counts])
                for name in doc_counts[0]
            }
            doc_idx = np.repeat(
                np.arange(len(batch)),
                [len(counts["position"]) for counts in doc_counts],
            )
            name_idx = np.append(0, end_offsets)[doc_idx] + columns["position"]
            section_names = names.take(
                pa.array(name_idx, mask=name_idx >= end_offsets[doc_idx])
            )
            leading_columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "position": None,
                "section": section_names,
            }
            yield pa.record_batch(leading_columns | columns)

    typed_sections = sections.cast("array<struct<name: string, length: bigint>>")
    return select_id_and_text(docs, typed_sections.alias("sections")).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def _count_document_tokens(
    tokenizer: Tokenizer, text: str, lengths: np.ndarray, rule: str
) -> dict[str, np.ndarray]:
    bounds = np.minimum(np.append(0, np.cumsum(lengths)), len(text))
    if bounds[-1] < len(text) or not len(lengths):
        bounds = np.append(bounds, len(text))
    starts, ends = tokenizer.spans(text)
    token_counts, crossing_counts = allocate_tokens(starts, ends, bounds, rule)
    return {
        "position": np.arange(len(token_counts), dtype=np.int32),
        "start": bounds[:-1],
        "end": bounds[1:],
        "tokens": token_counts,
        "crossing_tokens": crossing_counts,
        "doc_tokens": np.full(len(token_counts), len(starts)),
    }


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token and crossing-token counts for each section delimited by ``bounds``."""
    first_section = np.searchsorted(bounds[1:-1], starts, "right")
    is_crossing = ends > bounds[1:][first_section]
    token_counts = np.bincount(
        first_section[~is_crossing], minlength=len(bounds) - 1
    ).astype(np.float64)
    crossing_counts = np.zeros(len(token_counts), np.int64)
    for low, start, end in zip(
        first_section[is_crossing], starts[is_crossing], ends[is_crossing]
    ):
        high = np.searchsorted(bounds, end)
        overlaps = np.diff(bounds[low : high + 1].clip(start, end))
        crossing_counts[low:high] += overlaps > 0
        if rule == "proportional":
            token_counts[low:high] += overlaps / (end - start)
        else:
            token_counts[low + (overlaps.argmax() if rule == "majority" else 0)] += 1
    return token_counts, crossing_counts
