"""Queries that run the operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents`` and ``labels`` tables. Vocabularies are loaded from
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
)

from recordflow.execution import new_intermediate_path, repartition_small_scan
from recordflow.llm.documents import null_to_empty, read_documents, read_labels
from recordflow.llm.exact_dedup import mark_exact_duplicates
from recordflow.llm.language_id import fit_language_model, identify_languages
from recordflow.llm.license_texts import BASE_PHRASES
from recordflow.llm.licenses import scan_licenses
from recordflow.llm.mixing import build_budgeted_mixture, schedule_sources
from recordflow.llm.packing import bucket_pieces, split_documents
from recordflow.llm.sharding import shard_documents
from recordflow.llm.simhash import mark_near_duplicates
from recordflow.llm.token_counts import count_section_tokens, split_title_and_paragraphs
from recordflow.llm.token_matrices import read_sequences, write_token_matrices
from recordflow.llm.tokenizers import ByteTokenizer, WordTokenizer, vocabulary_path
from recordflow.llm.toxicity import fit_toxicity_model, score_toxicity

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
NUM_SHARDS = 8
MIX_BLOCK_DOCUMENTS = 4
# Upweighted sources (all others have weight 1), and the mixture size as a fraction of all rows.
MIX_WEIGHTS = {"src0": 3, "src1": 3, "src2": 2, "src3": 2, "src4": 2}
MIX_BUDGET_FRACTION = 0.4

# DuckDB reference query that the tests compare with `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY content)
"""

# DuckDB reference query for the base-phrase columns of `license_findings`.
BASE_LICENSE_MATCHES_SQL = r"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split
), following AS (
    SELECT row_no, start,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS three,
           three || ' ' || lead(word, 3) OVER text AS four
    FROM numbered
    WINDOW text AS (PARTITION BY row_no ORDER BY start)
), places AS (
    SELECT row_no, start,
           CASE WHEN four = 'under the mit license' THEN 'mit'
                WHEN four = 'apache license version 2' THEN 'apache-2'
                WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM following
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, len(words)
"""


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string falls in ``fold``. False for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and token id checksum of each document's power-of-two pieces."""
    tokenizer = WordTokenizer(spark, vocabulary_path(WORD_VOCABULARY))
    docs = repartition_small_scan(read_documents(spark, data_dir))
    pieces = split_documents(docs, tokenizer, EOS_TOKEN_ID, SEQUENCE_LENGTH).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return bucket_pieces(pieces)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = repartition_small_scan(read_documents(spark, data_dir))
    model = fit_language_model(docs.filter(~held_out(4, 2)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(4, 2), "lang_pred", "score", "words", "switches"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = repartition_small_scan(read_documents(spark, data_dir))
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out(3, 1))
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out(3, 1), "score", "predicted"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance up to 4)."""
    docs = repartition_small_scan(read_documents(spark, data_dir))
    return mark_near_duplicates(docs, shingle_words=4, max_distance=4)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token matrices to a scratch folder and read the rows back."""
    tokenizer = WordTokenizer(spark, vocabulary_path(WORD_VOCABULARY))
    folder = new_intermediate_path(spark)
    docs = read_documents(spark, data_dir)
    write_token_matrices(docs, tokenizer, folder, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    return read_sequences(spark, folder)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after sharding.

    ``law`` is always ``rows``, meaning the shards are balanced by row count. Adding a shard
    redistributes all rows, so ``grown_shard`` is null.
    """
    return shard_documents(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (octet_length(null_to_empty()).cast("bigint") + 1).alias("size"),
        crc32(null_to_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its slot in the ``MIX_WEIGHTS`` mixture and a selection flag."""
    docs = read_documents(spark, data_dir)
    budget = round(MIX_BUDGET_FRACTION * docs.count())
    mixture = build_budgeted_mixture(docs, MIX_WEIGHTS, budget, 1, MIX_BLOCK_DOCUMENTS)
    return schedule_sources(docs, mixture, MIX_BLOCK_DOCUMENTS)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the title and in each paragraph of every document."""
    tokenizer = ByteTokenizer(spark, vocabulary_path(BYTE_VOCABULARY))
    docs = repartition_small_scan(read_documents(spark, data_dir))
    return count_section_tokens(
        docs, tokenizer, split_title_and_paragraphs(), rule="majority"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and positions of its base-phrase matches."""
    base_template_names = [template.name for template in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_names)
    )
    scanned = scan_licenses(repartition_small_scan(read_documents(spark, data_dir)))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
