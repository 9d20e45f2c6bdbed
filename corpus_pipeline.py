"""Turn raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``, and ``TOKENIZER_DIR`` points to
the vocabulary directory. Each stage consumes the full output of the previous stage. All stages but
the last return input rows with every column unchanged, so extra columns pass through regardless of
their names. Texts are never truncated, and an empty input produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.execution import (
    new_intermediate_path,
    scratch_scope,
    repartition_small_scan,
)
from recordflow.llm.documents import read_documents, read_labels, storage_order_key
from recordflow.llm.exact_dedup import drop_exact_duplicates
from recordflow.llm.mixing import mix_sources, build_temperature_mixture
from recordflow.llm.packing import pack_documents, write_buckets
from recordflow.llm.queries import (
    EOS_TOKEN_ID,
    MIX_BLOCK_DOCUMENTS,
    SEQUENCE_LENGTH,
    WORD_VOCABULARY,
)
from recordflow.llm.simhash import drop_near_duplicates
from recordflow.llm.tokenizers import WordTokenizer, vocabulary_path
from recordflow.llm.toxicity import drop_toxic, fit_toxicity_model
from recordflow.paths import escape_glob
from recordflow.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and a document
    scoring exactly the threshold is dropped.
    """
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return drop_toxic(repartition_small_scan(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id, even if that row is duplicated.

    Null and empty texts are treated as equal. A null id is kept only if its text has no other id.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash group, even if that row is duplicated.

    Null texts and texts without words form one group. A null id is kept only if its group has no
    other id.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those that are overrepresented in the corpus.

    Null is treated as a regular source, and duplicate rows are counted individually. Ties in block
    order are broken by source name.
    """
    mixture = build_temperature_mixture(docs, block_size=MIX_BLOCK_DOCUMENTS)
    return mix_sources(docs, mixture, MIX_BLOCK_DOCUMENTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token sequences of power-of-two length, in mixture order per bucket.

    A null or empty text yields only the EOS token, and duplicate rows are packed separately.
    Equal-length chunks from the same row keep their order in the text.
    """
    tokenizer = WordTokenizer(spark, vocabulary_path(WORD_VOCABULARY))
    keyed_df = repartition_small_scan(
        docs.select("doc_id", "text", storage_order_key(docs).alias("place"))
    )
    return pack_documents(
        keyed_df, tokenizer, EOS_TOKEN_ID, SEQUENCE_LENGTH, order=col("place")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet.

    A stage's intermediate files are deleted as soon as its result is written.
    """
    docs = read_documents(spark, sf_dir)
    staging_dir = new_intermediate_path(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{staging_dir}/{name}"))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, one subfolder per length"
    )
    args = parser.parse_args()
    write_buckets(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
