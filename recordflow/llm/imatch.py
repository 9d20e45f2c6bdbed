"""I-Match fingerprints with randomised lexicons, implemented with built-in Spark functions.

The lexicon contains the terms that are neither very common nor very rare. A text's signature is the
hash of its sorted, distinct lexicon terms, so it ignores word order, repetition, stop words and
most typos. Changing a single lexicon term changes the signature, so additional signatures are
computed over random subsets of the lexicon: the smaller the subset, the larger the edits its
signature tolerates (Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based
Near-Replica Detection via Lexicon Randomization", 2004).
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    get,
    lit,
    ln,
    lower,
    lpad,
    pmod,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from recordflow.execution import with_columns_no_pushdown, materialize
from recordflow.functions.text import tokenize
from recordflow.llm.documents import null_to_empty, unpack_row_struct
from recordflow.operators.grouping import look_up

# Number of random lexicon halvings per signature: one full lexicon, four half-size subsets, etc.
HALVINGS = tuple(-(-i // 4) for i in range(32))

# Lexicons with up to this many terms are broadcast, at about 16 bytes per term.
MAX_BROADCAST_TERMS = 1 << 20

_EMPTY_SIGNATURE = "0" * 16


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 11.0, min_documents: int = 2
) -> DataFrame:
    """Return ``term``, ``documents`` and ``idf`` for each term within the IDF range.

    Terms are lower-cased alphanumeric tokens, and ``idf = ln(rows / documents)`` over all rows. The
    defaults keep terms that occur in between 1 in 7 and 1 in 60,000 rows. Null texts, empty texts
    and duplicate rows are all counted.
    """
    idf = ln(lit(docs.count()) / col("documents"))
    return materialize(
        docs.select(explode_outer(_distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.count("term").alias("documents"))
        .filter(col("documents") >= max(min_documents, 1))
        .withColumn("idf", idf)
        .filter(col("idf").between(min_idf, max_idf))
    )


def with_fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    *,
    halvings: Sequence[int] = HALVINGS,
    seed: int = 0,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint of the full ``text`` column as ``name``, replacing any existing column.

    The fingerprint has one signature of 16 hex digits per subset, joined by ``-``. An all-zero
    signature means the text has no terms in that subset. Only lexicon terms are hashed, so a text
    without any, such as a null or empty text, gets all zeros; see :func:`is_empty_fingerprint`.
    Identical texts get identical fingerprints regardless of other columns. All rows are preserved,
    including duplicates and rows with null ids. Empty input returns no rows.

    Lexicons with up to ``max_broadcast_terms`` terms use a per-row lookup that avoids a shuffle.
    Larger lexicons use a join. Both strategies produce the same fingerprints.
    """
    df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    df = with_columns_no_pushdown(df, {"terms": _distinct_terms("text")}).drop("text")
    lexicon_hashes = lexicon.select(xxhash64("term").alias("hash"))
    lexicon_size = lexicon_hashes.count()
    if lexicon_size <= max_broadcast_terms:
        df = _filter_terms_by_lookup(df, lexicon_hashes, lexicon_size)
    else:
        df = _filter_terms_by_join(df, lexicon_hashes)

    term_hashes = transform(sort_array("kept"), lambda term: xxhash64(lit(seed), term))
    df = with_columns_no_pushdown(df, {"signed": term_hashes})
    signatures = [
        _signature(col("signed"), mask) for mask in _subset_masks(halvings, seed)
    ]
    return unpack_row_struct(df, {name: concat_ws("-", *signatures)})


def is_empty_fingerprint(fingerprint: Column | str) -> Column:
    """Check whether a fingerprint is all zeros, meaning its text has no lexicon terms.

    All such texts share the same fingerprint but are not necessarily duplicates.
    """
    return ~regexp_like(fingerprint, lit("[1-9a-f]"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets that are empty for both texts.

    The result is 1 for identical fingerprints, including two empty ones, and near 0 for unrelated
    texts.
    """

    def compare_signatures(a: Column, b: Column) -> Column:
        return when((a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b)

    comparisons = array_compact(
        zip_with(split(left, "-"), split(right, "-"), compare_signatures)
    )
    match_count = size(F.filter(comparisons, lambda is_match: is_match))
    return when(size(comparisons) == 0, 1.0).otherwise(match_count / size(comparisons))


def _distinct_terms(text: str) -> Column:
    return array_distinct(tokenize(null_to_empty(text)))


def _filter_terms_by_lookup(
    df: DataFrame, lexicon_hashes: DataFrame, lexicon_size: int
) -> DataFrame:
    """Add each row's lexicon terms as ``kept``, using an array-backed hash table of the lexicon."""
    num_buckets = lexicon_size // 4 + 1
    non_empty_buckets = lexicon_hashes.groupBy(
        pmod("hash", num_buckets).alias("id")
    ).agg(collect_list("hash").alias("hashes"))
    hash_table = (
        df.sparkSession.range(num_buckets)
        .join(non_empty_buckets, "id", "left")
        .agg(sort_array(collect_list(struct("id", "hashes")))["hashes"])
    )

    def is_in_lexicon(term: Column) -> Column:
        bucket = pmod(xxhash64(term), num_buckets).cast("int")
        return array_contains(get("table", bucket), xxhash64(term))

    df = df.withColumn("table", hash_table.scalar())
    return df.select("row", F.filter("terms", is_in_lexicon).alias("kept"))


def _filter_terms_by_join(df: DataFrame, lexicon_hashes: DataFrame) -> DataFrame:
    """Add each row's lexicon terms as ``kept``, using a join that splits up skewed terms."""
    df = df.withColumn("key", unhex(sha2(to_json(struct("terms", "row")), 256)))
    terms = df.select("key", explode("terms").alias("term"))
    matched_terms = (
        look_up(
            terms.withColumn("hash", xxhash64("term")),
            lexicon_hashes,
            ["hash"],
            "key",
            "left_semi",
        )
        .groupBy("key")
        .agg(collect_set("term").alias("kept"))
    )
    return df.join(matched_terms, "key", "left").withColumn(
        "kept", coalesce("kept", array())
    )


def _subset_masks(halvings: Sequence[int], seed: int) -> list[int]:
    """Return a random bitmask for each lexicon subset.

    A term belongs to a subset if its hash has none of the mask's bits set, so each bit in the mask
    halves the subset.
    """
    rng = random.Random(seed)
    permutations = (sorted(range(63), key=lambda _: rng.random()) for _ in halvings)
    return [
        sum(1 << bit for bit in bits[:count])
        for bits, count in zip(permutations, halvings)
    ]


def _signature(term_hashes: Column, mask: int) -> Column:
    subset = F.filter(term_hashes, lambda term_hash: term_hash.bitwiseAND(mask) == 0)
    hash_or_zero = xxhash64(subset).bitwiseXOR(xxhash64(array()))
    return lower(lpad(F.hex(hash_or_zero), len(_EMPTY_SIGNATURE), "0"))
