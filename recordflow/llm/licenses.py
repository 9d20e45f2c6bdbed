"""Detect license phrases and notices by diagonal voting, using built-in Spark functions.

Each n-gram of ``gram_words`` words is hashed and joined to the template n-grams with the same hash.
Each hit votes for its diagonal: its position in the text minus its offset in the template. An exact
copy of a template puts all its votes on one diagonal, and each inserted or deleted word shifts the
remaining votes to an adjacent one. Nearby diagonals are therefore merged, and spans with enough
votes are verified by their word-level edit distance from the template.

The texts are read once and never shuffled. Instead, the first hit in each consecutive run carries
the passage that its template could match, starting at that diagonal.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from recordflow.execution import materialize, materialize_and_count
from recordflow.llm.documents import select_id_and_text
from recordflow.llm.license_texts import TEMPLATES, LicenseTemplate

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Maximum number of template n-grams per broadcast. Larger sets are joined in multiple passes.
MAX_BROADCAST_NGRAMS = 1 << 18

# To compute word-level edit distance, each distinct word of a template is encoded as a single
# character, starting at this code point.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"

_PAIR_KEY_COLUMNS = ["row", "template"]
_SPAN_COLUMNS = ["start", "stop", "template", "label", "similarity"]


def words(text: Column | str) -> Column:
    """Tokenize text into runs of digits, letters and non-ASCII characters, lower-casing only A-Z."""
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_shift: int = 8,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``spans``, ``labels`` and ``score`` per document.

    A span is ``(start, stop, template, label, similarity)``, with zero-based word positions and an
    exclusive ``stop``. Its similarity is ``1 - edit distance / template length``, both measured
    exactly in words. Spans and distinct labels are sorted. The score is the highest similarity, or
    0 if there are no spans. Diagonals up to ``max_shift`` apart are merged, which allows that many
    words to be inserted or deleted at one position. Every occurrence of a phrase is reported. For
    overlapping notices only the best match is reported, with ties broken by template name.

    Each input row produces one output row, including duplicates and rows with null ids. Null and
    empty texts have no words or spans, long texts are never truncated, and other columns are
    ignored. Empty input returns no rows.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, gram_words)
    scan_results = materialize(
        _find_ngram_hits(docs, templates_df, gram_words, max_broadcast_ngrams)
    )
    hits = scan_results.filter("template IS NOT NULL").repartition("row")
    candidates = _merge_diagonals(
        _count_diagonal_votes(hits), templates_df, gram_words, max_shift
    )
    spans = _resolve_overlapping_spans(_verify_candidates(candidates, templates_df))
    spans = spans.groupBy("row").agg(
        sort_array(collect_list(struct(*_SPAN_COLUMNS))).alias("spans")
    )
    scanned_docs = (
        scan_results.filter("position = 0")
        .select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
    )
    return (
        scanned_docs.join(spans, "row", "left")
        .select("doc_id", "n_words", coalesce("spans", array()).alias("spans"))
        .withColumn("labels", sort_array(array_distinct("spans.label")))
        .withColumn("score", zeroifnull(array_max("spans.similarity")))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Build a table of each template's ``words``, ``allowed`` edits and character encoding.

    ``symbols`` maps each word to a single character, and ``spelling`` is the encoded template.
    """
    if gram_words < 1 or len({template.name for template in templates}) < len(
        templates
    ):
        raise ValueError(
            "Templates need distinct names, and gram_words must be positive."
        )
    max_length = max((len(template.text) for template in templates), default=0)
    alphabet = "".join(chr(_FIRST_SYMBOL_CODE_POINT + i) for i in range(max_length))
    template_structs = from_json(
        lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<name: string, label: string, text: string, min_similarity: double>>",
    )
    distinct_words = array_distinct("words")
    symbols = transform(distinct_words, lambda _, i: substring(lit(alphabet), i + 1, 1))
    templates_df = materialize(
        spark.range(1, numPartitions=1)
        .select(inline(template_structs))
        .withColumn("words", words("text"))
        .withColumn("symbols", map_from_arrays(distinct_words, symbols))
        .selectExpr(
            "name AS template",
            "label",
            "words",
            "symbols",
            "size(words) AS size",
            "int(floor((1 - min_similarity) * size(words) + 1e-9)) AS allowed",
            "array_join(transform(words, word -> symbols[word]), '') AS spelling",
        )
    )
    if (
        short_template := templates_df.filter(col("size") < gram_words)
        .select("template")
        .first()
    ):
        raise ValueError(
            f"The template {short_template[0]!r} has fewer than {gram_words} words."
        )
    return templates_df


def _explode_ngrams(df: DataFrame, gram_words: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its ``position`` and ``gram`` hash.

    Each input row produces at least one row. The exploded rows stay within a single whole-stage
    codegen stage, which references ``words`` without copying it.
    """
    last_position = greatest(size("words") - gram_words, lit(0))
    ngram = [get("words", col("position") + i) for i in range(gram_words)]
    exploded = df.withColumn("position", explode(sequence(lit(0), last_position)))
    return exploded.withColumn("gram", xxhash64(*ngram))


def _find_ngram_hits(
    docs: DataFrame, templates_df: DataFrame, gram_words: int, max_broadcast_ngrams: int
) -> DataFrame:
    """Match document n-grams to each template ``offset`` with the same hash.

    The first n-gram of every document is always included, even if it has no match.
    """
    template_ngrams, ngram_count = materialize_and_count(
        _explode_ngrams(templates_df.coalesce(1), gram_words).selectExpr(
            "gram",
            "template",
            "position AS offset",
            "get(words, position - 1) AS previous",
            "size + allowed AS longest",
            f"monotonically_increasing_id() div {max_broadcast_ngrams} AS batch",
        )
    )
    tokenized_docs = select_id_and_text(docs).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        words("text").alias("words"),
    )
    # Materialize when there are multiple passes, so that row ids stay stable across them.
    doc_ngrams = _explode_ngrams(
        (
            materialize(tokenized_docs)
            if ngram_count > max_broadcast_ngrams
            else tokenized_docs
        ),
        gram_words,
    )
    batch_ids = range(max(-(-ngram_count // max_broadcast_ngrams), 1))
    hits = (
        _join_template_ngrams(
            doc_ngrams, template_ngrams.filter(col("batch") == batch_id)
        )
        for batch_id in batch_ids
    )
    return reduce(DataFrame.union, hits)


def _join_template_ngrams(
    doc_ngrams: DataFrame, template_ngrams: DataFrame
) -> DataFrame:
    """Broadcast-join template n-grams to document n-grams.

    Only the first hit in a consecutive run carries the ``passage``, which starts at its diagonal.
    """
    start = greatest(col("position") - col("offset"), lit(0))
    is_continuation = get("words", col("position") - 1) == col("previous")
    passage = when(is_continuation, None).otherwise(
        F.slice("words", start + 1, col("longest"))
    )
    return (
        doc_ngrams.join(broadcast(template_ngrams), "gram", "left")
        .filter("template IS NOT NULL OR position = 0")
        .select(
            "row",
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            "position",
            "template",
            "offset",
            passage.alias("passage"),
        )
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Count the votes on each diagonal. A diagonal gets at most one vote per template word."""
    diagonal = (col("position") - col("offset")).alias("diagonal")
    return hits.groupBy(*_PAIR_KEY_COLUMNS, "n_words", diagonal).agg(
        count("*").alias("votes"),
        F.min("offset").alias("lowest"),
        F.max("offset").alias("highest"),
        F.max("passage").alias("passage"),
    )


def _merge_diagonals(
    diagonals: DataFrame, templates_df: DataFrame, gram_words: int, max_shift: int
) -> DataFrame:
    """Merge nearby diagonals into bands and return the span of each band with enough votes.

    ``start`` is derived from the diagonal with the lowest template offset, and ``stop`` from the one
    with the highest. Each edit removes at most ``gram_words`` votes, which determines the minimum
    number of votes for a match.
    """
    diagonal_window = Window.partitionBy(*_PAIR_KEY_COLUMNS).orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        diagonals.join(templates_df.select("template", "size", "allowed"), "template")
        .withColumn("apart", shift > least("allowed", lit(max_shift)))
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy(*_PAIR_KEY_COLUMNS, "band", "n_words", "size", "allowed")
        .agg(
            F.sum("votes").alias("votes"),
            expr("min_by(diagonal, struct(lowest, -votes, diagonal)) AS head"),
            expr("max_by(diagonal, struct(highest, votes, -diagonal)) AS tail"),
            expr("min_by(passage, struct(lowest, -votes, diagonal)) AS passage"),
        )
        .filter(col("votes") > col("size") - (col("allowed") + 1) * gram_words)
        .selectExpr(
            *_PAIR_KEY_COLUMNS,
            "greatest(head, 0L) AS start",
            "least(tail + size, n_words) AS stop",
            "passage",
        )
    )


def _verify_candidates(candidates: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep candidates within the allowed edit distance, comparing actual words rather than hashes.

    A candidate that extends beyond its ``passage`` is too long to match and is dropped.
    """
    span_length = col("stop") - col("start")
    symbols = transform(
        F.slice("passage", 1, greatest(span_length, lit(0)).cast("int")),
        lambda word: coalesce(
            try_element_at("symbols", word), lit(_UNKNOWN_WORD_SYMBOL)
        ),
    )
    return (
        candidates.filter(span_length.between(1, size("passage")))
        .join(templates_df.drop("words"), "template")
        .withColumn("edits", levenshtein(array_join(symbols, ""), "spelling"))
        .filter("edits <= allowed")
        .withColumn("similarity", 1 - col("edits") / col("size"))
        .select("row", *_SPAN_COLUMNS, "size", "allowed", "edits")
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all phrase matches and the best notice from each group of mostly overlapping notices.

    Notices are ranked by the number of unedited words minus the number of edits.
    """
    position_window = Window.partitionBy("row").orderBy("start", "stop", "template")
    notice_stop = when(col("allowed") > 0, col("stop"))
    max_previous_stop = F.max(notice_stop).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("row", "passage", col("allowed") > 0).orderBy(
        2 * col("edits") - col("size"), "template"
    )
    return (
        spans.withColumn("apart", col("start") + notice_stop >= 2 * max_previous_stop)
        .withColumn("passage", count_if("apart").over(position_window))
        .withColumn("rank", row_number().over(rank_window))
        .filter("allowed = 0 OR rank = 1")
    )
