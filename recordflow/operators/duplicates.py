"""Detect duplicate service requests in three tiers: exact content, near duplicate and fuzzy id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    unhex,
    zeroifnull,
)

from recordflow.execution import run_concurrently, materialize
from recordflow.functions.hashes import content_hash
from recordflow.functions.vectors import cosine_similarity, is_valid_vector
from recordflow.operators import fuzzy_keys, graph, near_duplicates
from recordflow.operators.grouping import (
    first_per_key,
    look_up,
    find_duplicate_key_rows,
)
from recordflow.operators.near_duplicates import NearRule
from recordflow.operators.requests import with_metadata

TIERS = ("exact", "near", "fuzzy", "kept")


def with_address_and_date(corpus: DataFrame) -> DataFrame:
    """Add the ``address`` and ``opened_date`` columns used to match requests.

    Externally embedded rows have no address column, so their address is read from ``meta``.
    """
    existing_address = col("address") if "address" in corpus.columns else lit(None)
    parsed = with_metadata(
        corpus.withColumn("_own", existing_address), "address", "opened_date"
    )
    return parsed.withColumn("address", coalesce("_own", "address")).drop("_own")


def deduplicate_by_content(corpus: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``emb_id`` per ``content_hash`` and count its ``copies``."""
    hashed = corpus.withColumn("content_hash", content_hash("text"))
    return first_per_key(hashed, ["content_hash"], ["emb_id"], copies=F.count("*"))


def find_exact_duplicates(corpus: DataFrame) -> DataFrame:
    """Return ``(emb_id, duplicate_of)`` for each row with the same content as a lower-id row."""
    hashed = materialize(
        corpus.select("emb_id", unhex(content_hash("text")).alias("content"))
    )
    duplicates = find_duplicate_key_rows(hashed, ["content"], "emb_id").filter(
        "emb_id != group_first"
    )
    return duplicates.selectExpr("emb_id", "group_first AS duplicate_of")


def classify_duplicates(corpus: DataFrame, rule: NearRule) -> DataFrame:
    """Return ``(emb_id, duplicate_of, tier)`` for each duplicate.

    Each tier considers only the rows that earlier tiers did not flag.
    """
    exact, requests = run_concurrently(
        corpus.sparkSession,
        lambda: materialize(
            find_exact_duplicates(corpus).withColumn("tier", lit("exact"))
        ),
        lambda: materialize(_select_match_columns(corpus)),
    )
    remaining = requests.join(exact, "emb_id", "left_anti")

    near = near_duplicates.find_earliest_matches(remaining, rule)
    near = materialize(near.selectExpr("emb_id", "duplicate_of", "'near' AS tier"))
    remaining = remaining.join(near, "emb_id", "left_anti")

    fuzzy = fuzzy_keys.find_min_partners(remaining).filter("partner_id < emb_id")
    fuzzy = fuzzy.selectExpr("emb_id", "partner_id AS duplicate_of", "'fuzzy' AS tier")
    return exact.unionByName(near).unionByName(fuzzy)


def with_tier(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``tier`` and ``duplicate_of`` by ``emb_id``. Non-duplicates get the tier ``kept``."""
    return df.join(duplicates, "emb_id", "left").fillna({"tier": "kept"})


def tier_count_aggs() -> dict[str, Column]:
    """Return a ``<tier>_rows`` count expression for each tier."""
    return {f"{tier}_rows": count_if(col("tier") == tier) for tier in TIERS}


def compute_tier_metrics(corpus: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count the rows in each tier, per source file (``scope`` file) and overall (``scope`` all)."""
    counts = {"input_rows": F.count("*")} | tier_count_aggs()
    with_source = with_metadata(corpus, "source_file").fillna({"source_file": ""})
    by_file = with_tier(with_source, duplicates).groupBy("source_file")
    per_file = materialize(
        by_file.agg(*(count.alias(name) for name, count in counts.items()))
    )
    overall = per_file.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts))
    return per_file.selectExpr("'file' AS scope", "*").unionByName(
        overall.selectExpr("'all' AS scope", "'' AS source_file", "*")
    )


def cluster_duplicates(corpus: DataFrame, rule: NearRule) -> DataFrame:
    """Return each row's ``cluster_id`` and ``cluster_size``.

    A cluster is a connected component of the matches from all tiers, identified by its lowest id.
    """
    requests = _select_match_columns(corpus)
    edges = run_concurrently(
        corpus.sparkSession,
        lambda: materialize(find_exact_duplicates(corpus)),
        lambda: materialize(near_duplicates.build_match_links(requests, rule)),
        lambda: materialize(fuzzy_keys.build_pair_links(requests)),
    )
    components = graph.connected_components(reduce(DataFrame.union, edges))
    clusters = find_duplicate_key_rows(components, ["root"], "node").withColumnRenamed(
        "node", "emb_id"
    )
    return corpus.join(clusters, "emb_id", "left").selectExpr(
        "emb_id",
        "coalesce(root, emb_id) AS cluster_id",
        "coalesce(group_size, 1) AS cluster_size",
    )


def resolve_chain_roots(corpus: DataFrame, rule: NearRule) -> DataFrame:
    """Resolve each near duplicate to the original request at the root of its match chain."""
    matches = near_duplicates.find_earliest_matches(with_address_and_date(corpus), rule)
    roots = graph.find_chain_roots(
        materialize(matches.select("emb_id", "duplicate_of", "days_apart"))
    )
    return roots.selectExpr(
        "node AS emb_id",
        "root AS root_id",
        "int(hops) AS hops",
        "int(distance) AS days_after_root",
    )


def confirm_fuzzy_pairs(corpus: DataFrame, rule: NearRule) -> DataFrame:
    """Return id pairs one edit apart, with their cosine similarity and a ``confirmed`` flag.

    Unrelated requests can get consecutive ids at the same address on the same day. Comparing their
    embeddings rules out these false positives.
    """
    pairs = materialize(fuzzy_keys.find_one_edit_pairs(with_address_and_date(corpus)))
    paired_ids = pairs.select(explode(array("emb_id_a", "emb_id_b")).alias("emb_id"))
    valid_vectors = corpus.filter(is_valid_vector("embedding", rule.dimension)).select(
        "emb_id", "embedding"
    )
    vectors = materialize(
        valid_vectors.join(paired_ids.distinct(), "emb_id", "left_semi")
    )
    with_vector_a = look_up(
        pairs, vectors.toDF("emb_id_a", "a"), ["emb_id_a"], "emb_id_b"
    )
    return (
        look_up(with_vector_a, vectors.toDF("emb_id_b", "b"), ["emb_id_b"], "emb_id_a")
        .select(*pairs.columns, cosine_similarity("a", "b").alias("cos"))
        .withColumn("confirmed", col("cos") > rule.min_cos)
    )


def _select_match_columns(corpus: DataFrame) -> DataFrame:
    """Select only the columns needed by the near and fuzzy tiers."""
    requests = with_address_and_date(corpus)
    match_columns = (
        "emb_id",
        "case_id",
        "address",
        "opened_date",
        "embedding",
        "encoder",
    )
    return requests.select(
        *(name for name in match_columns if name in requests.columns)
    )
