"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores nearly as high as a positive.

Vectors are quantized to integers so that scores are exact. Spark performs the first step of bulk
loading: it orders rows by label and splits them into shards of bounded size, so a large label or
a large group of identical vectors spans many shards. Each shard is bulk-loaded into an R-tree
once. Blocks of anchors then search the trees containing their own label for positives, and the
trees containing other labels for negatives within each positive's score window. Each tree returns
only its top k results per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from recordflow.execution import materialize, register_pickle_by_value
from recordflow.llm.rtree import HIGHEST, LOWEST, RangeQueries, RTree
from recordflow.operators.grouping import first_per_key, look_up, rank_and_limit
from recordflow.operators.numbering import number_rows

register_pickle_by_value(__name__)

_HITS_SCHEMA = "anchor_id bigint, window_no int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Tuning parameters for task and R-tree node sizes. They do not affect results."""

    shard_values: int = 1 << 22
    block_anchors: int = 1 << 13
    walk_anchors: int = 1 << 8
    leaf_size: int = 128
    fanout: int = 16


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    layout: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine training triplets from rows of ``vec_id``, ``embedding`` and an integer ``label``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. Rows are ranked by descending score, then ascending id. An anchor's
    positives are the top ``num_positives`` other rows with the same label. Each positive is paired
    with the top ``num_negatives`` rows with a different label whose score, as a percentage of the
    positive's, is within ``percent_range`` (inclusive). The upper bound excludes rows that are
    likely mislabeled. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the
    two scores.

    Rows are excluded if their id, label, vector or any component is null, a component is not
    finite, or their squared norm would overflow a bigint. Rows are deduplicated by id, keeping the
    lowest label and vector. Short and empty vectors are zero-padded. Other columns are used only
    to evaluate ``is_anchor``, and empty input produces empty output.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one positive and negative, within 0 to 100 percent."
        )
    valid_df = materialize(_select_valid_embeddings(embeddings, is_anchor, scale))
    index = _ShardedRTreeIndex(valid_df, scale, layout)
    anchors = valid_df.filter("is_anchor").drop("is_anchor")

    unbounded_window = array(
        struct(lit(LOWEST + 1).alias("low"), lit(HIGHEST).alias("high"))
    )
    positives_df = index.search(
        anchors.withColumn("windows", unbounded_window), num_positives, same_label=True
    )
    one_percent = col("score").cast("decimal(19)") / 100
    score_window = struct(
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
        ceil(one_percent * percent_range[0]).cast("bigint").alias("low"),
        floor(one_percent * percent_range[1]).cast("bigint").alias("high"),
    )
    windows_df = materialize(
        positives_df.groupBy("anchor_id").agg(
            collect_list(score_window).alias("windows")
        )
    )
    queries_df = anchors.join(
        windows_df.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    return (
        index.search(queries_df, num_negatives, same_label=False)
        .join(windows_df, "anchor_id")
        .selectExpr(
            "anchor_id",
            "windows[window_no].positive_id AS positive_id",
            "hit_rank AS rank",
            "vec_id AS negative_id",
            "windows[window_no].positive_score AS positive_score",
            "score AS negative_score",
        )
    )


def _select_valid_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("bigint"),
        col("label").cast("bigint"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    # Null, infinite and NaN components propagate to the sum, so they fail the check below.
    squared_norm_bound = aggregate(
        "embedding",
        lit(0.0),
        lambda acc, x: acc + (F.abs(x.cast("double")) * scale + 1) ** 2,
    )
    valid_df = df.filter(
        isnotnull("vec_id") & isnotnull("label") & (squared_norm_bound < 2.0**63)
    )
    return first_per_key(valid_df, ["vec_id"], ["label", "embedding"])


class _ShardedRTreeIndex:
    """One materialized R-tree per shard, plus each label's row range (``start`` and ``size``).

    A row's position within its label's range is a hash of its id, which avoids sorting the rows.
    """

    def __init__(self, rows: DataFrame, scale: int, layout: MiningConfig):
        aggregations = count("*").alias("size"), F.max(size("embedding")).alias(
            "longest"
        )
        label_stats_df = materialize(rows.groupBy("label").agg(*aggregations))
        dimension = label_stats_df.agg(F.max("longest")).first()[0] or 1
        offsets_df, self.count = number_rows(
            label_stats_df, [col("label")], col("size")
        )
        self.labels = materialize(
            offsets_df.selectExpr("row.label", "number AS start", "row.size")
        )
        self.dimension = dimension
        self.scale = scale
        self.layout = layout
        self.shards = max(math.ceil(self.count * dimension / layout.shard_values), 1)
        self.shard_rows = max(math.ceil(self.count / self.shards), 1)

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = RTree.pack(
                *_to_numpy_arrays(shard, dimension, scale),
                layout.leaf_size,
                layout.fanout,
            )
            return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

        shard_id = expr(f"(start + pmod(xxhash64(vec_id), size)) div {self.shard_rows}")
        sharded_df = self._with_stretch(rows).withColumn("shard", shard_id)
        trees_df = sharded_df.groupBy("shard").applyInArrow(
            build_tree, "shard bigint, tree binary"
        )
        self.trees = materialize(trees_df)

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' ``windows``, ranked in ``hit_rank``."""
        dimension = self.dimension
        scale = self.scale
        layout = self.layout
        anchor_shards_df = self.visits(materialize(anchors), same_label)
        # When there are few shards, use smaller blocks so that every core gets one.
        num_cores = anchors.sparkSession.sparkContext.defaultParallelism
        min_blocks = least(
            lit(num_cores // self.shards), floor(count("*") / layout.walk_anchors)
        )
        num_blocks = greatest(ceil(count("*") / layout.block_anchors), min_blocks)
        block_counts_df = anchor_shards_df.groupBy("shard").agg(
            num_blocks.alias("blocks")
        )
        block_counts_df = materialize(
            block_counts_df.join(self.trees, "shard", "left_semi")
        )

        def search_block(trees: pa.Table, block: pa.Table) -> pa.Table:
            results = [_hits(*np.zeros((4, 0), np.int64))]
            for tree in map(RTree.from_bytes, trees["tree"].to_pylist()):
                for offset in range(0, len(block), layout.walk_anchors):
                    anchor_batch = block.slice(offset, layout.walk_anchors)
                    results.append(
                        _walk(tree, anchor_batch, dimension, scale, k, same_label)
                    )
            return pa.concat_tables(results)

        trees_df = self.trees.join(block_counts_df, "shard")
        trees_df = trees_df.selectExpr(
            "shard", "tree", "explode(sequence(0L, blocks - 1)) AS block"
        )
        queries_df = look_up(
            anchor_shards_df, block_counts_df, ["shard"], "vec_id", "inner"
        )
        queries_df = queries_df.withColumn(
            "block", pmod(xxhash64("shard", "vec_id"), "blocks")
        )
        cogrouped = trees_df.groupBy("shard", "block").cogroup(
            queries_df.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(search_block, _HITS_SCHEMA)
        return rank_and_limit(
            hits_df, ["anchor_id", "window_no"], [desc("score"), col("vec_id")], k
        )

    def visits(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Return one row per anchor and ``shard`` to search.

        These are the shards that may contain the anchor's label if ``same_label`` is true, or any
        other label if it is false.
        """
        shard_size = f"{self.shard_rows}L"
        label_end = "start + size"
        same_label_shards = (
            f"sequence(start div {shard_size}, ({label_end} - 1) div {shard_size})"
        )
        other_label_shards = f"""filter(sequence(0L, {self.shards - 1}L),
            n -> n * {shard_size} < start OR least((n + 1) * {shard_size}, {self.count}L) > {label_end})"""
        shard_id = explode(
            expr(same_label_shards if same_label else other_label_shards)
        )
        return (
            self._with_stretch(anchors)
            .withColumn("shard", shard_id)
            .drop("start", "size")
        )

    def _with_stretch(self, rows: DataFrame) -> DataFrame:
        return look_up(rows, self.labels, ["label"], "vec_id", "inner")


def _to_numpy_arrays(
    rows: pa.Table, dimension: int, scale: int
) -> tuple[np.ndarray, ...]:
    """Return the ids, labels and quantized, zero-padded vectors as NumPy arrays."""
    vectors = rows["embedding"].combine_chunks()
    points = np.zeros((len(rows), dimension), np.int64)
    value_mask = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    points[value_mask] = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    )
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), points


def _walk(
    tree: RTree, anchors: pa.Table, dimension: int, scale: int, k: int, same_label: bool
) -> pa.Table:
    """Search a single tree, running one range query per anchor and score window."""
    windows = anchors["windows"].combine_chunks()
    anchor_idx = np.repeat(np.arange(len(anchors)), windows.value_lengths().to_numpy())
    window_no = np.arange(len(anchor_idx)) - np.searchsorted(anchor_idx, anchor_idx)
    bounds = (windows.flatten().field(bound).to_numpy() for bound in ("low", "high"))
    queries = RangeQueries(
        *(column[anchor_idx] for column in _to_numpy_arrays(anchors, dimension, scale)),
        *bounds,
    )
    top_k = tree.search(queries, k, same_label)
    is_hit = top_k.scores > LOWEST
    query_idx = np.nonzero(is_hit)[0]
    return _hits(
        queries.ids[query_idx],
        window_no[query_idx],
        top_k.ids[is_hit],
        top_k.scores[is_hit],
    )


def _hits(
    anchor_ids: np.ndarray,
    window_no: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "anchor_id": anchor_ids,
            "window_no": window_no.astype(np.int32),
            "vec_id": vec_ids,
            "score": scores,
        }
    )
