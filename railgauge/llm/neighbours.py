"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Vectors are hash-partitioned into shards of bounded size, so clusters and groups of duplicates do
not cause skew. Each shard builds its own forest. Query blocks are replicated to every shard, where
leaf candidates are reranked by exact similarity. A final step keeps the top results across shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.arrays import to_contiguous_array
from railgauge.llm.forest import Forest
from railgauge.llm.runtime import prepare_session, store


def build_index(
    vectors: DataFrame,
    *,
    trees: int = 64,
    leaf_size: int = 32,
    recall: float = 0.98,
    recall_at: int = 5,
    shard_rows: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Index each row's ``vec_id`` and ``embedding``, returning ``shard``, ``width``, ``forest``.

    The search effort needed depends on the data, so each shard is calibrated against brute-force
    results for 128 of its own vectors. Searches then probe as many leaves as it took to reach the
    target ``recall`` for the ``recall_at`` nearest neighbours.

    Rows are skipped if the id is null, or the vector is null, empty, zero, or has a null or
    non-finite component. Vectors of different dimensions are indexed separately. Duplicate rows
    remain separate candidates, other columns are ignored, and empty input produces an empty index.
    """
    prepare_session(vectors.sparkSession)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(
            shard["vec_id"].to_numpy(),
            _to_embedding_matrix(shard),
            trees,
            leaf_size,
            seed,
        )
        serialized = forest.calibrated(recall_at, recall).to_bytes()
        return (
            shard.select(["shard", "width"])
            .slice(0, 1)
            .append_column("forest", [[serialized]])
        )

    valid_vectors = _filter_valid_vectors(vectors)
    valid_vectors = valid_vectors.withColumn(
        "shard", _hash_partition_id(math.ceil(valid_vectors.count() / shard_rows))
    )
    return store(
        valid_vectors.groupBy("shard", "width").applyInArrow(
            build_shard_index, "shard long, width int, forest binary"
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = 4096
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as the indexed table, and invalid rows are skipped in the same
    way. Candidates are rows with the query's dimension and a different id; if there are fewer than
    ``k``, all are returned. The score is the exact cosine similarity in double precision, with ties
    broken by the smaller id. Queries are deduplicated by id, keeping the vector that sorts first.
    """
    prepare_session(queries.sparkSession)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            forest = Forest.from_bytes(shard["forest"][0].as_py())
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(),
                _to_embedding_matrix(query_block),
                strict=True,
            ):
                ids, scores = forest.nearest(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    unique_queries = store(unique_queries.withColumn("width", F.size("embedding")))
    n_blocks = math.ceil(unique_queries.count() / block_queries)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    shards = index.withColumn("block", _explode_partition_ids(n_blocks))
    query_blocks = unique_queries.withColumn(
        "block", _hash_partition_id(n_blocks)
    ).withColumn("shard", _explode_partition_ids(n_shards))
    group_keys = ["shard", "width", "block"]
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_vectors.withColumn("width", F.size("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(n_partitions, 1)))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(n_partitions, 1) - 1).cast("long")))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        to_contiguous_array(table["embedding"])
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
    )
