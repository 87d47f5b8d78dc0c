"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and compute each shingle's document frequency.
2. Prune texts with too much weight in unique shingles to reach the threshold. Compute consistent
   weighted samples for the remaining candidates and band them into LSH buckets.
3. Compare each bucket's most central text with its other members. This resolves a large group of
   duplicates in a linear number of comparisons.
4. Compare bucket members that are still in different clusters and could still match, in tiles of
   bounded size. Buckets are never truncated, and a tile emits only edges that merge clusters.

Every edge is verified with the exact weighted Jaccard similarity. Clusters are the connected
components, identified by the ``class`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railgauge.llm.arrays import RaggedArray, find_run_boundaries, rebatch_by_key
from railgauge.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockEntries,
    ShardInput,
    query_shards,
    get_corpus_size,
    map_blocks,
    store_blocks,
)
from railgauge.llm.columns import sanitize_text
from railgauge.llm.runtime import store, materialize_result
from railgauge.llm.weighted_minhash import (
    TERM_DTYPE,
    consistent_weighted_samples,
    shingle_hashes,
    pairwise_weighted_jaccard,
    tfidf_weights,
)
from railgauge.operators.graph import find_connected_components
from railgauge.operators.joins import skew_join_summary

# Quantized IDF of a shingle that occurs in exactly one text.
_UNIQUE_SHINGLE_IDF = 255

_DOC_FREQUENCY_DTYPE = np.dtype([("shingle", "<u8"), ("holders", "<u2")])
_CANDIDATE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "weight": pa.int64(),
        "unique_weight": pa.int64(),
        "cost": pa.int64(),
        "buckets": pa.list_(pa.int64()),
        "rarest": pa.list_(pa.int64()),
        "terms": pa.binary(),
    }
)
# Minimum cost of a text, in shingles, so that the tile size also bounds the texts per tile.
_MIN_COST = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A shingle's weight is its count times 1 + ln(1 + N / df) / ln(1 + N), quantized to steps of
    1/255, where df is its document frequency among the N distinct texts. Boilerplate is therefore
    downweighted by at most half. An unscaled IDF would discount the text shared by a large group
    of duplicates, leaving the group undetected.

    With the default bands, a pair at the threshold shares no bucket with probability 7 in 100,000.
    The last three fields bound per-task memory and never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    seed: int = 0
    block_bytes: int = BLOCK_BYTES
    shard_shingles: int = 1 << 19
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_samples)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )


def find_near_duplicate_clusters(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size``.

    Full texts are compared, ignoring case and spacing. A text shorter than a shingle is treated as
    a single shingle, so null, empty and blank texts form one cluster. Duplicate rows and rows with
    the same id are counted individually. ``class_id`` is null only if every id in the cluster is
    null. Other columns are ignored, and empty input produces empty output.
    """
    members = materialize_result(lambda: _assign_cluster_keys(documents, likeness))
    clusters = members.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return skew_join_summary(members, clusters, "class").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `find_near_duplicate_clusters`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    members = materialize_result(lambda: _assign_cluster_keys(documents, likeness))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
    canonical_keys = members.groupBy("class").agg(
        F.min_by(_row_key(F.col("digest")), sort_key).alias("key")
    )
    rows = documents.select(
        _row_key(_text_digest()).alias("key"), F.struct("*").alias("row")
    )
    return rows.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256).substr(1, 32))


def _row_key(digest: Column) -> Column:
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary"))


def _assign_cluster_keys(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's id, text digest and cluster key."""
    candidates = materialize_result(lambda: _suspects(documents, likeness))
    clusters = _cluster_candidates(candidates, likeness).select(
        "digest", F.col("class").cast("string").cast("binary")
    )
    rows = documents.select("doc_id", _text_digest().alias("digest"))
    rows = skew_join_summary(rows, clusters, "digest", "left")
    return rows.withColumn("class", F.coalesce("class", "digest"))


def _suspects(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the distinct texts that are near-duplicate candidates, each with a ``node`` id."""
    texts = documents.select(
        _text_digest().alias("digest"), sanitize_text().alias("text")
    )
    blocks = store_blocks(texts.dropDuplicates(["digest"]), likeness.block_bytes)
    n_texts, n_words = get_corpus_size(blocks)
    n_shards = (n_words + n_texts) // likeness.shard_shingles + 1
    count_frequencies = partial(_count_block_frequencies, likeness, n_shards)
    compute_idf = partial(_compute_idf, n_texts)
    blocks = query_shards(blocks, "rarity", count_frequencies, compute_idf)
    candidates = map_blocks(
        blocks, partial(_sample_block, likeness), from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    return candidates.withColumn("node", F.monotonically_increasing_id())


def _build_shingle_sets(block: Block, likeness: SimilarityConfig) -> RaggedArray:
    """Return each text's distinct shingles and their counts, as terms with ``idf`` not yet set."""
    hashes = shingle_hashes(block.documents["text"], likeness.shingle_words)
    for text_hashes in hashes:
        text_hashes.sort()
    is_boundary = np.ones(len(hashes.values) + 1, bool)
    is_boundary[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_boundary[hashes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    terms = np.zeros(len(boundaries) - 1, TERM_DTYPE)
    terms["shingle"], terms["count"] = hashes.values[boundaries[:-1]], np.diff(
        boundaries
    )
    return RaggedArray(terms, np.searchsorted(boundaries, hashes.offsets))


def _count_block_frequencies(
    likeness: SimilarityConfig, n_shards: int, block: Block
) -> BlockEntries:
    """Count each shingle's document frequency within a block."""
    shingles = _build_shingle_sets(block, likeness).values["shingle"]
    shingles, doc_frequencies = np.unique(shingles, return_counts=True)
    records = np.rec.fromarrays([shingles, doc_frequencies], _DOC_FREQUENCY_DTYPE)
    return BlockEntries.of_records(records, shingles, n_shards)


def _compute_idf(n_texts: int, shard: ShardInput) -> np.ndarray:
    entries = shard.data.view(_DOC_FREQUENCY_DTYPE)
    _, shingle_indices = np.unique(entries["shingle"], return_inverse=True)
    doc_frequencies = np.bincount(shingle_indices, entries["holders"])
    return np.rint(
        _UNIQUE_SHINGLE_IDF * np.log1p(n_texts / doc_frequencies) / np.log1p(n_texts)
    )[shingle_indices]


def _sample_block(likeness: SimilarityConfig, block: Block) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(block, likeness)
    _, shingle_indices = np.unique(shingle_sets.values["shingle"], return_inverse=True)
    idfs = block.replies["rarity"][shingle_indices]
    shingle_sets.values["idf"] = _UNIQUE_SHINGLE_IDF + idfs.astype(np.uint16)
    weights = tfidf_weights(shingle_sets.values)
    total_weights = np.add.reduceat(weights, shingle_sets.offsets[:-1])
    unique_weights = np.add.reduceat(
        weights * (idfs == _UNIQUE_SHINGLE_IDF), shingle_sets.offsets[:-1]
    )
    rows = []
    for index in np.flatnonzero(
        (total_weights - unique_weights) / total_weights >= likeness.threshold
    ):
        terms = shingle_sets.values[
            shingle_sets.offsets[index] : shingle_sets.offsets[index + 1]
        ]
        samples = consistent_weighted_samples(
            terms, likeness.bands * likeness.band_samples, likeness.seed
        )
        rows.append(
            {
                "digest": block.documents["digest"][index].as_py(),
                "weight": total_weights[index],
                "unique_weight": unique_weights[index],
                "cost": max(int(terms["count"].sum()), _MIN_COST),
                "buckets": samples.reshape(likeness.bands, -1)
                .sum(axis=1)
                .view(np.int64),
                "rarest": _select_prefix_shingles(terms, likeness.threshold),
                "terms": terms.tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _select_prefix_shingles(terms: np.ndarray, threshold: float) -> np.ndarray:
    """Return the shingles that could be the rarest one shared with a near-duplicate.

    This is a prefix filter: that shingle and the more common ones must together make up at least
    ``threshold`` of the text's weight.
    """
    terms = terms[np.argsort(terms["idf"], kind="stable")]
    cumulative_weights = np.cumsum(tfidf_weights(terms))
    in_prefix = (cumulative_weights / cumulative_weights[-1] >= threshold) & (
        terms["idf"] < 2 * _UNIQUE_SHINGLE_IDF
    )
    return terms["shingle"][in_prefix].view(np.int64)


def _cluster_candidates(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each candidate a cluster id in the ``class`` column."""
    nodes = candidates.select("node", "digest", F.col("node").alias("class"))
    entries = candidates.select(
        "node", "weight", "unique_weight", "cost", F.explode("buckets").alias("bucket")
    )
    centre = F.min(F.struct("unique_weight", "node"))["node"]
    centres = entries.groupBy("bucket").agg(
        F.when(F.count("*") > 1, centre).alias("centre")
    )
    non_centres = store(
        skew_join_summary(entries, centres, "bucket").where(
            F.col("node") != F.col("centre")
        )
    )
    nodes = _merge_linked_clusters(
        nodes,
        _find_verified_edges(
            _build_star_tiles(non_centres, likeness), candidates, likeness
        ),
    )

    unresolved = _filter_unresolved_entries(
        non_centres.join(nodes, "node"), candidates, likeness
    )
    if unresolved.isEmpty():
        return nodes
    return _merge_linked_clusters(
        nodes,
        _find_verified_edges(
            _build_bucket_tiles(unresolved, likeness), candidates, likeness
        ),
    )


def _merge_linked_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return the relabelled nodes."""
    components = find_connected_components(edges).toDF("class", "leader")
    merged = skew_join_summary(nodes, components, "class", "left")
    return store(
        merged.select("node", "digest", F.coalesce("leader", "class").alias("class"))
    )


def _n_chunks(cost: Column, likeness: SimilarityConfig) -> Column:
    return F.ceil(cost / likeness.tile_shingles)


def _build_star_tiles(non_centres: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build tiles that compare each centre with the other texts in its buckets."""
    pairs = non_centres.select("centre", "node", "cost").distinct()
    chunk_counts = pairs.groupBy("centre").agg(
        _n_chunks(F.sum("cost"), likeness).alias("n")
    )
    right = skew_join_summary(pairs, chunk_counts, "centre").select(
        "centre",
        F.pmod(F.xxhash64("node"), "n").alias("chunk"),
        "node",
        F.lit(False).alias("left"),
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    left = chunk_counts.select(
        "centre", chunk_ids, F.col("centre").alias("node"), F.lit(True)
    )
    return right.union(left).select(
        F.xxhash64("centre", "chunk").alias("tile"),
        "node",
        F.col("node").alias("class"),
        "left",
        (~F.col("left")).alias("right"),
    )


def _filter_unresolved_entries(
    entries: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the bucket entries that could still match another cluster, with no false negatives.

    Unique shingles add to the union of two texts but never to their intersection, which gives an
    upper bound on similarity. Near-duplicates must also share at least one prefix shingle.
    """
    weight = F.col("weight")
    unique_weight = F.col("unique_weight")
    bucket_minimums = entries.groupBy("bucket").agg(
        F.min(weight).alias("least_weight"), F.min(unique_weight).alias("least_unique")
    )
    min_union = F.greatest(
        weight + F.col("least_unique"), unique_weight + F.col("least_weight")
    )
    max_similarity = (weight - unique_weight) / min_union
    entries = skew_join_summary(entries, bucket_minimums, "bucket").where(
        max_similarity >= likeness.threshold
    )
    entries = _filter_multi_cluster_keys(
        store(entries.select("bucket", "node", "class", "cost")), "bucket"
    )
    nodes = entries.select("node", "class").distinct().join(candidates, "node")
    prefix_shingles = nodes.select(
        "node", "class", F.explode("rarest").alias("shingle")
    )
    eligible_nodes = (
        _filter_multi_cluster_keys(prefix_shingles, "shingle").select("node").distinct()
    )
    return _filter_multi_cluster_keys(entries.join(eligible_nodes, "node"), "bucket")


def _filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one cluster."""
    keys = df.groupBy(key).agg((F.min("class") < F.max("class")).alias("contested"))
    return store(skew_join_summary(df, keys.where("contested").select(key), key))


def _build_bucket_tiles(entries: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest cluster.

    Entries from the smaller clusters go in the first chunks, and those from the largest cluster in
    the rest. Each tile compares a small-cluster chunk with itself or with a later chunk.
    """
    cluster_costs = entries.groupBy("bucket", "class").agg(F.sum("cost").alias("cost"))
    buckets = cluster_costs.groupBy("bucket").agg(
        F.max(F.struct("cost", "class"))["class"].alias("largest"),
        _n_chunks(F.sum("cost") - F.max("cost"), likeness).alias("n_stray"),
        _n_chunks(F.max("cost"), likeness).alias("n_settled"),
    )
    in_largest = F.col("class") == F.col("largest")
    n_small_cluster_chunks = F.col("n_stray")
    node_hash = F.xxhash64("node")
    chunk = F.when(
        in_largest, n_small_cluster_chunks + F.pmod(node_hash, "n_settled")
    ).otherwise(F.pmod(node_hash, n_small_cluster_chunks))
    n_paired_chunks = F.when(in_largest, n_small_cluster_chunks).otherwise(
        n_small_cluster_chunks + F.col("n_settled")
    )
    own_chunk = F.col("chunk")
    paired_chunk = F.col("facing")
    return (
        skew_join_summary(entries, buckets, "bucket")
        .withColumn("chunk", chunk)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)))
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_chunk, paired_chunk),
                F.greatest(own_chunk, paired_chunk),
            ).alias("tile"),
            "node",
            "class",
            (own_chunk <= paired_chunk).alias("left"),
            (own_chunk >= paired_chunk).alias("right"),
        )
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the text pairs in each tile and return edges between near-duplicates' clusters."""
    return (
        skew_join_summary(tiles, candidates.select("node", "terms"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_tiles, likeness.threshold), "source long, target long"
        )
    )


def _verify_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        shingle_sets = RaggedArray.from_binary(batch["terms"], TERM_DTYPE)
        cluster_ids = batch["class"].to_numpy()
        side_masks = [
            batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
        ]
        edges = []
        for start, end in pairwise(find_run_boundaries(batch["tile"].to_numpy())):
            left, right = (
                start + np.flatnonzero(mask[start:end]) for mask in side_masks
            )
            is_match = (
                pairwise_weighted_jaccard(
                    shingle_sets.take(left), shingle_sets.take(right)
                )
                >= threshold
            )
            edges += _find_spanning_edges(
                is_match, cluster_ids[left], cluster_ids[right]
            )
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"source": sources, "target": targets})


def _find_spanning_edges(
    is_match: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting the left clusters to the right ones they match."""
    cluster_ids = np.concatenate([left, right])
    for row in np.flatnonzero(is_match.any(axis=1)):
        source_id = cluster_ids[row]
        matched_ids = cluster_ids[len(left) :][is_match[row]]
        for target_id in set(matched_ids[matched_ids != source_id].tolist()):
            cluster_ids[cluster_ids == target_id] = source_id
            yield source_id, target_id
