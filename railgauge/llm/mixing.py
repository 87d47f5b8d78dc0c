"""Mix sources by target weight into shuffled shards that are each representative of the full mix.

Each source's documents are hash-partitioned into numbered blocks, and its target is converted to
an exact block quota. Quotas are then split down a binary tree over the output shards: each node
assigns its left child a multivariate hypergeometric sample of its quotas, which matches the
distribution of a global shuffle of all blocks. Each shard therefore computes its own range of every
source's permuted blocks independently of the other shards, and shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.columns import sanitize_text, words
from railgauge.llm.runtime import prepare_session, store
from railgauge.operators.joins import skew_join_summary

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 10_000

_BLOCKS_PER_SHARD = 4096
# NumPy's hypergeometric sampler requires a population of fewer than 10^9 items.
_MAX_BLOCKS = 1 << 28
# Block sizes are aggregated by band. Only the band that reaches the target is examined per block.
_BAND_SIZE = 256
# Duplicate rows are numbered in runs of at most 2^14 rows.
_RUN_BITS = 14


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the composition and size of a mix.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    function that takes the sources, sorted by code point with null last, and returns their weights.
    The mix contains ``share`` times the corpus word count, in shards of about ``shard_words``
    words. Each document is sampled at most ``max_repeats`` times; if that leaves a source short of
    its target, the shortfall is redistributed among the other sources by weight.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    shard_words: int = 1 << 20
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> list[float]:
        """Return the target word count for each source, given the source sizes."""
        if callable(self.weights):
            weights = np.array(self.weights(list(sizes)), float)
        else:
            weights = np.array([self.weights.get(source, 0) for source in sizes], float)
        if not (np.isfinite(weights) & (weights >= 0)).all() or self.share < 0:
            raise ValueError("weights and the share must be finite and not negative")
        caps = self.max_repeats * np.array(list(sizes.values()), float)
        targets = np.zeros(len(sizes))
        active = weights > 0
        while active.any():
            remaining = self.share * sum(sizes.values()) - targets[~active].sum()
            targets[active] = remaining * weights[active] / weights[active].sum()
            if not (over_cap := targets > caps).any():
                break
            targets[over_cap], active = caps[over_cap], active & ~over_cap
        return targets.tolist()


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as ``shard``, ``position`` in the shard, and the input row as ``document``.

    Each source gets as many full passes as fit in its target, then a partial pass selects whole
    documents to approximate the remainder. The result is deterministic for given rows and config.

    A null source is treated as a separate source, and more than `MAX_SOURCES` sources raise an
    error. Null and empty texts count as zero words but are sampled normally; long texts are never
    truncated. Ids may be null or duplicated. Rows with the same id, text and source are sampled
    individually and treated as interchangeable. Empty input produces empty output.
    """
    sized_docs = _measure_documents(
        documents, config.seed, F.struct("*").alias("document")
    )
    sizes, sized_docs = _salt_duplicates(store(sized_docs.drop("document")), sized_docs)
    return _apply_mix_plan(sized_docs, _build_mix_plan(sizes, config)).select(
        "shard", "position", "document"
    )


def build_mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Report how `mix_sources` samples each input row, without shuffling any text.

    The columns are ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``,
    ``taken`` (words sampled, including repeats) and ``places`` (shard and position of each copy).
    """
    sized_docs = _measure_documents(documents, config.seed, F.col("doc_id"))
    [sized_docs] = _salt_duplicates(
        store(sized_docs.withColumn("row", F.monotonically_increasing_id()))
    )
    plan = _build_mix_plan(sized_docs, config)
    positions = F.sort_array(F.collect_list(F.struct("shard", "position"))).alias(
        "places"
    )
    sample_stats = (
        _apply_mix_plan(sized_docs, plan)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"), positions)
    )
    return (
        _assign_blocks(sized_docs, plan.quotas)
        .join(sample_stats, "row", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.coalesce("places", F.array()).alias("places"),
        )
    )


def split_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split quotas down the tree to ``shard`` and return its draw offset and count per source."""
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    total = int(quotas.sum())
    while high - low > 1:
        middle = (low + high) // 2
        n_left_draws = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, n_left_draws)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


@dataclass(frozen=True)
class _Quota:
    """A source's block quota: zero or more full passes plus a partial pass.

    The partial pass covers the first ``leading`` blocks and the blocks listed in ``picked``.
    """

    source: Source
    size: int
    target: float
    n_blocks: int
    leading: int = 0
    picked: tuple[int, ...] = ()

    @property
    def full_passes(self) -> int:
        return int(self.target // self.size) if self.size else 0

    @property
    def rest(self) -> float:
        return self.target - self.full_passes * self.size

    @property
    def n_draws(self) -> int:
        return self.full_passes * self.n_blocks + self.leading + len(self.picked)

    def blocks(
        self, draws: np.ndarray, seed: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map draw indices to pass and block indices, using a separate permutation per pass."""
        passes, blocks = np.divmod(draws, self.n_blocks)
        for pass_index in np.unique(passes).tolist():
            length = min(self.n_blocks, self.n_draws - pass_index * self.n_blocks)
            stride, shift = np.random.default_rng([*seed, pass_index]).integers(
                length, size=2
            )
            while math.gcd(stride, length) != 1:
                stride += 1
            permuted = (blocks[passes == pass_index] * stride + shift) % length
            if pass_index == self.full_passes:
                is_picked = permuted >= self.leading
                permuted[is_picked] = np.array(self.picked, np.int64)[
                    permuted[is_picked] - self.leading
                ]
            blocks[passes == pass_index] = permuted
        return passes, blocks


@dataclass(frozen=True)
class _MixPlan:
    quotas: list[_Quota]
    n_shards: int
    seed: int

    def draws(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the block assignments for each shard id in ``batches``."""
        totals = np.array([quota.n_draws for quota in self.quotas], np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = split_quotas(totals, shard, self.n_shards, self.seed)
            for source_index in np.flatnonzero(counts).tolist():
                draws = offsets[source_index] + np.arange(counts[source_index])
                passes, blocks = self.quotas[source_index].blocks(
                    draws, [self.seed, source_index]
                )
                yield pa.record_batch(
                    {
                        "number": np.full(len(draws), source_index),
                        "block": blocks,
                        "repeat": passes,
                        "shard": np.full(len(draws), shard),
                    }
                )


def _measure_documents(documents: DataFrame, seed: int, payload: Column) -> DataFrame:
    prepare_session(documents.sparkSession)
    return documents.select(
        F.col("source").cast("string"),
        F.size(words(sanitize_text())).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        payload,
    )


def _salt_duplicates(*dfs: DataFrame) -> Sequence[DataFrame]:
    """Salt the sampling hash (``lot``) of duplicate rows in DataFrames that hold the same rows.

    Otherwise all duplicates would hash to one block, which could exceed the shard size or the
    source's target.
    """
    counts = dfs[0].groupBy(_unsalted_row_hash()).count()
    duplicate_keys = store(counts.filter(F.col("count") > 1).select("original"))
    return (
        dfs
        if duplicate_keys.isEmpty()
        else [_rehash_duplicates(df, duplicate_keys) for df in dfs]
    )


def _unsalted_row_hash() -> Column:
    return F.xxhash64("lot", "source").alias("original")


def _rehash_duplicates(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Salt ``lot`` with each duplicate's index, without sending all of a row's copies to one task."""
    run_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
    keyed_rows = rows.select("*", _unsalted_row_hash())
    run_keys = ["original", "run"]
    duplicates = store(
        keyed_rows.withColumn("run", run_id).join(
            duplicate_keys, "original", "left_semi"
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("original").orderBy("run"))
    run_counts = duplicates.groupBy(run_keys).count().withColumn("up_to", running_count)
    duplicate_index = F.col("up_to") - F.row_number().over(
        Window.partitionBy(run_keys).orderBy("lot")
    )
    duplicates = skew_join_summary(duplicates, run_counts, run_keys).withColumn(
        "lot", F.xxhash64("lot", duplicate_index)
    )
    unique_rows = keyed_rows.join(duplicate_keys, "original", "left_anti")
    return unique_rows.select(rows.columns).union(duplicates.select(rows.columns))


def _build_mix_plan(sized_docs: DataFrame, config: MixConfig) -> _MixPlan:
    totals = (
        sized_docs.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    targets = config.targets(sizes)
    n_shards = max(1, math.ceil(sum(targets) / config.shard_words))
    max_words = max(sum(targets), sum(sizes.values()))
    block_words = max(
        1, sum(targets) / (n_shards * _BLOCKS_PER_SHARD), max_words / _MAX_BLOCKS
    )
    quotas = [
        _Quota(source, size, target, max(1, math.ceil(size / block_words)))
        for (source, size), target in zip(sizes.items(), targets, strict=True)
    ]
    for (source_index, band, gap), blocks in _find_cutoff_bands(
        _assign_blocks(sized_docs, quotas)
    ).items():
        selected = _approximate_subset_sum(sorted(blocks), gap)
        quotas[source_index] = replace(
            quotas[source_index], leading=band * _BAND_SIZE, picked=selected
        )
    return _MixPlan(quotas, n_shards, config.seed)


def _assign_blocks(sized_docs: DataFrame, quotas: list[_Quota]) -> DataFrame:
    sources = sized_docs.sparkSession.createDataFrame(
        [
            (q.source, i, q.size, q.target, q.rest, q.n_blocks)
            for i, q in enumerate(quotas)
        ],
        "name string, number long, source_size long, target double, rest double, n_blocks long",
    )
    joined = sized_docs.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    return joined.withColumn("block", F.pmod("lot", "n_blocks"))


def _find_cutoff_bands(
    assigned_docs: DataFrame,
) -> dict[tuple[int, int, float], list[tuple[int, int]]]:
    """Find the band in which each source's partial pass ends.

    Returns its (block, size) pairs, keyed by (source index, band, remaining words).
    """
    assigned_docs = assigned_docs.withColumn(
        "band", F.floor(F.col("block") / _BAND_SIZE)
    )
    bands = assigned_docs.groupBy("number", "rest", "band").agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("number").orderBy("band")
    ) - F.col("words")
    cutoff_bands = bands.withColumn("gap", F.col("rest") - preceding_words)
    cutoff_bands = cutoff_bands.filter(
        (F.col("gap") > 0) & (F.col("gap") <= F.col("words"))
    )
    blocks = (
        assigned_docs.join(
            F.broadcast(cutoff_bands.select("number", "band", "gap")),
            ["number", "band"],
        )
        .groupBy("number", "band", "gap", "block")
        .agg(F.sum("size"))
    )
    blocks_by_band = defaultdict(list)
    for source_index, band, gap, block, size in blocks.collect():
        blocks_by_band[source_index, band, gap].append((block, size))
    return blocks_by_band


def _approximate_subset_sum(
    blocks: list[tuple[int, int]], gap: float, attempts: int = 16
) -> tuple[int, ...]:
    """Select blocks whose sizes sum to about ``gap``, using the best of several first-fit passes."""
    candidates = []
    for start in range(0, len(blocks), math.ceil(len(blocks) / attempts)):
        remaining, selected, skipped = gap, [], []
        for block, size in blocks[start:] + blocks[:start]:
            if size <= remaining:
                remaining -= size
                selected.append(block)
            else:
                skipped.append((size, block))
        candidates.append((remaining, selected))
        if skipped:
            size, block = min(skipped)
            candidates.append((size - remaining, [*selected, block]))
    return tuple(min(candidates)[1])


def _apply_mix_plan(sized_docs: DataFrame, plan: _MixPlan) -> DataFrame:
    shards = sized_docs.sparkSession.range(plan.n_shards)
    draws = shards.mapInArrow(
        plan.draws, "number long, block long, repeat long, shard long"
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("lot", "number", "repeat")
    )
    # Force a sort-merge join: Spark would estimate `draws` to be as small as `shards` and
    # broadcast it.
    sampled_docs = _assign_blocks(sized_docs, plan.quotas).join(
        draws.hint("merge"), ["number", "block"]
    )
    return sampled_docs.withColumn("position", F.row_number().over(shuffle_window) - 1)
