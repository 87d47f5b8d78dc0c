"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), keeping only the lowest bits (Li and König, 2010). It uses only column
expressions, so it needs neither Python on the executors nor a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.columns import let, sanitize_text, words

_PROBES_PER_STEP = 16


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints of ``bins * bits`` bits over shingles of lowercased words.

    The estimate of a Jaccard similarity J has a standard error of about sqrt(J (1 - J) / bins).
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 64, and bits one up to 16"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def of_documents(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` for each row, including duplicates and null ids.

        Other columns are ignored; empty input gives empty output.
        """
        return documents.select("doc_id", self.of_text("text").alias("fingerprint"))

    def of_text(self, text: Column | str) -> Column:
        """Compute the fingerprint of a full text, packed into an array of longs.

        A text shorter than the shingle size is treated as one shingle, so null, empty and blank
        texts share a fingerprint that is dissimilar to all others.
        """
        word_hashes = F.transform(
            words(F.lower(sanitize_text(text))), lambda word: F.xxhash64(word)
        )
        steps = (
            self._shingles,
            self._minimums,
            self._in_bins,
            self._densified,
            self._packed,
        )
        return reduce(let, steps, word_hashes)

    def resemblance(
        self, fingerprint_a: Column | str, fingerprint_b: Column | str
    ) -> Column:
        """Estimate Jaccard similarity, between 0 and 1, from two fingerprints.

        The estimate is corrected for chance collisions in the low bits of different min-hashes.
        """
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = F.lit(lowest_bits if self.bits > 1 else -1).cast("long")

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left.bitwiseXOR(right), n)
                for n in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mismatches = F.zip_with(fingerprint_a, fingerprint_b, count_mismatched_bins)
        match_rate = (
            1 - F.aggregate(mismatches, F.lit(0), lambda acc, n: acc + n) / self.bins
        )
        collision_prob = 2.0**-self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda j: F.when(j < 0, 0.0).otherwise(j),
        )

    def _shingles(self, word_hashes: Column) -> Column:
        """Return all shingle hashes in ascending order, which is also bin order."""
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        )

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *[F.get(word_hashes, start + n) for n in range(self.shingle_words)]
            )

        return F.sort_array(F.transform(starts, hash_shingle))

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, 65 - self.bins.bit_length())

    def _minimums(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )

    def _in_bins(self, min_hashes: Column) -> Column:
        """Place each min-hash at its bin index, padding preceding empty bins with nulls."""

        def pad_empty_bins(value: Column, i: Column) -> Column:
            previous_bin = F.coalesce(
                self._bin(F.get(min_hashes, i - 1)), F.lit(-self.bins // 2 - 1)
            )
            n_empty = (self._bin(value) - previous_bin - 1).cast("int")
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), n_empty), F.array(value)
            )

        return F.flatten(F.transform(min_hashes, pad_empty_bins))

    def _densified(self, binned: Column) -> Column:
        """Return each bin's low bits, filling empty bins from the first non-empty bin probed.

        Each bin has its own hash-derived probe sequence, which is the same for all texts. The
        stride is odd, so the sequence visits every bin. Values are rehashed with the bin index
        before truncation; otherwise, bins filled from the same min-hash would all collide together.
        """

        def find_fill_value(seed: Column) -> Column:
            stride = F.shiftright(seed, 16).bitwiseOR(1)

            def probe_bins(acc: Column, start: Column) -> Column:
                probes = [seed + (start + n) * stride for n in range(_PROBES_PER_STEP)]
                values = [
                    F.get(binned, p.bitwiseAND(self.bins - 1).cast("int"))
                    for p in probes
                ]
                return F.coalesce(acc, *values)

            starts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(_PROBES_PER_STEP))
            return F.aggregate(starts, F.lit(None).cast("long"), probe_bins)

        def compute_bin_bits(bin_index: Column) -> Column:
            seed = F.shiftrightunsigned(F.xxhash64(bin_index), 24)
            value = F.coalesce(F.get(binned, bin_index), let(seed, find_fill_value))
            return F.xxhash64(value, bin_index).bitwiseAND((1 << self.bits) - 1)

        return F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), compute_bin_bits)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(start: Column) -> Column:
            fields = [
                F.shiftleft(F.get(values, start + n), n * self.bits)
                for n in range(bins_per_long)
            ]
            return reduce(lambda a, b: a.bitwiseOR(b), fields)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    hex_chunks = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))
