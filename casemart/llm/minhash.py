"""b-bit MinHash sketches of the sets of word shingles in texts (Li and König, "b-Bit minwise hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from casemart.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from casemart.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes

# Number of shingles per batch, small enough for the batch to stay in the CPU cache across all permutations.
_SHINGLES_PER_PASS = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets have a Jaccard similarity of at least `threshold_percent`.

    A shingle set holds a text's distinct n-grams of `shingle_words` words, with ASCII letters lowercased. A shorter
    text forms a single shingle, and a text without words has none. A signature keeps the low `bits` of the minimum
    hash under each permutation; `permutations` must be a multiple of 64. The LSH bands and the similarity estimate
    cutoff are each tuned for a false negative rate of at most `miss_rate` on pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    permutations: int = 192
    bits: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold_percent <= 100
            or self.permutations % 64
        ):
            raise ValueError(f"Unusable settings: {self}")

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies `miss_rate`."""
        threshold = self.threshold_percent / 100
        n_perm = self.permutations
        valid_sizes = (
            n
            for n in range(1, n_perm + 1)
            if (1 - threshold**n) ** (n_perm // n) <= self.miss_rate
        )
        return max(valid_sizes, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair is almost certainly under the threshold."""
        p_collision = 2.0**-self.bits
        n_perm = self.permutations
        p_match = p_collision + (1 - p_collision) * self.threshold_percent / 100
        cdf = accumulate(
            math.comb(n_perm, n) * p_match**n * (1 - p_match) ** (n_perm - n)
            for n in range(n_perm + 1)
        )
        return self._corrected(
            sum(probability <= self.miss_rate for probability in cdf)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = Words(texts, lower_ascii=True)
        width = self.shingle_words
        # Zero-pad between texts so that a short text's window does not include words from the next text.
        indices = np.arange(len(words)) + words.owners * (width - 1)
        padded = np.zeros(len(words) + len(texts) * (width - 1), np.uint64)
        padded[indices] = words.hashes
        is_start = words.begins_window(width) | (words.positions == 0)
        shingles = window_hashes(padded, width)[indices[is_start]]
        offsets = lengths_to_offsets(words.sum_by_text(is_start))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1], is_new[offsets] = shingles[1:] != shingles[:-1], True
        return shingles[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, rehashed so that all bits are uniform."""
        seeds = mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        min_hashes = np.full(
            (self.permutations, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
        )
        values = (shingles >> 32).astype(np.uint32) | 1
        set_indices = offsets_to_parent_indices(offsets)
        for start in range(0, len(values), _SHINGLES_PER_PASS):
            batch = slice(start, start + _SHINGLES_PER_PASS)
            set_starts = np.flatnonzero(np.diff(set_indices[batch], prepend=-1))
            batch_minima = [
                np.minimum.reduceat(values[batch] * factor, set_starts)
                for factor in seeds.astype(np.uint32) | 1
            ]
            batch_sets = set_indices[batch][set_starts]
            min_hashes[:, batch_sets] = np.minimum(
                min_hashes[:, batch_sets], batch_minima
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Return one row of LSH band keys per set, using the untruncated minima. Different bands get different keys."""
        n_bands = self.permutations // self.band_rows
        return (
            minima[:, : n_bands * self.band_rows]
            .reshape(len(minima), n_bands, self.band_rows)
            .sum(axis=2)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's minima into a row of uint64 values, by bit plane, least significant first."""
        bit_planes = (
            minima[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        ).astype(np.uint8)
        return np.packbits(bit_planes.reshape(len(minima), -1), axis=1).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs by counting the minima that differ in any bit."""
        bit_planes = (left ^ right).reshape(-1, self.bits, self.permutations // 64)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.permutations - n_mismatches)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * n_shared >= self.threshold_percent * (
            len(left) + len(right) - n_shared
        )

    def _corrected(self, n_matches):
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)
