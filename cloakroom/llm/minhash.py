"""Word shingling, MinHash signatures and signature-based candidate pruning."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cloakroom.llm.support.words import (
    lengths_to_offsets,
    joined_hash,
    split_words,
    window_hashes,
    window_starts,
)

N_HASHES = 160
HASH_BYTES = 2

_HASHES_PER_ROUND = 32
_SHINGLES_PER_PASS = 4096


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts. Text `i` has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Shingle each text. A text under `width` words has one shingle, or none if it has no words."""
        words = split_words(texts)
        n_words = words.counts()
        padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        starts = window_starts(lengths_to_offsets(n_words + padding), width)
        n_shingles = np.maximum(n_words + padding - width + 1, 0)
        return cls(window_hashes(padded, width)[starts], lengths_to_offsets(n_shingles))

    def signatures(self) -> np.ndarray:
        """Return each text's minimum hash under each of `N_HASHES` permutations, folded to 16 bits."""
        seeds = np.arange(1, N_HASHES + 1, dtype=np.uint64)
        multipliers = joined_hash(seeds, seeds).astype(np.uint32) | 1
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)
        has_shingles = np.diff(self.bounds) > 0
        starts = self.bounds[:-1][has_shingles]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(has_shingles), N_HASHES), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[has_shingles, i] = np.minimum.reduceat(permuted, starts)
        return (min_hashes ^ min_hashes >> 16).astype(np.uint16)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of text pairs using bitsets of shared shingles."""
        n_texts = len(self.bounds) - 1
        _, codes = np.unique(self.hashes, return_inverse=True)
        postings = np.sort(
            codes * n_texts + np.repeat(np.arange(n_texts), np.diff(self.bounds))
        )
        codes, text_indices = np.divmod(
            postings[np.diff(postings, prepend=-1) > 0], n_texts
        )
        set_sizes = np.bincount(text_indices, minlength=n_texts)

        is_shared = np.bincount(codes) > 1
        text_indices = text_indices[is_shared[codes]]
        codes = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
        intersection_sizes = np.zeros(len(left), np.int64)
        n_shared = is_shared.sum()
        for start in range(0, n_shared, _SHINGLES_PER_PASS):
            n_bits = 64 * math.ceil(min(n_shared - start, _SHINGLES_PER_PASS) / 64)
            chunk = slice(*np.searchsorted(codes, [start, start + n_bits]))
            membership = np.zeros((n_texts, n_bits), bool)
            membership[text_indices[chunk], codes[chunk] - start] = True
            for bits in np.packbits(membership, axis=1).view(np.uint64).T.copy():
                intersection_sizes += np.bitwise_count(bits[left] & bits[right])
        return intersection_sizes / (
            set_sizes[left] + set_sizes[right] - intersection_sizes
        )


def choose_band_width(threshold: float, tolerance: float) -> int:
    """Return the widest LSH band whose false negative rate at `threshold` is within `tolerance`."""
    widths = range(1, N_HASHES + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (N_HASHES // width) <= tolerance
    ]
    if not valid_widths:
        raise ValueError(
            f"{N_HASHES} hashes cannot find a similarity of {threshold} so surely"
        )
    return max(valid_widths)


def posterior_match_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that similarity is at least `threshold` (uniform prior).

    The posterior is Beta(matches + 1, mismatches + 1), whose upper tail is a binomial sum.
    """
    n = n_compared + 1
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n_matches + 1)
    )


def build_pruning_schedule(threshold: float, tolerance: float) -> dict[int, int]:
    """Map the number of hashes compared to the minimum matches a pair needs to avoid pruning."""
    return {
        n_compared: sum(
            posterior_match_probability(threshold, n_matches, n_compared) < tolerance
            for n_matches in range(n_compared)
        )
        for n_compared in range(_HASHES_PER_ROUND, N_HASHES + 1, _HASHES_PER_ROUND)
    }


def prune_candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures a few hashes at a time and return the pairs that pass every round."""
    n_matches = np.zeros(len(left), np.int64)
    for n_compared, min_matches in schedule.items():
        hashes = signatures[:, n_compared - _HASHES_PER_ROUND : n_compared]
        n_matches += np.count_nonzero(
            hashes.take(left, axis=0) == hashes.take(right, axis=0), axis=1
        )
        keep_mask = n_matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        n_matches = n_matches[keep_mask]
    return left, right
