"""Order MinHash sketches (Marçais et al., 2019) and banded alignment for sequences of word hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pipeworks.llm.batches import mix_uint64

# Maximum number of array elements processed in one step.
_BLOCK_CELLS = 1 << 21
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity criteria and candidate generation for near-duplicate detection.

    Two texts match if both of these reach ``threshold``: the Jaccard similarity of their occurrence-labelled k-mers
    (shingles of ``k`` words), and their edit similarity, defined as one minus the word-level edit distance divided by
    the longer text's word count.

    Each of the ``sketches`` permutations selects a text's ``picks`` smallest k-mers and keeps them in text order. The
    probability that two texts with similarity ``j`` share no sketch is about ``(1 - j ** picks) ** sketches``, or 3 in
    100,000 at 0.8.
    """

    k: int = 5
    threshold: float = 0.8
    picks: int = 4
    sketches: int = 20

    def __post_init__(self):
        if min(self.k, self.picks, self.sketches) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Hash each k-mer together with the number of times it has already occurred in the text."""
        n_kmers = max(len(words) - self.k + 1, 0)
        hashes = words[:n_kmers]
        for shift in range(1, self.k):
            hashes = mix_uint64(hashes) + words[shift : shift + n_kmers]
        sorted_hashes = np.sort(hashes)
        duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicates):
            return hashes
        positions = np.flatnonzero(
            duplicates.take(np.searchsorted(duplicates, hashes), mode="clip") == hashes
        )
        positions = positions[np.argsort(hashes[positions], kind="stable")]
        occurrences = np.zeros(n_kmers, np.uint64)
        occurrences[positions] = np.arange(len(positions)) - np.searchsorted(
            hashes[positions], hashes[positions]
        )
        return hashes + mix_uint64(occurrences)

    def buckets(self, kmers: np.ndarray) -> np.ndarray:
        """Hash each sketch's index and k-mers, in text order, into an LSH bucket. Empty input produces no buckets."""
        if not len(kmers):
            return np.empty(0, np.int64)
        multipliers = mix_uint64(
            mix_uint64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        ) | np.uint64(1)
        sketch_size = min(self.picks, len(kmers))
        mixed_hashes = mix_uint64(kmers)
        batch_size = max(_BLOCK_CELLS // len(kmers), 1)
        positions = [
            np.argpartition(
                multipliers[start : start + batch_size, None] * mixed_hashes,
                sketch_size - 1,
            )[:, :sketch_size].copy()
            for start in range(0, self.sketches, batch_size)
        ]
        hashes = multipliers
        for selected_kmers in kmers[np.sort(np.concatenate(positions))].T:
            hashes = mix_uint64(hashes) + selected_kmers
        return hashes.view(np.int64)

    def least_overlap(self, left_size, right_size):
        """Return the minimum overlap for texts with these k-mer counts to match. Accepts numbers or columns."""
        return (left_size + right_size) * (
            self.threshold / (1 + self.threshold)
        ) - _ROUNDING_TOLERANCE

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        left_kmers = self.kmers(left)
        right_kmers = self.kmers(right)
        overlap = len(np.intersect1d(left_kmers, right_kmers, assume_unique=True))
        if overlap < self.least_overlap(len(left_kmers), len(right_kmers)):
            return False
        max_distance = int(
            (1 - self.threshold) * max(len(left), len(right)) + _ROUNDING_TOLERANCE
        )
        return banded_edit_distance(left, right, max_distance) is not None


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_distance``.

    The band of diagonals widens by one with each edit, and only the furthest row reached on each diagonal is stored
    (Ukkonen, 1985). Time is quadratic in the distance, and memory is linear in it.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_distance:
        return None
    sentinels = np.full(2, -len(left) - len(right) - 2)
    rows = np.array([0])
    for edits in range(max_distance + 1):
        diagonals = np.arange(-edits, edits + 1)
        if edits:
            previous_rows = np.concatenate([sentinels, rows, sentinels])
            rows = np.maximum(
                np.maximum(previous_rows[1:-1], previous_rows[2:]) + 1,
                previous_rows[:-2],
            )
        rows = _extend_diagonals(left, right, rows, diagonals)
        if abs(target_diagonal) <= edits and rows[edits + target_diagonal] == len(left):
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance along each diagonal while the words match, using an exponentially growing lookahead."""
    ends = np.minimum(len(left), len(right) - diagonals)
    rows = np.minimum(rows, ends)
    active = np.flatnonzero(rows < ends)
    active = active[left[rows[active]] == right[rows[active] + diagonals[active]]]
    lookahead = 16
    while len(active):
        lookahead = min(8 * lookahead, max(_BLOCK_CELLS // len(active), 1))
        positions = rows[active, None] + np.arange(lookahead)
        matches = left.take(positions, mode="clip") == right.take(
            positions + diagonals[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            matches & (positions < ends[active, None]), axis=1
        ).sum(axis=1)
        rows[active] += match_lengths
        active = active[match_lengths == lookahead]
    return rows
