"""Per-partition suffix array operations: anchor selection and suffix sorting by bucket-pointer refinement.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the anchor-length substring with
the smallest hash, leftmost on ties, so equal windows have the same anchor at the same offset. A *segment* is a span of
text whose windows all share the same anchor occurrence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pipeworks.llm.batches import concat_ranges, mix_uint64

# Q-gram length for the initial buckets, chosen to fit in one sort key alongside a 32-bit alignment.
GRAM_BYTES = 4
# Anchors are computed in blocks that fit in the CPU cache. A hash's low bits store its position within the block.
_BLOCK_WINDOWS = 1 << 15
_PLACE_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Per-segment text index, start position in the concatenated texts, window count and relative anchor offset."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_offset: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Assign every window of the texts in ``data``, delimited by ``offsets``, to exactly one segment."""
    start_chunks = [np.empty(0, np.int64)]
    anchor_chunks = [np.empty(0, np.int64)]
    prev_anchor = -1
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_WINDOWS):
        positions = block_start + _find_anchor_positions(
            data[block_start : block_start + _BLOCK_WINDOWS + window_size - 1],
            window_size,
            anchor_size,
        )
        is_boundary = np.diff(positions, prepend=prev_anchor) != 0
        is_boundary[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + len(positions)]
                    )
                )
            ]
            - block_start
        ] = True
        start_chunks.append(block_start + np.flatnonzero(is_boundary))
        anchor_chunks.append(positions[is_boundary])
        prev_anchor = positions[-1]
    starts = np.concatenate(start_chunks)
    anchor_positions = np.concatenate(anchor_chunks)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)),
            offsets[text_indices + 1] - window_size + 1,
        )
        - starts
    )
    is_valid = window_counts > 0
    return Segments(
        text_indices[is_valid],
        starts[is_valid],
        window_counts[is_valid],
        (anchor_positions - starts)[is_valid],
    )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return the suffix array of the segments delimited by ``offsets``, ordered by column, group, then bytes.

    A suffix's column is its position in its segment plus the segment's shift, which aligns the anchors. Uses
    bucket-pointer refinement (Schürmann and Stoye, 2007): suffixes are first bucketed by q-gram, each with a pointer
    to the start of its bucket. Each bucket is then sorted by the pointers of the suffixes ``q`` bytes later, and its
    own pointers are updated immediately. Columns are processed right to left, so the successor pointers are already
    final: each refinement reuses all earlier ones and no bucket is sorted twice.
    """
    size = len(data)
    lengths = np.diff(offsets)
    group_count = int(groups.max()) + 1
    suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(size)
    padding_bits = (8 * np.maximum(GRAM_BYTES - suffix_lengths, 0)).astype(np.uint32)
    qgrams = _sliding_integers(data, ">u4") >> padding_bits << padding_bits
    keys = (
        concat_ranges(shifts, lengths) * group_count + np.repeat(groups, lengths)
    ) << 8 * GRAM_BYTES | qgrams

    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    pointers = np.empty(size, np.int64)
    pointers[suffix_array] = _find_run_starts(keys)
    is_tied = keys[1:] == keys[:-1]
    unsorted_slots = np.flatnonzero(
        np.append(is_tied, False) | np.append(False, is_tied)
    )
    stripe_ids = (keys[unsorted_slots] >> 8 * GRAM_BYTES) // (group_count * GRAM_BYTES)

    for slots in reversed(
        np.split(unsorted_slots, np.flatnonzero(np.diff(stripe_ids)) + 1)
    ):
        suffixes = suffix_array[slots]
        remaining_bytes = suffix_lengths[suffixes] - GRAM_BYTES
        # A suffix that ends within its q-gram has no successor and sorts before suffixes that have one.
        successor_keys = np.where(
            remaining_bytes > 0,
            pointers.take(suffixes + GRAM_BYTES, mode="clip"),
            remaining_bytes - 1,
        )
        refined_keys = pointers[suffixes] * (size + GRAM_BYTES) + successor_keys
        refined_order = np.argsort(refined_keys)
        suffix_array[slots] = suffixes[refined_order]
        pointers[suffixes[refined_order]] = slots[
            _find_run_starts(refined_keys[refined_order])
        ]
    return suffix_array


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    groups: np.ndarray,
    shifts: np.ndarray,
    copy_counts: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run of repeated windows as its segment index and its first and last window offsets in that segment.

    Each segment represents ``copy_counts`` identical segments. Equal windows from different segments are adjacent in
    the suffix array.
    """
    suffix_array = sort_suffixes(data, offsets, groups, shifts)
    lengths = np.diff(offsets)
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    starts = suffix_array[
        (offsets[1:] - window_size)[segment_ids[suffix_array]] >= suffix_array
    ]

    words = _sliding_integers(data, "<u8" if window_size >= 8 else "u1")
    matches = np.arange(1, len(starts))
    for offset in (
        window_size - words.itemsize,
        *range(0, window_size - words.itemsize, words.itemsize),
    ):
        matches = matches[
            words[starts[matches] + offset] == words[starts[matches - 1] + offset]
        ]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = copy_counts[segment_ids[starts]] > 1
    is_repeated[starts[matches]] = is_repeated[starts[matches - 1]] = True

    continues_run = (
        is_repeated[1:] & is_repeated[:-1] & (segment_ids[1:] == segment_ids[:-1])
    )
    run_starts = np.flatnonzero(is_repeated & ~np.append(False, continues_run))
    run_ends = np.flatnonzero(is_repeated & ~np.append(continues_run, False))
    return (
        segment_ids[run_starts],
        run_starts - offsets[segment_ids[run_starts]],
        run_ends - offsets[segment_ids[run_starts]],
    )


def _find_anchor_positions(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the anchor position of each window. The hashes and sliding minima both double their span at each step."""
    words = _sliding_integers(data, "<u8" if anchor_size >= 8 else "u1")
    hashes = mix_uint64(words[: len(data) - words.itemsize + 1].astype(np.uint64))
    span = words.itemsize
    while step := min(span, anchor_size - span):
        hashes = mix_uint64(hashes[:-step]) + hashes[step:]
        span = span + step
    minima = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window_size - anchor_size + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _PLACE_MASK).view(np.int64)


def _sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(7, np.uint8)), strides=1
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, return the index of its value's first occurrence."""
    indices = np.arange(len(sorted_values))
    indices[1:] *= sorted_values[1:] != sorted_values[:-1]
    return np.maximum.accumulate(indices)
