"""Suffix array and longest common prefix (LCP) array construction for a single shard of bytes."""

import numpy as np

from tellerline.llm.arrays import run_start_mask

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
_STRIPE_LENGTH = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first `depth` bytes form a group and share a rank. Sorting a group by the ranks at offset
    `depth` doubles the depth. Singleton groups are already sorted and are skipped in later iterations.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    digits = np.concatenate(
        (text.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys * 257 + digits[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    unsorted, depth = np.arange(size), _INITIAL_DEPTH
    while len(unsorted):
        packed = keys << _POSITION_BITS | (
            unsorted if depth == _INITIAL_DEPTH else order[unsorted]
        )
        packed.sort()
        suffixes = packed & MAX_SHARD_BYTES
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(unsorted * is_group_start) + 1
        order[unsorted], ranks[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        keys = group_ranks[tied] << _POSITION_BITS | ranks.take(
            suffixes[tied] + depth, mode="clip"
        )
        unsorted, depth = unsorted[tied], 2 * depth
    return order


def build_lcp_array(text: np.ndarray, order: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, capped at `max_length` bytes.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP decreases by at most one from one suffix to the
    next, so each comparison resumes from that lower bound. The loop is vectorised across stripes of the text and
    compares eight bytes at a time.
    """
    size = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(size + 1, "<u8", padded, strides=(1,)).copy()
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp_by_position = np.empty(size, np.int64)
    lower_bounds = np.zeros(size // _STRIPE_LENGTH + 1, np.int64)
    for step in range(min(_STRIPE_LENGTH, size)):
        suffixes = np.arange(step, size, _STRIPE_LENGTH)
        prev_suffixes = predecessors[step::_STRIPE_LENGTH].copy()
        upper_bounds = np.minimum(
            size - np.maximum(suffixes, prev_suffixes), max_length
        )
        lcp = np.minimum(lower_bounds[: len(suffixes)], upper_bounds)
        active = np.flatnonzero(lcp < upper_bounds)
        while len(active):
            match_lengths = lcp[active]
            diff_bits = (
                uint64_windows[suffixes[active] + match_lengths]
                ^ uint64_windows[prev_suffixes[active] + match_lengths]
            )
            match_lengths += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            lcp[active] = match_lengths
            active = active[(diff_bits == 0) & (match_lengths < upper_bounds[active])]
        lcp_by_position[step::_STRIPE_LENGTH] = lcp = np.minimum(lcp, upper_bounds)
        lower_bounds = np.maximum(lcp - 1, 0)
    return lcp_by_position[order]
