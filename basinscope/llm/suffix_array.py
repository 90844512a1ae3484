"""Suffix array and longest common prefix (LCP) array construction for a single shard of a few megabytes."""

import numpy as np

from basinscope.llm.blocks import changes

# Prefix length in bytes for the initial sort. Encoded in base 257, with 0 past the end of the text, it takes 41 bits.
FIRST_DEPTH = 5
# Up to this many bits per position, two ranks and a position pack into one integer, which sorts several times faster.
PACKED_BITS = 21
LANE_POSITIONS = 128


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order (Larsson and Sadakane, "Faster Suffix Sorting", 2007).

    Uses prefix doubling. Suffixes that share their first `depth` bytes form a group, ranked by its position in
    the array. Each iteration sorts a group by the ranks `depth` bytes ahead, doubling the depth. A suffix
    in a singleton group is already in its final position and is skipped in later iterations.
    """
    size, bits = len(text), len(text).bit_length()
    digits = np.concatenate([text + np.int64(1), np.zeros(FIRST_DEPTH, np.int64)])
    keys = sum(
        digits[i : i + size] * 257 ** (FIRST_DEPTH - 1 - i) for i in range(FIRST_DEPTH)
    )
    ranks = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    positions = np.arange(1, size + 1, dtype=np.int32)
    depth = FIRST_DEPTH
    while len(suffixes):
        keys, suffixes = _sort_by_key(keys, suffixes, bits)
        is_group_start = changes(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            positions * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        keys = group_ranks[is_tied].astype(np.int64) << bits | ranks[suffixes + depth]
        depth *= 2
    sorted_suffixes = np.empty(size, np.int64)
    sorted_suffixes[ranks[:size] - 1] = np.arange(size)
    return sorted_suffixes


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if bits > PACKED_BITS:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << bits | suffixes
    packed.sort()
    return packed >> bits, packed & ((1 << bits) - 1)


def eight_bytes_at(text: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each offset from 0 through `len(text)`, zero-padded past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=1).copy()


def longest_common_prefixes(
    text: np.ndarray, sorted_suffixes: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at `max_length` bytes.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one from one suffix to the next, so each
    comparison resumes from there. The text is split into lanes that are scanned in parallel, eight bytes per step.
    """
    size, words = len(text), eight_bytes_at(text)
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int32)
    predecessors[sorted_suffixes[1:]] = sorted_suffixes[:-1]
    suffixes = np.arange(0, size, LANE_POSITIONS)
    lane_ends = np.minimum(suffixes + LANE_POSITIONS, size)
    match_lengths = np.zeros_like(suffixes)
    while len(suffixes):
        prev_suffixes = predecessors[suffixes]
        diff_bits = (
            words[suffixes + match_lengths] ^ words[prev_suffixes + match_lengths]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        limit = np.minimum(size - np.maximum(suffixes, prev_suffixes), max_length)
        lcp[suffixes] = match_lengths = np.minimum(match_lengths + equal_bytes, limit)
        is_done = (equal_bytes < 8) | (match_lengths == limit)
        suffixes = suffixes + is_done
        match_lengths = np.maximum(match_lengths - is_done, 0)
        if not (is_active := suffixes < lane_ends).all():
            suffixes = suffixes[is_active]
            lane_ends = lane_ends[is_active]
            match_lengths = match_lengths[is_active]
    return lcp[sorted_suffixes]
