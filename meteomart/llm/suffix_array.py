"""Suffix array construction with SA-IS (Nong, Zhang and Chan 2009), and permuted longest common prefix (LCP) arrays."""

import numpy as np

from meteomart.llm.arrays import lengths_to_offsets, concat_ranges

# Below this many suffixes per bucket, a scalar loop is faster than vectorized induction per bucket.
_SUFFIXES_PER_BUCKET = 400


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the next suffix. The rest are L-type."""
    run_ends = np.append(np.flatnonzero(symbols[:-1] != symbols[1:]), len(symbols) - 1)
    run_is_s_type = np.append(symbols[run_ends[:-1]] < symbols[run_ends[:-1] + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1))


def _scan_by_suffix(
    order: np.ndarray, preceding: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    slots = memoryview(order)
    buckets = memoryview(preceding)
    heads = bounds.tolist()
    for suffix in slots:
        bucket = buckets[suffix]
        if bucket >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    return order


def _scan_by_bucket(
    order: np.ndarray, preceding: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    heads = bounds[:-1].copy()
    preceding = preceding.astype(np.min_scalar_type(-len(bounds)))
    for bucket in range(len(heads)):
        start, end = bounds[bucket : bucket + 2]
        while start < end:
            # A bucket can induce suffixes into itself, so drain those before scanning the rest of the bucket.
            stop = heads[bucket] if start < heads[bucket] else end
            suffixes = order[start:stop]
            targets = preceding[suffixes]
            target_order = np.argsort(targets, kind="stable")[
                np.count_nonzero(targets < 0) :
            ]
            counts = np.bincount(targets[target_order], minlength=len(heads))
            order[concat_ranges(heads, counts)] = suffixes[target_order] - 1
            heads += counts
            start = stop
    return order


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bounds: np.ndarray,
    lms_suffixes: np.ndarray,
) -> np.ndarray:
    """Place the leftmost S-type (LMS) suffixes at their bucket tails, then induce the L-type and S-type suffixes.

    ``lms_suffixes`` must be sorted by first symbol. Each scan reads the slots in order and appends each suffix's
    predecessor to the predecessor's bucket if it has the type being induced. Empty slots hold 0, the only suffix
    without a predecessor.
    """
    scan = (
        _scan_by_bucket
        if len(symbols) >= _SUFFIXES_PER_BUCKET * len(bounds)
        else _scan_by_suffix
    )
    order = np.zeros(len(symbols), np.int32)
    lms_counts = np.bincount(symbols[lms_suffixes], minlength=len(bounds) - 1)
    order[concat_ranges(bounds[1:] - lms_counts, lms_counts)] = lms_suffixes
    order = scan(
        order, np.insert(np.where(is_s_type[:-1], -1, symbols[:-1]), 0, -1), bounds
    )
    # The S-type pass reuses the scan on reversed input: right to left, filling buckets from their tails.
    reversed_buckets = np.insert(
        np.where(is_s_type[:-1], len(bounds) - 2 - symbols[:-1], -1), 0, -1
    )
    return scan(order[::-1].copy(), reversed_buckets, len(symbols) - bounds[::-1])[::-1]


def _name_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~differs)[1:]
    current = concat_ranges(starts[candidates], lengths[candidates])
    previous = concat_ranges(starts[candidates - 1], lengths[candidates])
    differs[candidates] = np.logical_or.reduceat(
        symbols[current] != symbols[previous],
        lengths_to_offsets(lengths[candidates])[:-1],
    )
    return np.cumsum(differs, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols from a dense zero-based alphabet, ending in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    bounds = lengths_to_offsets(np.bincount(symbols))
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the LMS suffixes in any order sorts the LMS substrings.
    initial_order = _induced_sort(
        symbols, is_s_type, bounds, lms_positions[np.argsort(symbols[lms_positions])]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_idx = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    ranks = _name_substrings(
        symbols,
        sorted_lms,
        np.diff(lms_positions, append=lms_positions[-1])[lms_idx] + 1,
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty_like(ranks)
        reduced[lms_idx] = ranks
        sorted_lms = lms_positions[_sort_suffixes(reduced)]
    return _induced_sort(symbols, is_s_type, bounds, sorted_lms)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int32)
    byte_to_symbol = np.cumsum(np.bincount(data) > 0, dtype=np.int32)
    return _sort_suffixes(np.append(byte_to_symbol[data], np.int32(0)))[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, indexed by text position.

    If the same byte precedes both, the value is the previous position's minus 1. Only the remaining, irreducible
    values are computed by comparison, eight bytes at a time (Kärkkäinen, Manzini and Puglisi 2009).
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int64)
    prev_suffix[order[1:]] = order[:-1]
    prev_byte = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    starts = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])
    prev_starts = prev_suffix[starts]

    words = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.zeros(len(starts), np.int64)
    max_lengths = size - np.maximum(starts, prev_starts)
    active = np.arange(len(starts))
    while len(active):
        diff_bits = (
            words[starts[active] + lengths[active]]
            ^ words[prev_starts[active] + lengths[active]]
        )
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]

    match_ends = np.zeros(size, np.int64)
    match_ends[starts] = starts + np.minimum(lengths, max_lengths)
    return np.maximum.accumulate(match_ends) - np.arange(size)
