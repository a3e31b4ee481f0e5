"""Build a suffix array over tokens and find n-grams shared by multiple owners."""

import numpy as np

from preyweb.llm.arrays import factorize, run_starts


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start indices of the sorted suffixes, ordering tokens by first occurrence.

    Uses prefix doubling (Larsson and Sadakane 2007): a suffix's rank is the start position of its
    tie group, and each iteration sorts only the unresolved groups, by a prefix twice as long.
    """
    size = len(tokens)
    suffixes, tied = np.arange(size), np.arange(size)
    ranks = np.append(factorize(tokens)[1] + 1, 0)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = (
            ranks[starts] * (size + 1) + ranks[np.minimum(starts + prefix_length, size)]
        )
        order = np.argsort(keys)
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(order))
        suffixes[tied] = starts[order]
        ranks[starts[order]] = np.repeat(tied[group_starts] + 1, group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        prefix_length = 2 * prefix_length
    return suffixes


def shared_ngram_support(
    tokens: np.ndarray, owners: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per token, the maximum distinct owner count of any repeated n-gram covering it.

    Only n-grams of at least `min_length` tokens count. Suffixes that start with the same n-gram are
    adjacent in the suffix array.
    """
    suffixes = suffix_array(tokens)
    in_bounds = suffixes + min_length <= len(tokens)
    match_indices = np.flatnonzero(in_bounds[1:] & in_bounds[:-1]) + 1
    for offset in reversed(range(min_length)):
        current, previous = (
            tokens[suffixes[match_indices - lag] + offset] for lag in (0, 1)
        )
        match_indices = match_indices[current == previous]

    members = np.union1d(match_indices, match_indices - 1)
    interval_ids = np.cumsum(~np.isin(members, match_indices))
    starts = suffixes[members]
    pairs = np.sort(interval_ids << 32 | owners[starts])
    n_owners = np.bincount(pairs[run_starts(pairs)] >> 32)

    max_support = np.zeros(len(tokens), np.int64)
    n_owners = n_owners[interval_ids]
    for offset in range(min_length):
        max_support[starts + offset] = np.maximum(
            max_support[starts + offset], n_owners
        )
    return max_support
