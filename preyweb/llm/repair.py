"""Re-Pair grammar compression (Larsson and Moffat 1999) for the token ids of one shard."""

from typing import NamedTuple

import numpy as np

from preyweb.llm.arrays import segment_offsets, factorize, narrowed, run_starts


class Grammar(NamedTuple):
    """A grammar where terminal s is the id `alphabet[s]` and rule r expands to `left[r], right[r]`.

    Rule symbols are numbered after the terminals. `lengths` holds each symbol's expanded length.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols to token ids one tree level per pass, using `lengths` for output offsets."""
        offsets = segment_offsets(self.lengths.take(symbols))
        terminals = np.empty(offsets[-1], np.uint32)
        positions = offsets[:-1]
        while len(symbols):
            terminals[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            rules = symbols[nonterminals].astype(np.int64) - len(self.alphabet)
            positions = positions[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.alphabet.take(terminals)


def compress(
    token_ids: np.ndarray, ends: np.ndarray, min_count: int = 5
) -> tuple[Grammar, np.ndarray]:
    """Return a grammar and the symbols encoding `token_ids`. No symbol spans a boundary in `ends`.

    Pairs are replaced until none occurs `min_count` times; below five, a rule costs more than it
    saves. Each iteration replaces all occurrences that are more frequent than both overlapping
    pairs. An infrequent pair can never become part of a frequent one, so symbols between two
    infrequent pairs are final, and later iterations scan progressively fewer symbols.
    """
    is_used = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used, dtype=np.int32) - 1).take(token_ids)
    lengths = np.ones(len(alphabet), np.int64)
    rule_pairs = [np.empty((2, 0), np.int64)]

    # `result` stores each symbol at the position of its first token, and -1 everywhere else.
    result = symbols.copy()
    positions = np.arange(len(token_ids), dtype=np.uint32)
    can_merge_next = np.ones(len(token_ids), bool)
    can_merge_next[ends - 1] = False
    while len(symbols):
        pairs, pair_ids = _factorize_pairs(symbols, can_merge_next, len(lengths))
        can_merge_next, candidates = _select_pairs(pair_ids, min_count)
        is_rule = np.bincount(pair_ids[candidates], minlength=len(pairs)) >= min_count
        replaced = candidates[np.flatnonzero(is_rule[pair_ids[candidates]])]

        new_symbols = (len(lengths) - 1 + np.cumsum(is_rule, dtype=np.int32))[
            pair_ids[replaced]
        ]
        symbols[replaced] = result[positions[replaced]] = new_symbols
        result[positions[replaced + 1]] = -1
        rule_pairs.append(
            np.array(divmod(pairs[is_rule].astype(np.int64) - 1, len(lengths)))
        )
        lengths = np.append(lengths, lengths[rule_pairs[-1]].sum(axis=0))

        can_merge_next[replaced] = can_merge_next[replaced + 1]
        is_active = can_merge_next | np.roll(can_merge_next, 1)
        is_active[replaced + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        positions = positions[active]
        can_merge_next = can_merge_next[active]

    grammar = Grammar(
        *map(narrowed, (alphabet, *np.concatenate(rule_pairs, axis=1), lengths))
    )
    return grammar, narrowed(result[np.flatnonzero(result >= 0)])


def _factorize_pairs(
    symbols: np.ndarray, can_merge_next: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize adjacent pairs, encoded as 1 + left * n_symbols + right, or 0 if not mergeable."""
    codes = symbols.astype(np.min_scalar_type(n_symbols**2))
    return factorize((codes * n_symbols + np.roll(codes, -1) + 1) * can_merge_next)


def _select_pairs(
    pair_ids: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of frequent pair starts and the indices of those that outrank both neighbors."""
    sentinel_id = pair_ids[-1]
    # Pairs overlap in a run of identical symbols, so only every other one can be replaced.
    repeats = np.flatnonzero(pair_ids[1:] == pair_ids[:-1]) + 1
    starts = run_starts(repeats - np.arange(len(repeats)))
    run_offsets = repeats - np.repeat(
        repeats[starts], np.diff(starts, append=len(repeats))
    )
    skipped = repeats[run_offsets % 2 == 0]

    counts = np.bincount(pair_ids)
    np.subtract.at(counts, pair_ids[skipped], 1)
    counts[sentinel_id] = 0
    frequent_ids = np.flatnonzero(counts >= min_count)
    # Break ties by hash so a long repeat shrinks along its whole length instead of from one end.
    rank_order = np.argsort(
        counts[frequent_ids] << 32 | frequent_ids * 0x9E3779B1 & 0xFFFFFFFF
    )
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent_ids[rank_order]] = np.arange(1, len(frequent_ids) + 1)

    priority = ranks[pair_ids]
    is_frequent = priority > 0
    priority[skipped] = 0
    is_local_max = (priority > np.roll(priority, 1)) & (
        priority > np.roll(priority, -1)
    )
    return is_frequent, np.flatnonzero(is_local_max)
