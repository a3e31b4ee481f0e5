"""Compact diet sketches (a few longs each) that cheaply filter out most dissimilar pairs."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

# A MinHash sketch is four longs, each packed with the lowest four bits of sixteen hashes.
_WORDS = 4
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 16
_HASH_VALUES = 2**_BITS_PER_HASH
_LOWEST_BIT_OF_EACH_HASH = 0x1111_1111_1111_1111


class SketchFilter(NamedTuple):
    """A diet sketch expression and a predicate that compares two sketches.

    `sketch` aggregates a diet's `prey_name`s. `passes` is a predicate on `sketch_a` and `sketch_b`,
    the diet sizes `n_a` and `n_b`, and `needed`, the minimum number of shared prey.
    """

    sketch: Column
    passes: Column


def build_parity_filter() -> SketchFilter:
    """Build a 64-bit parity filter with no false negatives.

    Each prey flips one bit, so the Hamming distance between two sketches is at most the size of
    the diets' symmetric difference.
    """
    return SketchFilter(
        sketch=expr("bit_xor(shiftleft(1L, int(xxhash64(prey_name) & 63)))"),
        passes=expr("bit_count(sketch_a ^ sketch_b) <= n_a + n_b - 2 * needed"),
    )


def build_wide_parity_filter() -> SketchFilter:
    """Build a 256-bit variant of `build_parity_filter` for low similarity thresholds.

    The predicate compares `parity_a` and `parity_b`.
    """
    parity_exprs = (
        f"bit_xor(IF(pmod(shiftright(xxhash64(prey_name), 6), {_WORDS}) = {word},"
        " shiftleft(1L, int(xxhash64(prey_name) & 63)), 0L))"
        for word in range(_WORDS)
    )
    hamming_terms = (
        f"bit_count(parity_a[{word}] ^ parity_b[{word}])" for word in range(_WORDS)
    )
    return SketchFilter(
        sketch=array(*map(expr, parity_exprs)),
        passes=expr(f"{' + '.join(hamming_terms)} <= n_a + n_b - 2 * needed"),
    )


def build_minhash_filter(
    min_jaccard: Fraction, n_stddevs: float = 2.75
) -> SketchFilter:
    """Build a b-bit MinHash filter (Li and König 2010), which stays selective at any diet size.

    A pair passes unless its hash match count is over `n_stddevs` standard deviations below that
    expected at `min_jaccard`. The default misses about 1 in 500 pairs exactly at the threshold.
    """
    n_hashes = _WORDS * _HASHES_PER_WORD
    match_probability = float(min_jaccard + (1 - min_jaccard) / _HASH_VALUES)
    stddev = math.sqrt(n_hashes * match_probability * (1 - match_probability))
    max_mismatches = math.floor(n_hashes * (1 - match_probability) + n_stddevs * stddev)
    return SketchFilter(
        sketch=array(*map(_pack_minhashes, range(_WORDS))),
        passes=sum(map(_count_hash_mismatches, range(_WORDS))) <= max_mismatches,
    )


def _pack_minhashes(word: int) -> Column:
    hashes = (
        f"shiftleft(min(xxhash64(xxhash64(prey_name), {word}, {slot})) & {_HASH_VALUES - 1},"
        f" {_BITS_PER_HASH * slot})"
        for slot in range(_HASHES_PER_WORD)
    )
    return expr(" | ".join(hashes))


def _count_hash_mismatches(word: int) -> Column:
    diff_bits = f"sketch_a[{word}] ^ sketch_b[{word}]"
    mismatch_flags = " | ".join(
        f"shiftright({diff_bits}, {bit})" for bit in range(_BITS_PER_HASH)
    )
    return expr(f"bit_count(({mismatch_flags}) & {_LOWEST_BIT_OF_EACH_HASH}L)")
