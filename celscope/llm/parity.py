"""Parity sketches of shingle sets, and the filter bounds derived from a Jaccard threshold.

Each shingle is XORed into one position of a sketch. Shingles shared by two sets cancel out, so the number
of differing positions is at most the size of their symmetric difference. Two kinds of sketch are used:

* 64-bit blocks, used as join keys. If two sets differ in at most ``d`` shingles, then by the pigeonhole
  principle any ``d + 1`` blocks of one include a block that is equal in the other. Moreover, if all sets
  sort their blocks in the same global order, their first ``d + 1`` blocks overlap (prefix filtering).
* Bit sketches, with several bits per shingle, whose Hamming distance prunes candidates before reading shingles.

Sets are comparable only if their sketches have the same number of blocks, so they are bucketed into
power-of-two size bands. A pair is joined in the band of its smaller set, to which the larger set is replicated.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from celscope.errors import InputError
from celscope.llm.text import Ragged, mix64, concat_ranges

_MIN_BAND = 6
_BLOCKS_PER_DIFFERENCE = 2
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Blocks:
    """Block join ``keys`` with one row per (set, size band), ordered within a row by descending shingle count.

    For each row of ``keys``, ``owners`` holds the set index, ``bands`` the size band and ``slack`` the
    maximum symmetric difference with a matching set in that band.
    """

    keys: Ragged
    owners: np.ndarray
    bands: np.ndarray
    slack: np.ndarray


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as the integer ratio ``part / whole`` so that comparisons are exact."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise InputError("a similarity threshold must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def allows(self, sym_diff_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets with the given symmetric difference and sum of sizes meet the threshold."""
        return sym_diff_size * (self.whole + self.part) <= size_sum * (
            self.whole - self.part
        )

    def slack(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of a similar pair, given the size of its smaller set."""
        return smaller_size * (self.whole - self.part) // self.part

    def blocks(self, sets: Ragged, all_filled: bool) -> Blocks:
        """Return the ``slack + 1`` largest blocks of each sorted set, plus all non-empty ones if ``all_filled``."""
        sizes = sets.sizes
        min_bands = _size_band(-(-sizes * self.part // self.whole))
        band_counts = np.where(sizes > 0, _size_band(sizes) - min_bands + 1, 0)
        set_indices = np.repeat(np.arange(len(sets)), band_counts)
        bands = concat_ranges(min_bands, band_counts)
        max_diff = self.slack(np.minimum(sizes[set_indices], 1 << bands))
        num_blocks = _BLOCKS_PER_DIFFERENCE * (self.slack(1 << bands) + 1)
        block_ids = Ragged.of_sizes(concat_ranges(bands << 48, num_blocks), num_blocks)

        # A shingle's high bits determine its block, so each block's shingles are contiguous in a sorted set.
        shingles = sets.take(set_indices)
        rows = shingles.rows
        block_idx = block_ids.offsets[rows] + (
            (shingles.values >> 33).astype(np.int64) * num_blocks[rows] >> 31
        )
        block_sizes = np.bincount(block_idx, minlength=len(block_ids.values))
        prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles.values))
        ends = np.cumsum(block_sizes)
        parity = prefix_xor[ends] ^ prefix_xor[ends - block_sizes]

        order = np.argsort(
            block_ids.rows << 32 | (np.iinfo(np.uint32).max - block_sizes),
            kind="stable",
        )
        num_keys = np.maximum(
            max_diff + 1,
            block_ids.sums(block_sizes > 0).astype(np.int64) if all_filled else 0,
        )
        selected = order[concat_ranges(block_ids.offsets[:-1], num_keys)]
        return Blocks(
            Ragged.of_sizes(
                parity[selected] ^ mix64(block_ids.values[selected]), num_keys
            ),
            set_indices,
            bands,
            max_diff,
        )


def build_bit_sketches(sets: Ragged) -> np.ndarray:
    """Build equal-length sketches, one row of 64-bit words per set, in which each shingle flips one bit."""
    num_words = _BITS_PER_SHINGLE * len(sets.values) // (64 * len(sets)) + 1
    sketches = np.zeros(len(sets) * num_words, np.uint64)
    word_idx = sets.rows * num_words + ((sets.values >> 6) % num_words).astype(np.int64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(len(sets), num_words)


def find_similar_sets(
    sets: Ragged,
    sketches: np.ndarray,
    probe: int,
    candidates: np.ndarray,
    threshold: Threshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``candidates`` that are similar to ``probe``, and their exact Jaccard similarities."""
    probe_set, sizes = sets[probe], sets.sizes
    hamming = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
        axis=1, dtype=np.int64
    )
    candidates = candidates[
        threshold.allows(hamming, len(probe_set) + sizes[candidates])
    ]
    if not len(candidates):
        return candidates, np.empty(0)
    candidate_sets = sets.take(candidates)
    overlap = candidate_sets.sums(
        probe_set.take(np.searchsorted(probe_set, candidate_sets.values), mode="clip")
        == candidate_sets.values
    ).astype(np.int64)
    size_sum = len(probe_set) + sizes[candidates]
    is_similar = threshold.allows(size_sum - 2 * overlap, size_sum)
    return candidates[is_similar], (overlap / (size_sum - overlap))[is_similar]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest ``b >= _MIN_BAND`` such that ``size <= 2 ** b``."""
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)
