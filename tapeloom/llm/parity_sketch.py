"""Parity sketches of shingle sets, vectorized over many sets within a task.

Each shingle toggles the sketch bit indexed by its hash. Shingles shared by two sets toggle the same bits, so at any
sketch width the Hamming distance between two sketches is at most the size of the sets' symmetric difference.

Sketches are joined at the full hash width, where unrelated sets have no bits in common. They are split into more
segments than the maximum distance for a match, so matching sets agree on at least one whole segment. Before exact
verification, sketches folded to a few bits per shingle filter out candidate pairs with little other overlap.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tapeloom.llm.batches import (
    lengths_to_offsets,
    hash_words,
    mix64,
    expand_run_lengths,
)

# Maximum set size of each band. A candidate pair is generated in the band of its smaller set.
BAND_LIMITS = np.unique(np.floor(1.5 ** np.arange(56)).astype(np.int64))

# Using more segments than the pigeonhole principle requires lets each set drop its most frequent ones from the join.
SEGMENT_SURPLUS = 1.25

FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SegmentSketches:
    """One sketch per set (``owner``) and ``band``: ``counts`` segment ``hashes``, of which ``spare`` can be dropped."""

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit values stored in one flat array, with each set sorted in ascending order."""

    values: np.ndarray
    sizes: np.ndarray

    def digests(self) -> np.ndarray:
        """Return two hashes per set. Barring collisions, both match if and only if the sets are equal."""
        return np.column_stack(
            [
                _xor_runs(values, self.sizes)
                for values in (self.values, mix64(self.values))
            ]
        )

    def segments(self, threshold: Fraction) -> SegmentSketches:
        """Build each set's segmented sketch for every band in which it could match a non-identical set."""
        numerator, denominator = threshold.as_integer_ratio()
        min_band = np.searchsorted(
            BAND_LIMITS, -(-self.sizes * numerator // denominator)
        )
        set_idx, band_offset = expand_run_lengths(
            np.searchsorted(BAND_LIMITS, self.sizes) - min_band + 1
        )
        band = min_band[set_idx] + band_offset
        max_distance = (
            np.minimum(self.sizes[set_idx], BAND_LIMITS[band])
            * (denominator - numerator)
            // numerator
        )
        set_idx, band, max_distance = (
            values[max_distance > 0] for values in (set_idx, band, max_distance)
        )
        num_segments = (
            SEGMENT_SURPLUS
            * (BAND_LIMITS[band] * (denominator - numerator) // numerator)
        ).astype(np.int64) + 3

        sketch_idx, position = expand_run_lengths(self.sizes[set_idx])
        bit_positions = self.values[
            lengths_to_offsets(self.sizes)[set_idx][sketch_idx] + position
        ]
        global_segment_idx = lengths_to_offsets(num_segments)[sketch_idx] + (
            (bit_positions >> 33).astype(np.int64) * num_segments[sketch_idx] >> 31
        )
        # Encode each segment as the XOR of the positions of its set bits.
        segment_hashes = _xor_runs(
            bit_positions, np.bincount(global_segment_idx, minlength=num_segments.sum())
        )
        sketch_idx, segment_idx = expand_run_lengths(num_segments)
        return SegmentSketches(
            set_idx,
            band,
            num_segments - max_distance - 1,
            num_segments,
            segment_hashes ^ mix64(band[sketch_idx] << 32 | segment_idx),
        )

    def folded_sketches(self) -> np.ndarray:
        """Return the sketches folded to a common width, as one row of 64-bit words per set."""
        width = FOLDED_BITS_PER_SHINGLE * int(self.sizes.mean()) // 64 + 1
        set_idx, _ = expand_run_lengths(self.sizes)
        return self._flip(set_idx, (self.values % (64 * width)).astype(np.int64), width)

    def bitmaps(self) -> np.ndarray:
        """Return one row of 64-bit words per set, with a dedicated bit for each value found in multiple sets."""
        _, value_idx, frequencies = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        set_idx, _ = expand_run_lengths(self.sizes)
        is_shared = frequencies > 1
        value_mask = is_shared[value_idx]
        return self._flip(
            set_idx[value_mask],
            (np.cumsum(is_shared) - 1)[value_idx[value_mask]],
            is_shared.sum() // 64 + 1,
        )

    def _flip(self, rows: np.ndarray, bits: np.ndarray, width: int) -> np.ndarray:
        words = np.zeros(len(self.sizes) * width, np.uint64)
        np.bitwise_xor.at(
            words,
            rows * width + bits // 64,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        return words.reshape(-1, width)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct shingles of ``shingle_words`` words. A shorter text yields one, or none if empty."""
    words = hash_words(texts)
    word_counts = words.counts
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, position = expand_run_lengths(shingle_counts)
    shingles = words.span_hashes(
        words.bounds[text_idx] + position,
        np.minimum(word_counts, shingle_words)[text_idx],
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (position == 0) | (shingles != np.roll(shingles, 1))
    return ShingleSets(
        shingles[is_first_occurrence],
        np.bincount(text_idx[is_first_occurrence], minlength=len(word_counts)),
    )


def count_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)


def _xor_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prefix_xor = np.concatenate(
        (np.zeros(1, np.uint64), np.bitwise_xor.accumulate(values))
    )[lengths_to_offsets(lengths)]
    return prefix_xor[1:] ^ prefix_xor[:-1]
