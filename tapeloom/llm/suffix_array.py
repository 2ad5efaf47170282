"""Executor-side operations for a word-level sparse suffix array: sampling suffixes and matching sorted neighbours.

A window is any sequence of ``min_words`` consecutive words, and a head is an n-gram of half that length. The head with
the smallest hash in a window is its minimiser, and its position is the anchor. The minimiser depends only on the
window's words, so identical windows have the same anchor offset and only suffixes starting at an anchor are needed.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tapeloom.llm.batches import (
    Columns,
    Words,
    to_list_array,
    flatten_list_array,
    mix64,
    expand_run_lengths,
)


@dataclass(frozen=True)
class Anchors:
    """Minimiser positions, each shared by the windows starting ``least_shift`` to ``most_shift`` words before it."""

    owner: np.ndarray
    place: np.ndarray
    head: np.ndarray
    least_shift: np.ndarray
    most_shift: np.ndarray


@dataclass(frozen=True)
class WindowMatches:
    """Match flags and window hashes, indexed by suffix and shift.

    A window is ``shared`` if another text contains it, ``later`` if an earlier text does, and ``first`` if no earlier
    text does.
    """

    shared: np.ndarray
    later: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class SparseSuffixArray:
    min_words: int

    @property
    def head_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its head."""
        return self.min_words - self.head_words

    def anchors(self, words: Words) -> Anchors:
        """Return the minimisers of all windows in text order, breaking ties by leftmost position."""
        row_indices, offsets = expand_run_lengths(
            np.maximum(words.counts - self.min_words + 1, 0)
        )
        starts = words.bounds[row_indices] + offsets
        positions = np.arange(max(len(words.hashes) - self.head_words + 1, 0))
        heads = words.span_hashes(positions, self.head_words)
        rolling_min = heads >> 32 << 32 | positions.astype(np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        minimisers = rolling_min[starts].astype(np.uint32).astype(np.int64)
        first = np.flatnonzero(np.diff(minimisers, prepend=-1))
        last = np.flatnonzero(np.diff(minimisers, append=-1))
        anchor = minimisers[first]
        return Anchors(
            row_indices[first],
            anchor,
            heads[anchor],
            anchor - starts[last],
            anchor - starts[first],
        )

    def suffixes(
        self, words: Words, anchors: Anchors, anchor_indices: np.ndarray
    ) -> Columns:
        """Return the selected anchors with the left and right context their windows cover, nearest word first."""
        positions = anchors.place[anchor_indices]
        short_hashes = words.hashes.astype(np.int32)

        def gather_context(
            starts: np.ndarray, lengths: np.ndarray, direction: int
        ) -> pa.Array:
            suffix_indices, offsets = expand_run_lengths(lengths)
            return to_list_array(
                short_hashes[starts[suffix_indices] + direction * offsets], lengths
            )

        return {
            "place": positions - words.bounds[anchors.owner[anchor_indices]],
            "head": anchors.head[anchor_indices].view(np.int64),
            "right": gather_context(
                positions + self.head_words,
                self.reach - anchors.least_shift[anchor_indices],
                1,
            ),
            "left": gather_context(
                positions - 1, anchors.most_shift[anchor_indices], -1
            ),
        }

    def extend_matches(self, suffixes: pa.Table, texts: np.ndarray) -> WindowMatches:
        """Match suffixes sorted by ``group`` and ``right``; ``texts`` holds the rank of each suffix's source text.

        Adjacent suffixes with a long enough common prefix form a run, within which matches are extended to the left.
        """
        groups = suffixes["group"].to_numpy()
        (right, right_sizes), (left, left_sizes) = self._padded(
            suffixes["right"]
        ), self._padded(suffixes["left"])
        prefix_lengths = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(
            axis=1
        )
        lcp = np.concatenate(
            ([-1], np.where(groups[1:] == groups[:-1], prefix_lengths, -1))
        )

        shifts = np.arange(self.reach + 1)
        is_valid = (shifts <= left_sizes[:, None]) & (
            self.reach - shifts <= right_sizes[:, None]
        )
        left_hashes = _prefix_hashes(suffixes["head"].to_numpy(), left)
        is_shared, is_later = np.zeros((2, *is_valid.shape), bool)
        for shift in shifts:
            rows = np.flatnonzero(is_valid[:, shift])
            run_ids = np.cumsum(lcp < self.reach - shift)[rows]
            match_keys, match_ids = np.unique(
                mix64(run_ids) + left_hashes[rows, shift], return_inverse=True
            )
            min_rank = np.full(len(match_keys), len(texts))
            max_rank = np.zeros(len(match_keys), np.int64)
            np.minimum.at(min_rank, match_ids, texts[rows])
            np.maximum.at(max_rank, match_ids, texts[rows])
            is_shared[rows, shift] = (min_rank < max_rank)[match_ids]
            is_later[rows, shift] = min_rank[match_ids] < texts[rows]
        hashes = left_hashes + _prefix_hashes(np.zeros(len(right)), right)[:, ::-1]
        return WindowMatches(
            is_shared, is_later, is_valid & ~is_later, hashes.view(np.int64)
        )

    def _padded(self, lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        values, sizes = flatten_list_array(lists)
        padded = np.zeros((len(sizes), self.reach), np.int32)
        padded[np.arange(self.reach) < sizes[:, None]] = values
        return padded, sizes


def _prefix_hashes(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the seeded hash of every prefix of each row, starting with the empty prefix."""
    columns = accumulate(
        words.T.astype(np.uint64),
        lambda acc, word: mix64(acc + word),
        initial=mix64(seeds),
    )
    return np.column_stack(list(columns))
