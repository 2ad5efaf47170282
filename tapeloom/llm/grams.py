"""Exact token n-gram counts for a corpus.

An n-gram of level ``k`` has ``k + 1`` tokens. Its ``name`` is a hash of two n-grams from the previous level: its
context, which drops the last token, and its suffix, which drops the first. The only context for the first token of a
text is the end-of-text marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from tapeloom.llm.batches import (
    Words,
    to_list_array,
    flatten_list_array,
    hash_words,
    mix64,
    expand_run_lengths,
    slice_batches,
)
from tapeloom.settings import BROADCAST_BYTES

# Approximate n-grams per map-side aggregation chunk and per shuffle bucket. Partial counts are shuffled as arrays.
NGRAMS_PER_CHUNK = 2**21
NGRAMS_PER_BUCKET = 2**17

# Must be odd so that the multiplication loses no bits of the context hash.
_CONTEXT_HASH_MULTIPLIER = 0x5851F42D4C957F2D

# The six hash bits at each of these offsets select one bit to set in the hash's Bloom filter cell.
_BIT_OFFSETS = (40, 46, 52, 58)
_BIT_PAIR_MASKS = np.bitwise_or.outer(1 << np.arange(64), 1 << np.arange(64)).ravel()

# Hashes are probed in blocks that fit in the CPU cache.
_HASHES_PER_BLOCK = 2**14


@dataclass(frozen=True)
class NameFilter:
    """A Bloom filter small enough to broadcast. It has no false negatives; false positives increase as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "NameFilter":
        """Build a filter from the ``name`` column of a materialized table."""
        max_cells = min(df.count() // 2, BROADCAST_BYTES.get(df.sparkSession) // 16)
        cells = np.zeros(2 ** (max_cells // 2).bit_length(), np.int64)
        bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(name, {offset}) & 63))"
                for offset in _BIT_OFFSETS
            )
        )
        cell = col("name").bitwiseAND(len(cells) - 1).cast("int").alias("cell")
        for batch in (
            df.groupBy(cell).agg(bit_or(bits).alias("bits")).toArrow().to_batches()
        ):
            cells[batch["cell"].to_numpy()] = batch["bits"].to_numpy()
        return cls(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        matches = []
        for block in np.array_split(
            hashes.ravel(), hashes.size // _HASHES_PER_BLOCK + 1
        ):
            bits = _BIT_PAIR_MASKS.take(block >> 40 & 4095) | _BIT_PAIR_MASKS.take(
                block >> 52 & 4095
            )
            matches.append(
                self.cells.take(block & (len(self.cells) - 1)) & bits == bits
            )
        return np.concatenate(matches).reshape(hashes.shape)


def hash_ngrams(tokens: Words, level: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token, with one row per level from 0 through ``level``.

    N-grams that extend into the previous text are also hashed, but never counted.
    """
    hashes = np.empty((level + 1, len(tokens.hashes)), np.int64)
    hashes[0] = tokens.hashes.view(np.int64)
    for prev_level in range(level):
        hashes[prev_level + 1] = _combine_hashes(
            np.roll(hashes[prev_level], 1), hashes[prev_level]
        )
    return hashes


def count_ngrams(
    texts: DataFrame, level: int, prev_ngrams: DataFrame, n_tokens: int, min_count: int
) -> DataFrame:
    """Return ``name``, ``context``, ``suffix`` and ``count`` for a level's n-grams seen at least ``min_count`` times.

    ``prev_ngrams`` is the materialized result for the previous level. An n-gram cannot occur more often than its
    context or its suffix, so it can be pruned before counting if either is missing from that table.
    """
    bloom = NameFilter.of(prev_ngrams)
    n_buckets = n_tokens // NGRAMS_PER_BUCKET + 1

    def find_candidates(batch: pa.RecordBatch) -> np.ndarray:
        tokens = hash_words(batch["text"]).with_ends()
        hashes = hash_ngrams(tokens, level - 1)[-1]
        in_filter = bloom.passes(hashes)
        ends = np.flatnonzero(
            in_filter
            & np.roll(in_filter, 1)
            & (expand_run_lengths(tokens.counts)[1] >= level - 1)
        )
        return np.stack([hashes[ends - 1], hashes[ends]])

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, suffixes in _iter_chunks(
            map(find_candidates, slice_batches(batches))
        ):
            sums = _sum_ngram_counts(
                contexts, suffixes, np.ones(len(contexts), np.int32)
            )
            bucket_ids, sizes = np.unique(
                (sums.pop("name") >> 32) * n_buckets >> 32, return_counts=True
            )
            yield pa.record_batch(
                {"bucket": bucket_ids}
                | {key: to_list_array(values, sizes) for key, values in sums.items()}
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        contexts, suffixes, counts = (
            flatten_list_array(bucket[key])[0] for key in ("context", "suffix", "count")
        )
        sums = _sum_ngram_counts(contexts, suffixes, counts.astype(np.int64))
        return pa.table(sums).filter(sums["count"] >= min_count)

    partials = texts.mapInArrow(
        pre_aggregate,
        "bucket long, context array<long>, suffix array<long>, count array<int>",
    )
    return partials.groupBy("bucket").applyInArrow(
        merge_counts, "name long, context long, suffix long, count long"
    )


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(contexts * _CONTEXT_HASH_MULTIPLIER + suffixes).view(np.int64)


def _iter_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += array.shape[1]
        if size >= NGRAMS_PER_CHUNK:
            chunk, buffer, size = np.hstack(buffer), [], 0
            yield chunk
    if size:
        yield np.hstack(buffer)


def _sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each distinct n-gram with its total count, sorted by hash."""
    hashes = _combine_hashes(contexts, suffixes)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sums = np.add.reduceat(counts[order], starts, dtype=counts.dtype)
    first_idx = order[starts]
    return {
        "name": hashes[starts],
        "context": contexts[first_idx],
        "suffix": suffixes[first_idx],
        "count": sums,
    }
