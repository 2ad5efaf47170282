"""Assign source blocks to the slots of a data mix. Each output shard computes its slots independently from the seed."""

from dataclasses import dataclass

import numpy as np

from tapeloom.llm.batches import Columns, mix64, expand_run_lengths

FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    caps = max_epochs * sizes.astype(float)
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the value is in range.
    """
    half_bits = (np.frexp(sizes - 1)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        mask = (1 << shift) - 1
        high = values[pending] >> shift
        low = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            high, low = low, high ^ (
                mix64(mix64(keys[pending] + round_index) ^ low) & mask
            )
        values[pending] = high << shift | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class MixSchedule:
    """A schedule that samples ``quotas[i]`` words from source ``i``, which contains ``sizes[i]`` words."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """Number of blocks drawn per source: all blocks for each full epoch, plus enough to cover the remainder."""
        full_epochs, remaining_words = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self._blocks(self.sizes) + self._blocks(remaining_words)

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> Columns:
        """Return the source, epoch, block and number of ``words`` to read for each slot in a shard."""
        block_offsets, counts = self._source_counts(shard)
        source_index, position = expand_run_lengths(counts)
        source_size = self.sizes[source_index]
        epoch, draw_index = np.divmod(
            block_offsets[source_index] + position, self._blocks(source_size)
        )

        # Keep a source's partial block last in each epoch, so any slot's word offset can be computed without a scan.
        block = draw_index.copy()
        n_full_blocks = source_size // self.block_words
        is_full = draw_index < n_full_blocks
        keys = mix64(mix64(mix64(source_index) + self.seed) + epoch.astype(np.uint64))
        block[is_full] = permute(
            draw_index[is_full], n_full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(self.quotas[source_index] - epoch * source_size, source_size)
            - draw_index * self.block_words
        )
        return {
            "shard": np.full(len(source_index), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(
                len(source_index)
            ),
            "source_index": source_index,
            "epoch": epoch,
            "block": block,
            "words": np.minimum(remaining_words, self.block_words),
        }

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined and for this shard.

        The shard range is bisected until only this shard remains. Each split is seeded by its range, so all shards
        compute the same split without coordination and the counts sum to exactly ``draws``.
        """
        start, end = 0, self.shards
        block_offsets = np.zeros_like(self.sizes)
        counts = self.draws
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _sample_capped_multinomial(
                rng, counts, (middle - start) * self.shard_blocks
            )
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                block_offsets = block_offsets + left_counts
                counts = counts - left_counts
        return block_offsets, counts


def _sample_capped_multinomial(
    rng: np.random.Generator, capacities: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample multinomial counts proportional to ``capacities``, resampling draws that exceed a source's capacity."""
    counts = np.zeros_like(capacities)
    while remaining_samples := n_samples - counts.sum():
        remaining_capacity = capacities - counts
        counts += np.minimum(
            rng.multinomial(
                remaining_samples, remaining_capacity / remaining_capacity.sum()
            ),
            remaining_capacity,
        )
    return counts
