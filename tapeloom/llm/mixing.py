"""Mix sources according to target weights, using fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples
multinomial source counts for its slots and maps each sample through that source's permutation of block indexes. Blocks
are then joined to slots by index. No step collects a whole source, so sources can be arbitrarily large.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tapeloom.llm.batches import lengths_to_offsets
from tapeloom.llm.corpus import DOC_KEY_COLUMNS, salted_join, select_with_key
from tapeloom.llm.mix_schedule import MixSchedule, allocate_capped_targets
from tapeloom.llm.words import split_on_whitespace
from tapeloom.operators.ordering import with_exclusive_prefix_sum
from tapeloom.sources.scratch import materialize

BLOCK_KEY_COLUMNS = ["source_index", "block"]
PLACEMENT_COLUMNS = [*DOC_KEY_COLUMNS, "source_index", "start"]


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: each document's ``start`` offset within its source, and the block assigned to each slot."""

    docs: DataFrame
    placements: DataFrame
    slots: DataFrame
    block_words: int

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``tokens`` and ``doc_ids``.

        Every block has ``block_words`` words, except a source's last block and the block that completes its target.
        """
        texts = select_with_key(self.docs, "text").dropDuplicates(DOC_KEY_COLUMNS)
        tokenized = (
            self.placements.join(texts, DOC_KEY_COLUMNS)
            .withColumn("tokens", split_on_whitespace("text"))
            .drop("text")
        )
        chunk = struct(
            "offset",
            "doc_id",
            F.slice("tokens", col("skipped") + 1, "length").alias("tokens"),
        )
        packed = (
            self._pieces(tokenized)
            .select(*BLOCK_KEY_COLUMNS, "source", chunk.alias("piece"))
            .groupBy(*BLOCK_KEY_COLUMNS)
            .agg(
                first("source").alias("source"),
                sort_array(collect_list("piece")).alias("pieces"),
            )
        )
        used_chunks = F.filter("pieces", lambda chunk: chunk["offset"] < col("words"))
        tokens = F.slice(flatten("pieces.tokens"), 1, col("words").cast("int"))
        return self.slots.join(packed, BLOCK_KEY_COLUMNS).select(
            "shard",
            "slot",
            "source",
            "epoch",
            tokens.alias("tokens"),
            used_chunks["doc_id"].alias("doc_ids"),
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and words ``taken`` across all epochs."""
        words_used = greatest(least("length", col("words") - col("offset")), lit(0))
        doc_usage = (
            self._drawn_pieces()
            .groupBy(*PLACEMENT_COLUMNS)
            .agg(F.sum(words_used).alias("taken"))
        )
        return self.placements.join(doc_usage, PLACEMENT_COLUMNS, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self, balanced: bool = False) -> DataFrame:
        """Return the mix as whole input rows, emitting a document each time its middle word is sampled.

        This meets the targets in expectation. If ``balanced``, last-epoch documents are dropped from sources over
        their target and added to sources under it, so that each ends within half a document of its target.
        Duplicate rows are sampled together, as one document with the first row's offset and their combined size.
        """
        join_keys = [*DOC_KEY_COLUMNS, "source_key"]
        source_key = xxhash64("source").alias("source_key")
        draw_counts = (
            _balance_draw_counts(self._document_draws())
            if balanced
            else self._document_draws()
        )
        repeat_counts = draw_counts.where("count > 0").select(
            *DOC_KEY_COLUMNS, source_key, "count"
        )
        sampled = salted_join(
            select_with_key(self.docs, source_key, struct("*").alias("row")),
            repeat_counts,
            "inner",
            join_keys,
        )
        return sampled.select("row", explode(sequence(lit(1), "count"))).select("row.*")

    def _document_draws(self) -> DataFrame:
        """Return each distinct non-empty document with a ``count`` of how often its middle word is sampled."""
        midpoint = floor(col("size") / 2) - col("skipped")
        is_sampled = midpoint.between(
            0, least("length", col("words") - col("offset")) - 1
        )
        return (
            self.placements.where("size > 0")
            .groupBy(
                *DOC_KEY_COLUMNS,
                "source",
                "source_index",
                "source_start",
                "source_size",
                "target",
            )
            .agg(F.min("start").alias("start"), F.sum("size").alias("size"))
            .join(
                self._drawn_pieces()
                .where(is_sampled)
                .groupBy(*PLACEMENT_COLUMNS)
                .count(),
                PLACEMENT_COLUMNS,
                "left",
            )
            .fillna({"count": 0})
        )

    def _drawn_pieces(self) -> DataFrame:
        return self.slots.join(self._pieces(self.placements), BLOCK_KEY_COLUMNS)

    def _pieces(self, placements: DataFrame) -> DataFrame:
        """Chunk documents by block: ``length`` words at block ``offset``, after ``skipped`` words of the document."""
        block_size = self.block_words
        block_ids = expr(
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        block_start = col("block") * block_size
        chunk_start = greatest("start", block_start)
        chunk_end = least(col("start") + col("size"), block_start + block_size)
        chunk_columns = {
            "offset": chunk_start - block_start,
            "skipped": chunk_start - col("start"),
            "length": chunk_end - chunk_start,
        }
        chunks = placements.where("size > 0").withColumn("block", explode(block_ids))
        return chunks.withColumns(
            {name: value.cast("int") for name, value in chunk_columns.items()}
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated across ``source`` values by weight.

    Each target is capped at ``max_epochs`` times its source's size and is met to the nearest word. A block is
    repeated only after its whole source has been used. The plan is deterministic for the given rows and seed.

    The null source takes the weight keyed by ``None``. A source without a weight is never sampled, and has a null size
    and a target of 0. Null and empty texts have size 0 and are never sampled. Duplicate rows and rows with a null id
    are treated like any other. An empty table produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = size(split_on_whitespace("text")).cast("long")
    doc_sizes = materialize(
        select_with_key(docs, "doc_id", "source", word_count.alias("size")), "sizes"
    )
    source_lookup = _create_source_table(
        spark,
        source_index=np.arange(len(weights)),
        listed=pa.array(list(weights), pa.string()),
    )
    indexed = doc_sizes.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("listed")), "left"
    ).drop("listed")
    indexed = indexed.fillna({"source_index": len(weights)})

    totals = dict(indexed.groupBy("source_index").agg(F.sum("size")).collect())
    source_sizes = np.array(
        [totals.get(index, 0) for index in range(len(weights))], np.int64
    )
    targets = allocate_capped_targets(
        source_sizes,
        np.array([*weights.values()], float),
        budget * sum(totals.values()),
        max_epochs,
    )
    allocations = _create_source_table(
        spark,
        source_index=np.arange(len(weights) + 1),
        source_start=lengths_to_offsets(source_sizes),
        source_size=pa.array([*source_sizes, None], pa.int64()),
        target=np.append(targets, 0.0),
    )

    hashed = indexed.withColumn("lot", xxhash64(*DOC_KEY_COLUMNS, lit(seed)))
    placements = (
        with_exclusive_prefix_sum(
            hashed, ["source_index", "lot", *DOC_KEY_COLUMNS], "size", "start"
        )
        .join(broadcast(allocations), "source_index")
        .withColumn("start", col("start") - col("source_start"))
    )
    schedule = MixSchedule(
        source_sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    return MixPlan(docs, placements, _assign_slots(spark, schedule), block_words)


def _balance_draw_counts(draw_counts: DataFrame) -> DataFrame:
    """Adjust counts to meet the targets by taking each source's documents round-robin, most sampled first."""
    prioritized = draw_counts.withColumn("turn", -col("count"))
    with_offsets = with_exclusive_prefix_sum(
        prioritized, ["source_index", "turn", "start"], "size", "ahead"
    )
    remaining_words = "bigint(rint(target)) - (ahead - source_start + size div 2)"
    return with_offsets.withColumn(
        "count", expr(f"({remaining_words} + source_size - 1) div source_size")
    )


def _create_source_table(
    spark: SparkSession, **columns: np.ndarray | pa.Array
) -> DataFrame:
    """Create a table with one row per weighted source. The caller holds these in memory, so it is safe to broadcast."""
    return spark.createDataFrame(pa.table(columns))


def _assign_slots(spark: SparkSession, schedule: MixSchedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(schedule.slots(shard))
                for shard in batch["id"].to_pylist()
            )

    # Materialize the slots, or the optimizer would estimate their size from the few shard ids and broadcast them.
    ddl = "shard long, slot long, source_index long, epoch long, block long, words long"
    return materialize(
        spark.range(schedule.shards).mapInArrow(generate_slots, ddl), "slots"
    )
