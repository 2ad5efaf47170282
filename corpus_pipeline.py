"""Build a sharded training mix from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the data directory containing the labels and benchmark.
Null and empty texts pass the three filters but are dropped during mixing because they have no words. Nulls in other
columns and extra columns are passed through, and an empty input produces an empty result at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.decontamination import drop_contaminated
from tapeloom.llm.jaccard import drop_near_duplicates
from tapeloom.llm.queries import (
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    plan_standard_mix,
    fit_standard_toxicity_model,
)
from tapeloom.llm.sharding import assign_shards
from tapeloom.llm.toxicity import drop_toxic
from tapeloom.sources.scratch import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_standard_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document per cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source is within half a document of its target share."""
    return plan_standard_mix(docs).documents(balanced=True)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot using a Hilbert curve over source, language and length."""
    return assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping each output as Parquet until the next stage completes."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, name, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
