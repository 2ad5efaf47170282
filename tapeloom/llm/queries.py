"""Queries that run each corpus operator on a data directory with production settings and return per-row reports."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tapeloom.llm.corpus import in_fold, read_corpus_table
from tapeloom.llm.decontamination import find_contamination
from tapeloom.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generate_training_pages,
)
from tapeloom.llm.jaccard import jaccard_join
from tapeloom.llm.language_model import fit_language_model, score_texts
from tapeloom.llm.license_templates import BASE_PHRASES
from tapeloom.llm.licenses import scan_licenses
from tapeloom.llm.mixing import MixPlan, mix_sources
from tapeloom.llm.neighbours import build_index
from tapeloom.llm.repeats import find_repeated_passages
from tapeloom.llm.sharding import assign_shards
from tapeloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# The fold (one fifth of the documents) held out from each model's training data.
TOXICITY_HOLDOUT_FOLD = 0
LANGUAGE_HOLDOUT_FOLD = 1

# Use every 20th vector as a query and retrieve its 20 nearest neighbours.
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

NUM_SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
RECORD_OVERHEAD_BYTES = 16

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
MAX_SOURCES = 1_000_000


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix by cycling ``SOURCE_WEIGHTS`` over the sources in code-point order, nulls last.

    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = [source for (source,) in sorted_sources.limit(MAX_SOURCES + 1).collect()]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix lists the weights of at most {MAX_SOURCES} sources; group them first."
        )
    return mix_sources(
        docs, dict(zip(sources, cycle(SOURCE_WEIGHTS))), MIX_BUDGET, MIX_EPOCHS
    )


def fit_standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the holdout fold."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.where(~in_fold(TOXICITY_HOLDOUT_FOLD)))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_standard_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        in_fold(TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words shared with others, and its text with later occurrences removed."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (size("repeated_spans") > 0).alias("has_repeat"),
        _count_span_words("repeated_spans").alias("n_repeated_words"),
        _count_span_words("removed_spans").alias("n_removed_words"),
        "repeated_spans",
        "removed_spans",
        "text",
    )


def jaccard_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        fit_extractor(generate_training_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's approximate nearest neighbours by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors, NUM_NEIGHBOURS).search(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def language_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag and log10 probability under the full suffix tree and its root alone."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~in_fold(LANGUAGE_HOLDOUT_FOLD)))
    return score_texts(docs, model).select(
        "doc_id",
        in_fold(LANGUAGE_HOLDOUT_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licences and highest template coverage."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin([phrase.name for phrase in BASE_PHRASES]),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _concat_distinct(col("base.label")).alias("base_labels"),
        _concat_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def hilbert_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so ``grown_shard`` is always null."""
    text = coalesce("text", lit(""))
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return assign_shards(
        doc_metadata, SHARD_DIMENSIONS, NUM_SHARDS, ties=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams, and a digest of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _concat_distinct(texts: Column) -> Column:
    return array_join(sort_array(array_distinct(texts)), ",")


def _count_span_words(spans: str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
