"""Toxicity scoring with class-conditional Kneser-Ney language models.

A text's toxic and ordinary log-likelihoods are normalised by length, and a logistic function maps their difference to
a score. The models are fitted on at most ``sample_bytes`` of labelled text per class, which bounds the data collected
to the driver and sent to executors. Scoring uses only the text, does not truncate it, and requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    least,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
)

from tapeloom.llm.batches import Columns, hash_words, map_text_batches, text_slices
from tapeloom.llm.corpus import DOC_KEY_COLUMNS, select_with_key
from tapeloom.llm.kneser_ney import ClassLanguageModels, estimate_class_models
from tapeloom.llm.minimise import minimise
from tapeloom.operators.skew import join_salted
from tapeloom.sources.scratch import materialize, scratch_scope

SAMPLE_BYTES = 24 * 2**20

# Per-row overhead added to the text size, so the sample's byte budget also bounds its row count.
ROW_BYTES = 128

# Bigrams below this count are too rare to show a significant difference between the classes.
MIN_PAIR_COUNT = 6

# Longer texts are downweighted to this many tokens, so their language or topic is not mistaken for a class signal.
FULL_TOKENS = 300

_L2_PENALTY = 0.01
_TOKENS_DDL = (
    "toxic int, earlier int, previous long, word long, beginning long, share double"
)
_LIKELIHOODS_DDL = "ordinary double, toxic double"


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated classifier that scores texts as ``sigmoid(slope * asinh(difference / scale) + intercept)``."""

    classes: ClassLanguageModels | None
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = -np.inf

    def log_likelihoods(self, text: str | Column) -> Column:
        """Return a struct of the mean ``ordinary`` and ``toxic`` log-likelihoods per token."""
        models = self.classes
        if models is None:
            return struct(lit(0.0).alias("ordinary"), lit(0.0).alias("toxic"))

        def evaluate(texts: pa.Array) -> pa.Array:
            chunks = [
                models.mean_log_likelihoods(hash_words(texts[rows], plain=True))
                for rows in text_slices(texts)
            ]
            return pa.StructArray.from_arrays(
                list(np.concatenate(chunks).T), ["ordinary", "toxic"]
            )

        return arrow_udf(evaluate, _LIKELIHOODS_DDL)(text)

    def score(self, likelihoods: Column) -> Column:
        scaled_log_ratio = asinh(
            (likelihoods["toxic"] - likelihoods["ordinary"]) / self.scale
        )
        return 1 / (1 + exp(-(self.slope * scaled_log_ratio + self.intercept)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids and labels are ignored. Identical texts are deduplicated and treated as toxic if any copy is labelled
    toxic. If either class has no examples, as with empty input, the model scores every text as 0.
    """
    with scratch_scope():
        examples = materialize(
            _sample_training_examples(docs, labels, sample_bytes), "examples"
        )
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel(None)
        model = ToxicityModel(_fit_class_models(examples))
        scored = examples.select(
            "text_key",
            "toxic",
            "weight",
            model.log_likelihoods("text").alias("per_token"),
        )
        log_ratio = (col("per_token.toxic") - col("per_token.ordinary")).alias(
            "difference"
        )
        table = (
            scored.select("text_key", "toxic", "weight", log_ratio)
            .toArrow()
            .sort_by("text_key")
        )
    calibration_params = _calibrate(
        *(table[name].to_numpy() for name in ("difference", "toxic", "weight"))
    )
    return ToxicityModel(model.classes, *calibration_params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and both per-token log-likelihoods.

    Null text is scored as empty, using only the end-of-text token. Duplicate rows each get the same score, other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", model.log_likelihoods("text").alias("per_token")
    ).select(
        "doc_id",
        model.score(col("per_token")).alias("score"),
        col("per_token.toxic").alias("toxic_log_likelihood"),
        col("per_token.ordinary").alias("ordinary_log_likelihood"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score(model.log_likelihoods("text")) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample up to ``sample_bytes`` per class in ascending hash order, with the inverse sampling rate as ``weight``."""
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    doc_sizes = materialize(
        select_with_key(docs, "doc_id", row_size.alias("bytes")).where(
            col("bytes") <= sample_bytes
        ),
        "sizes",
    )
    # Bucket hashes on a log scale: about 2,000 buckets give a fine-grained sampling cutoff at any corpus size.
    hash_bucket = floor(32 * log2(shiftrightunsigned("text_key", 1) + 1.0))
    labelled = materialize(
        join_salted(doc_sizes, doc_labels, "doc_id", spread="text_key")
        .groupBy("text_key", "bytes")
        .agg(F.min("doc_key").alias("doc_key"), F.max("toxic").alias("toxic"))
        .withColumn("lot", hash_bucket),
        "labelled",
    )
    class_window = Window.partitionBy("toxic")
    sampled_buckets = (
        labelled.groupBy("toxic", "lot")
        .agg(F.sum("bytes").alias("bytes"), count("*").alias("rows"))
        .withColumn("class_rows", F.sum("rows").over(class_window))
        .withColumn("bytes", F.sum("bytes").over(class_window.orderBy("lot")))
        .where(col("bytes") <= sample_bytes)
        .select(
            "toxic",
            "lot",
            (col("class_rows") / F.sum("rows").over(class_window)).alias("weight"),
        )
    )
    sampled = labelled.join(broadcast(sampled_buckets), ["toxic", "lot"]).select(
        *DOC_KEY_COLUMNS, "toxic", "weight"
    )
    return (
        select_with_key(docs, "text")
        .join(broadcast(sampled), DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )


def _fit_class_models(examples: DataFrame) -> ClassLanguageModels:
    """Fit per-class models from the continuation counts (distinct preceding words) of each word and bigram."""
    tokens = map_text_batches(examples, _tokenize_batch, _TOKENS_DDL)

    def aggregate_per_class(
        name: str, aggregate: Callable[[int], Column]
    ) -> list[Column]:
        return [aggregate(label).alias(f"{name}_{label}") for label in (0, 1)]

    bigram_columns = ("previous", "word", "beginning")
    trigrams = tokens.groupBy("toxic", "earlier", *bigram_columns).agg(
        F.max("share").alias("share")
    )
    weighted_counts = aggregate_per_class(
        "count",
        lambda label: F.sum(when(col("toxic") == label, col("share")).otherwise(0)),
    )
    bigrams = materialize(
        trigrams.groupBy(*bigram_columns).agg(*weighted_counts), "pairs"
    )
    continuation_counts = aggregate_per_class(
        "count", lambda label: F.sum(least(f"count_{label}", lit(1)))
    )
    unigrams = bigrams.groupBy("word", "beginning").agg(*continuation_counts)
    contexts = bigrams.groupBy("previous").agg(
        *aggregate_per_class("total", lambda label: F.sum(f"count_{label}"))
    )
    candidates = bigrams.where(col("count_0") + col("count_1") >= MIN_PAIR_COUNT).join(
        contexts, "previous"
    )
    return estimate_class_models(
        unigrams.toArrow().to_pandas().sort_values("word"),
        candidates.toArrow().to_pandas().sort_values(["previous", "word"]),
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Columns:
    tokens = hash_words(batch["text"], plain=True).with_ends()
    hashes = tokens.hashes.view(np.int64)
    lag_1 = np.roll(hashes, 1)
    lag_2 = np.roll(hashes, 2)
    lag_2[tokens.bounds[:-1]] = lag_1[tokens.bounds[:-1]]
    return {
        "toxic": np.repeat(batch["toxic"].to_numpy(), tokens.counts),
        "earlier": lag_2.astype(np.int32),
        "previous": lag_1,
        "word": hashes,
        "beginning": tokens.beginnings.view(np.int64),
        # Round weights up to multiples of 1/1024 so floating-point sums are exact in any order.
        "share": np.repeat(
            np.ceil(1024 * np.minimum(FULL_TOKENS / tokens.counts, 1)) / 1024,
            tokens.counts,
        ),
    }


def _calibrate(
    log_ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit ``(scale, slope, intercept)`` by Platt scaling. ``asinh`` keeps very short texts from dominating the fit."""
    scale = float(np.median(np.abs(log_ratios[labels == 1]))) or 1.0
    features = np.column_stack((np.arcsinh(log_ratios / scale), np.ones(len(labels))))
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    weights = weights / weights.mean()

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params
        value = (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _L2_PENALTY / 2 * params @ params
        )
        return (
            value,
            features.T @ (weights * ((1 + np.tanh(log_odds / 2)) / 2 - targets))
            + _L2_PENALTY * params,
        )

    return scale, *minimise(loss, np.zeros(2), tolerance=1e-9).tolist()
