"""Detect licenses using n-gram matching and diagonal voting.

Document word n-grams are joined to template n-grams by hash. Hits are grouped by diagonal: the document position minus
the template offset. A verbatim notice falls on a single diagonal, while an inserted or deleted word shifts later hits
to an adjacent one, so nearby diagonals are merged into bands. A band is a match if enough of the template's words can
be aligned with the document in order.
"""

from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tapeloom.llm.corpus import DOC_KEY_COLUMNS, join_doc_results, select_with_key
from tapeloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tapeloom.llm.words import count_normalized_words, split_normalized_words

# Allow one word of drift between merged diagonals per this many template words, so short phrases must match exactly.
WORDS_PER_DRIFT = 5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each row of ``docs``.

    Each match has a word range from ``start`` (inclusive) to ``end`` (exclusive), the ``template``, its ``label``, and
    ``coverage``, the fraction of template words aligned. Case and ASCII punctuation are ignored. A template shorter
    than ``ngram_size`` words is a single n-gram. Null and empty texts have no words and no matches, duplicate rows
    each get the same result, other columns are ignored, and empty input returns no rows.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    bands = _merge_diagonals(_find_diagonal_matches(docs, template_ngrams), max_drift)
    align_udf = arrow_udf(
        _align_all, "start int, end int, words int"
    ).asNondeterministic()
    match_struct = struct("span.start", "span.end", "template", "label", "coverage")
    matches = (
        bands.where(F.size("pairs") / col("length") >= min_coverage)
        .withColumn("span", align_udf("pairs"))
        .withColumn("coverage", col("span.words") / col("length"))
        .where(col("coverage") >= min_coverage)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(match_struct)).alias("matches"))
    )
    result = join_doc_results(
        select_with_key(
            docs, "doc_id", count_normalized_words("text").alias("n_words")
        ),
        matches,
        "left",
    )
    return result.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one n-gram per template and ``offset``. Templates fit in driver memory, which bounds the broadcast."""
    return (
        spark.createDataFrame(
            list(templates), "template string, label string, text string"
        )
        .select("template", "label", split_normalized_words("text").alias("words"))
        .withColumn("length", F.size("words"))
        .where("length > 0")
        .withColumn(
            "offset",
            explode(sequence(lit(0), greatest(col("length") - ngram_size, lit(0)))),
        )
        .withColumn("gram", F.slice("words", col("offset") + 1, ngram_size))
        .drop("words")
    )


def _find_diagonal_matches(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return the word positions (``places``) covered by matching n-grams, per document, template and diagonal."""
    ngram_sizes = [
        size for (size,) in template_ngrams.select(F.size("gram")).distinct().collect()
    ] or [1]
    position = col("place")
    hashes = (
        xxhash64(*(get("words", position + i) for i in range(size)))
        for size in ngram_sizes
    )
    # Compare the words to rule out hash collisions. Avoid a plain equality, which Spark would use as a join key.
    words_match = array_contains(
        array(F.slice("words", position + 1, F.size("gram"))), col("gram")
    )
    covered_positions = sequence(position, position + F.size("gram") - 1)
    return (
        select_with_key(docs, split_normalized_words("text").alias("words"))
        .select(
            *DOC_KEY_COLUMNS, "words", posexplode_outer("words").alias("place", "word")
        )
        .withColumn("hash", explode(array(*hashes)))
        .join(
            broadcast(template_ngrams), (col("hash") == xxhash64("gram")) & words_match
        )
        .select(
            *DOC_KEY_COLUMNS,
            "template",
            "label",
            "length",
            (position - col("offset")).alias("diagonal"),
            covered_positions.alias("vote"),
        )
        .groupBy(*DOC_KEY_COLUMNS, "template", "label", "length", "diagonal")
        .agg(array_distinct(flatten(collect_set("vote"))).alias("places"))
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's (document position, template offset) ``pairs``."""
    diagonal_window = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy(
        "diagonal"
    )
    allowed_drift = least(floor(col("length") / WORDS_PER_DRIFT), lit(max_drift))
    is_band_start = (
        col("diagonal") - lag("diagonal").over(diagonal_window) > allowed_drift
    )
    pairs = transform(
        "places", lambda position: array(position, position - col("diagonal"))
    )
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*DOC_KEY_COLUMNS, "template", "label", "length", "band")
        .agg(flatten(collect_list(pairs)).alias("pairs"))
    )


def _align_all(bands: pa.Array) -> pa.Array:
    span_type = pa.struct([(name, pa.int32()) for name in ("start", "end", "words")])
    return pa.array([_align(pairs) for pairs in bands.to_pylist()], span_type)


def _align(pairs: list[list[int]]) -> tuple[int, int, int]:
    """Return the span and length of the longest subsequence increasing in document position and template offset."""
    tail_offsets: list[int] = []
    spans: list[tuple[int, int]] = []
    for position, offset in sorted(pairs, key=lambda pair: (pair[0], -pair[1])):
        length = bisect_left(tail_offsets, offset)
        if tail_offsets[length : length + 1] != [offset]:
            tail_offsets[length : length + 1] = [offset]
            spans[length : length + 1] = [
                (spans[length - 1][0] if length else position, position + 1)
            ]
    return *spans[-1], len(spans)
