"""Benchmark decontamination: find and remove benchmark passages in training text using only built-in functions.

A window is an n-gram of ``window_words`` normalised words from a benchmark item; a shorter item is a single window.
The window hashes are broadcast so that documents can be filtered without a shuffle, and only the candidate matches
are shuffled and compared with the windows word for word. If the hash set is too large to broadcast, a fixed-size
Bloom filter is broadcast instead. This adds a few false positives to the exact comparison, but no false negatives.

Documents and items whose text is null or has no words match nothing. An item without an id still flags words but is
not listed. Duplicate items count once; duplicate documents each get a result. Empty inputs produce no hits.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tapeloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    select_with_key,
    pack_rows,
)
from tapeloom.llm.words import (
    SEPARATOR_RANGES,
    count_normalized_words,
    split_normalized_words,
    remove_spans,
)
from tapeloom.operators.skew import fits_broadcast, join_salted
from tapeloom.sources.scratch import materialize

WINDOW_WORDS = 10

# Number of hash buckets for first words. Bounds the size of their broadcast regardless of benchmark size.
FIRST_WORD_BUCKETS = 2**17

# The Bloom filter has at most this many 64-bit cells. Each hash sets a few bits in a single cell.
FOLDED_CELLS = 2**21
BITS_PER_HASH = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and hit ``spans`` per row of ``docs``.

    Each span is a zero-based word range from ``start`` (inclusive) to ``end`` (exclusive).
    """
    word_counts = select_with_key(
        docs, "doc_id", count_normalized_words("text").alias("n_words")
    )
    return join_doc_results(
        word_counts, _find_hits(docs, benchmark, window_words), "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, preserving all columns."""
    contaminated_keys = _find_hits(docs, benchmark, window_words).select(
        *DOC_KEY_COLUMNS
    )
    return join_doc_results(pack_rows(docs), contaminated_keys, "anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, preserving all rows and columns."""
    with_spans = join_doc_results(
        pack_rows(docs),
        _find_hits(docs, benchmark, window_words).select(*DOC_KEY_COLUMNS, "spans"),
        "left",
    )
    cleaned_text = remove_spans(col("row.text"), col("spans"), SEPARATOR_RANGES)
    return with_spans.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        benchmark.select("item_id", split_normalized_words("text").alias("words"))
        .where(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the word offsets (``starts``) for each document and ``window`` that passes the hash filter.

    N-grams are hashed only at the lengths of windows that share their first word, so short items add little work.
    """
    prefixes = windows.select(
        _first_word_bucket(col("window")[0]).alias("opening"),
        size("window").alias("length"),
    )
    ngrams = (
        select_with_key(docs, split_normalized_words("text").alias("words"))
        .select(
            *DOC_KEY_COLUMNS, "words", posexplode_outer("words").alias("start", "word")
        )
        .join(
            broadcast(prefixes.distinct()),
            _first_word_bucket(col("word")) == col("opening"),
        )
        .select(
            *DOC_KEY_COLUMNS,
            "start",
            F.slice("words", col("start") + 1, "length").alias("window")
        )
    )
    return (
        _filter_by_window_hashes(ngrams, windows)
        .groupBy(*DOC_KEY_COLUMNS, "window")
        .agg(collect_set("start").alias("starts"))
    )


def _filter_by_window_hashes(ngrams: DataFrame, windows: DataFrame) -> DataFrame:
    """Semi-join ``ngrams`` against the broadcast window hashes, or against a Bloom filter if they do not fit."""
    window_hash = xxhash64("window")
    hashes = windows.select(window_hash.alias("hash"))
    if fits_broadcast(hashes):
        return ngrams.join(broadcast(hashes), window_hash == col("hash"), "semi")
    # shiftleft uses only the lowest six bits of the shift amount, so a different part of the hash selects each bit.
    shifts = (shiftrightunsigned(window_hash, 58 - 6 * i) for i in range(BITS_PER_HASH))
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    )
    cell = pmod(window_hash, FOLDED_CELLS)
    bits = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
    bloom = windows.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    return ngrams.join(
        broadcast(bloom),
        (cell == col("cell")) & (bits.bitwiseAND(col("bits")) == bits),
        "semi",
    )


def _first_word_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), FIRST_WORD_BUCKETS)


def _find_hits(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``n_hit``, ``item_ids`` and ``spans`` for each contaminated document, keyed by ``DOC_KEY_COLUMNS``."""
    windows = materialize(_build_benchmark_windows(benchmark, window_words), "windows")
    candidates = materialize(_find_candidates(docs, windows), "candidates")
    positions = flatten(
        transform("starts", lambda start: sequence(start, start + size("window") - 1))
    )
    return (
        join_salted(candidates, windows, "window", spread="doc_key")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            _collect_array_union(positions).alias("hit"),
            _collect_array_union(col("item_ids")).alias("item_ids"),
        )
        .select(
            *DOC_KEY_COLUMNS,
            size("hit").alias("n_hit"),
            "item_ids",
            _positions_to_spans(col("hit")).alias("spans")
        )
    )


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into half-open spans."""
    firsts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    lasts = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
