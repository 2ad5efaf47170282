"""Detect and remove passages repeated across documents using a sparse suffix array.

Suffixes are sampled only at minimisers, about one word in fourteen. Those whose head (leading n-gram) occurs more than
once are sorted, adjacent suffixes are compared, and matches are extended in both directions. Exact duplicate texts are
handled separately up front. The suffixes of a hot head are salted into several groups, and only the first occurrence
of a window in each group is compared across groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeloom.llm.batches import (
    Columns,
    to_list_array,
    passthrough_columns,
    flatten_list_array,
    hash_words,
    map_text_batches,
    expand_run_lengths,
)
from tapeloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_DDL,
    salted_join,
    join_doc_results,
    filter_and_deduplicate,
    select_with_key,
    pack_rows,
)
from tapeloom.llm.suffix_array import SparseSuffixArray
from tapeloom.llm.words import SPACE_RANGES, remove_spans
from tapeloom.operators.skew import join_salted
from tapeloom.sources.scratch import materialize

MIN_WORDS = 50

# Approximate number of suffixes per sort group when a hot head is salted.
TARGET_GROUP_SIZE = 1024


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = TARGET_GROUP_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``repeated_spans``, ``removed_spans`` and ``text`` without the removed spans.

    A word is repeated if it is in a sequence of ``min_words`` words that also occurs in another document. It is
    removed if such a document has a smaller ``doc_id``, so the first occurrence is kept. Words are split on ASCII
    whitespace and compared with A-Z lowercased. Spans are zero-based, half-open word ranges ``[start, end)``.

    Null and empty texts, and those shorter than ``min_words``, are returned unchanged. Duplicate rows count as one
    document and each receives its result. Null ids rank last, and different texts with the same id are ranked by
    hash. Other columns are ignored, and empty input returns no rows.
    """
    with_spans = join_doc_results(
        select_with_key(docs, "doc_id", "text"),
        _find_repeated_spans(docs, min_words, group_size),
        "left",
    )
    return with_spans.select(
        "doc_id",
        *(
            coalesce(name, array()).alias(name)
            for name in ("repeated_spans", "removed_spans")
        ),
        remove_spans(col("text"), col("removed_spans"), SPACE_RANGES).alias("text"),
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``find_repeated_passages``."""
    with_spans = join_doc_results(
        pack_rows(docs),
        _find_repeated_spans(docs, min_words, TARGET_GROUP_SIZE).drop("repeated_spans"),
        "left",
    )
    deduplicated_text = remove_spans(
        col("row.text"), col("removed_spans"), SPACE_RANGES
    )
    return with_spans.select(
        col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")


def _find_repeated_spans(docs: DataFrame, min_words: int, group_size: int) -> DataFrame:
    """Return ``repeated_spans`` and ``removed_spans`` for documents with repeats, keyed by ``DOC_KEY_COLUMNS``."""
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    suffix_array = SparseSuffixArray(min_words)
    texts = select_with_key(docs, "text")
    index = _build_anchor_index(texts, suffix_array)
    duplicates = materialize(_find_exact_duplicates(index), "copies")
    flagged = salted_join(
        index, duplicates.select(*DOC_KEY_COLUMNS, "later"), "left"
    ).withColumn("keep", expr("later IS NOT TRUE"))
    anchors = flagged.where("keep").select(*DOC_KEY_COLUMNS, "heads").distinct()
    suffixes = _find_recurring_suffixes(
        filter_and_deduplicate(texts, flagged), anchors, suffix_array, group_size
    )
    matches = materialize(_find_neighbour_matches(suffixes, suffix_array), "matches")
    within_groups = matches.where("window IS NULL").drop("shared", "window")
    return _merge_spans(
        within_groups.unionByName(
            _match_across_groups(matches.where("window IS NOT NULL"))
        ).unionByName(duplicates)
    )


def _build_anchor_index(texts: DataFrame, suffix_array: SparseSuffixArray) -> DataFrame:
    """Return ``n_words`` and the anchor hashes (``heads``) for each row long enough to have an anchor."""

    def extract_heads(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"])
        anchors = suffix_array.anchors(words)
        heads = to_list_array(
            anchors.head, np.bincount(anchors.owner, minlength=len(batch))
        )
        return {
            **passthrough_columns(batch, *DOC_KEY_COLUMNS),
            "n_words": words.counts,
            "heads": heads,
        }

    index = map_text_batches(
        texts, extract_heads, f"{DOC_KEY_DDL}, n_words int, heads array<long>"
    )
    return materialize(index.where(size("heads") > 0), "heads")


def _find_exact_duplicates(index: DataFrame) -> DataFrame:
    """Return a full-text span for each document with a duplicated text, flagging all but the first as ``later``."""
    fingerprints = index.select(
        *DOC_KEY_COLUMNS, "n_words", array("text_key", xxhash64("heads")).alias("print")
    )
    groups = fingerprints.groupBy("print").agg(
        F.min("doc_key").alias("first"), F.max("doc_key").alias("last")
    )
    is_later = (col("doc_key") > col("first")).alias("later")
    duplicates = join_salted(
        fingerprints, groups.where("first < last"), "print", spread="doc_key"
    )
    return duplicates.select(
        *DOC_KEY_COLUMNS, lit(0).alias("start"), col("n_words").alias("end"), is_later
    ).distinct()


def _find_recurring_suffixes(
    texts: DataFrame, index: DataFrame, suffix_array: SparseSuffixArray, group_size: int
) -> DataFrame:
    """Return suffixes whose head occurs more than once, with the number of salt buckets (``groups``) for that head."""
    anchors = index.select(
        *DOC_KEY_COLUMNS, posexplode("heads").alias("anchor", "head")
    )
    recurring_heads = anchors.groupBy("head").count().where("count > 1")
    candidates = (
        join_salted(anchors, recurring_heads, "head", spread="text_key")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            flatten(
                collect_list(array("anchor", ceil(col("count") / group_size)))
            ).alias("wanted")
        )
    )

    def extract_suffixes(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"])
        batch_anchors = suffix_array.anchors(words)
        pairs, lengths = flatten_list_array(batch["wanted"])
        row_indices, _ = expand_run_lengths(lengths // 2)
        anchor_indices = np.searchsorted(batch_anchors.owner, row_indices) + pairs[::2]
        return {
            **passthrough_columns(batch, *DOC_KEY_COLUMNS, rows=row_indices),
            "groups": pairs[1::2],
            **suffix_array.suffixes(words, batch_anchors, anchor_indices),
        }

    ddl = f"{DOC_KEY_DDL}, groups long, place int, head long, right array<int>, left array<int>"
    return map_text_batches(
        texts.join(candidates, DOC_KEY_COLUMNS), extract_suffixes, ddl
    )


def _find_neighbour_matches(
    suffixes: DataFrame, suffix_array: SparseSuffixArray
) -> DataFrame:
    """Return each suffix's spans shared with another text in its group, split into first and ``later`` occurrences.

    For heads salted into several groups, also emit each group's first occurrences with their ``window`` hashes.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            yield from _match_groups(table, suffix_array)

    group_key = xxhash64(
        "head", pmod(xxhash64(*DOC_KEY_COLUMNS, "place"), col("groups"))
    )
    sorted_suffixes = (
        suffixes.withColumn("group", group_key)
        .repartition("group")
        .sortWithinPartitions("group", "right")
    )
    return sorted_suffixes.mapInArrow(
        match_partition,
        f"{DOC_KEY_DDL}, start int, end int, shared boolean, later boolean, window long",
    )


def _match_groups(
    suffixes: pa.Table, suffix_array: SparseSuffixArray
) -> Iterator[pa.RecordBatch]:
    keys = np.column_stack([suffixes[name].to_numpy() for name in DOC_KEY_COLUMNS])
    positions = suffixes["place"].to_numpy()
    windows = suffix_array.extend_matches(
        suffixes, texts=np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    )

    def build_spans(
        rows: np.ndarray, max_shift: np.ndarray, min_shift: np.ndarray, hashes: pa.Array
    ) -> pa.RecordBatch:
        bounds = np.array(
            [
                positions[rows] - max_shift,
                positions[rows] - min_shift + suffix_array.min_words,
            ],
            np.int32,
        )
        columns = [
            *keys[rows].T,
            *bounds,
            windows.shared[rows, max_shift],
            windows.later[rows, max_shift],
            hashes,
        ]
        return pa.record_batch(
            columns,
            names=[*DOC_KEY_COLUMNS, "start", "end", "shared", "later", "window"],
        )

    for mask in (windows.shared & windows.first, windows.later):
        rows = np.flatnonzero(mask.any(axis=1))
        max_shift, min_shift = suffix_array.reach - mask[rows, ::-1].argmax(
            axis=1
        ), mask[rows].argmax(axis=1)
        yield build_spans(rows, max_shift, min_shift, pa.nulls(len(rows), pa.int64()))
    rows, shift = np.nonzero(
        windows.first & (suffixes["groups"].to_numpy() > 1)[:, None]
    )
    yield build_spans(rows, shift, shift, pa.array(windows.hashes[rows, shift]))


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted suffixes so that no group is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        groups = table["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _match_across_groups(first_occurrences: DataFrame) -> DataFrame:
    """Return per-group first occurrences shared with another text, flagged ``later`` if an earlier text has them."""
    key = struct(*DOC_KEY_COLUMNS)
    is_repeated = bool_or("shared") | (F.min(key) < F.max(key))
    window_stats = first_occurrences.groupBy("window").agg(
        F.min(key).alias("first"), is_repeated.alias("is_repeated")
    )
    repeated = join_salted(
        first_occurrences,
        window_stats.where("is_repeated"),
        "window",
        spread="text_key",
    )
    return repeated.select(
        *DOC_KEY_COLUMNS, "start", "end", (key > col("first")).alias("later")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans: all into ``repeated_spans``, later occurrences into ``removed_spans``."""
    span_window = Window.partitionBy(*DOC_KEY_COLUMNS, "removed").orderBy(
        "start", "end"
    )
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def collect_spans(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("start", "end"))))

    return (
        matches.repartition(*DOC_KEY_COLUMNS)
        .withColumn("removed", explode(array_distinct(array(lit(False), "later"))))
        .withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(span_window))
        .groupBy(*DOC_KEY_COLUMNS, "removed", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_spans(~col("removed")).alias("repeated_spans"),
            collect_spans(col("removed")).alias("removed_spans"),
        )
    )
