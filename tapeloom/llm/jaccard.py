"""Exact Jaccard similarity self-join on word shingle sets, using parity sketches.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Within each size band, sketches are joined on matching segments. Prefix filtering drops each set's most frequent
   segments, so boilerplate alone rarely produces candidates. The pigeonhole principle guarantees no false negatives.
3. Sets that share a segment form a candidate group, keyed by their minimum node ID (the leader). Large groups are split
   into blocks and compared in tiles of bounded size: first by Hamming distance, then by exact intersection.
4. Each tile emits link counts and one spanning edge per set instead of all matching pairs. Connected components are
   computed from those edges.

Counting links requires every tile of a group. When only components are needed, one block is first compared with all
others, and then only the sets outside the largest component are compared with the rest. This deduplicates a large
cluster of near-duplicates at linear cost.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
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
    map_text_batches,
)
from tapeloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_DDL,
    NULL_ID_SENTINEL,
    salted_join,
    filter_and_deduplicate,
    select_with_key,
    pack_rows,
)
from tapeloom.llm.parity_sketch import ShingleSets, count_bits, build_shingle_sets
from tapeloom.operators.components import connected_components
from tapeloom.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    in_skew_sample,
    join_salted,
    with_salt,
)
from tapeloom.sources.scratch import materialize

# Approximate block size limits, in sets and in shingles; whichever is reached first applies. A tile is a block pair.
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000

_LINKS_DDL = "node long, root long, links long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row, plus ``n_links`` if ``count_links`` is set.

    Text is split on ASCII whitespace, with A-Z lowercased. Two rows are linked if the Jaccard similarity of their
    shingle sets is greater than or equal to ``threshold``. ``n_links`` counts the other rows linked to a row, and
    ``component_id`` is the minimum ``doc_id`` in the row's connected component, including its own.

    A text with fewer than ``shingle_words`` words is a single shingle; texts that are null or have no words never
    match. Duplicate rows are linked to each other. Rows with a null ID are matched normally, and a component containing
    only such rows has a null ID. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(
        docs, shingle_words, threshold, count_links, block_sets
    ).select(
        nullif("doc_key", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_shingles",
        nullif("first.doc_key", lit(NULL_ID_SENTINEL)).alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, choosing the minimum ``doc_id`` and preserving all columns."""
    components = _assign_components(
        docs, shingle_words, threshold, count_links=False, block_sets=BLOCK_SETS
    )
    keep_flags = components.withColumn("keep", struct(*DOC_KEY_COLUMNS) == col("first"))
    return filter_and_deduplicate(pack_rows(docs), keep_flags).select("row.*")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    block_sets: int,
) -> DataFrame:
    """Return each row's document key, ``n_shingles``, observed ``n_links`` and minimum component key (``first``)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "Needs a threshold above 0 and at most 1, and shingles of at least one word."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_with_key(docs, "text")

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], shingle_words)
        digests = to_list_array(sets.digests().ravel(), np.full(len(batch), 2))
        return {
            **passthrough_columns(batch, *DOC_KEY_COLUMNS),
            "n_shingles": sets.sizes,
            "digest": digests,
        }

    doc_digests = materialize(
        map_text_batches(
            texts,
            compute_digests,
            f"{DOC_KEY_DDL}, n_shingles long, digest array<long>",
        ),
        "digests",
    )
    nodes = materialize(
        doc_digests.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(struct(*DOC_KEY_COLUMNS)).alias("first"), count("*").alias("copies"))
        .select(
            "digest",
            "n_shingles",
            "first.*",
            "copies",
            monotonically_increasing_id().alias("node"),
        ),
        "nodes",
    )
    keep_flags = nodes.select(*DOC_KEY_COLUMNS, lit(True).alias("keep"))
    unique_texts = filter_and_deduplicate(
        texts, salted_join(doc_digests, keep_flags, "left").fillna({"keep": False})
    )

    members = _find_candidate_groups(
        _prefix_filter_segments(unique_texts, shingle_words, threshold_ratio), nodes
    )
    memberships = _explode_memberships(members)
    sets = _compute_shingles(unique_texts, members, shingle_words)

    def compute_links(flagged_memberships: DataFrame) -> DataFrame:
        tiles = _tiles(flagged_memberships, sets, block_sets).groupBy(
            "leader", "low", "high"
        )
        return materialize(
            tiles.applyInArrow(
                lambda tile: _link_tile(tile, threshold_ratio), _LINKS_DDL
            ),
            "links",
        )

    if count_links:
        links = compute_links(memberships.withColumn("open", lit(True)))
    else:
        links = _find_spanning_links(memberships, compute_links, block_sets)
    doc_components = join_salted(
        doc_digests, _summarize_components(nodes, links), "digest", "doc_key", "left"
    )
    return doc_components.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", struct(*DOC_KEY_COLUMNS)).alias("first"),
    )


def _prefix_filter_segments(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each ``segment`` a set shares with another set, excluding its ``spare`` most frequent ones per band.

    All sets use the same segment ordering, so two linked sets both keep the rarest segment they share.
    """

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        band_segments = build_shingle_sets(batch["text"], shingle_words).segments(
            threshold
        )
        segments = to_list_array(band_segments.hashes, band_segments.counts)
        return {
            **passthrough_columns(batch, *DOC_KEY_COLUMNS, rows=band_segments.owner),
            "band": band_segments.band,
            "spare": band_segments.spare,
            "segment": segments,
        }

    def extract_segments(df: DataFrame) -> DataFrame:
        sketches = map_text_batches(
            df,
            compute_sketches,
            f"{DOC_KEY_DDL}, band int, spare int, segment array<long>",
        )
        return sketches.withColumn("segment", explode("segment"))

    hot_keys = find_hot_keys(
        extract_segments(texts.where(in_skew_sample("text_key"))), "segment"
    )
    segment_frequency = when(
        col("_salts") == 1, count("*").over(Window.partitionBy("segment", "_salt"))
    )
    frequency_window = Window.partitionBy(*DOC_KEY_COLUMNS, "band").orderBy(
        desc("_salts"), desc("holders"), "segment"
    )
    return (
        with_salt(extract_segments(texts), hot_keys, "segment", spread="text_key")
        .withColumn("holders", segment_frequency)
        .where("_salts > 1 OR holders > 1")
        .withColumn("rank", row_number().over(frequency_window))
        .where("rank > spare")
        .select(*DOC_KEY_COLUMNS, "segment")
    )


def _find_candidate_groups(segments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return nodes that share a segment with another node, along with the ``leaders`` of their candidate groups."""
    node_segments = materialize(
        segments.join(nodes, DOC_KEY_COLUMNS).select("node", "segment"), "segments"
    )
    buckets = node_segments.groupBy("segment").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    shared_segments = join_salted(
        node_segments, buckets.where("holders > 1"), "segment", spread="node"
    )
    leaders = shared_segments.groupBy("node").agg(
        sort_array(collect_set("leader")).alias("leaders")
    )
    return materialize(leaders.join(nodes.drop("digest"), "node"), "members")


def _explode_memberships(members: DataFrame) -> DataFrame:
    """Return one row per node and candidate group ``leader``."""
    memberships = members.select(
        "node",
        "copies",
        "n_shingles",
        "leaders",
        posexplode("leaders").alias("turn", "leader"),
    )
    return memberships.withColumn(
        "earlier_leaders", F.slice("leaders", 1, "turn")
    ).drop("leaders", "turn")


def _compute_shingles(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], shingle_words)
        return {
            "node": batch["node"],
            "shingles": to_list_array(sets.values, sets.sizes),
        }

    candidate_texts = texts.join(
        broadcast_if_small(members.select(*DOC_KEY_COLUMNS, "node")), DOC_KEY_COLUMNS
    )
    return map_text_batches(
        candidate_texts, shingle_batch, "node long, shingles array<long>"
    )


def _tiles(seats: DataFrame, sets: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each group membership in ``seats``, with its ``shingles``, to every tile containing its ``block``.

    Members flagged ``open`` are compared with the whole group; the rest are compared only with ``open`` members.
    """

    def count_blocks(condition: Column) -> Column:
        set_count = count_if(condition)
        shingle_count = F.sum(when(condition, col("n_shingles")))
        return least(
            ceil(greatest(set_count / block_sets, shingle_count / BLOCK_SHINGLES)),
            set_count,
        )

    is_open = col("open")
    open_blocks = col("open_blocks")
    closed_blocks = col("closed_blocks")
    node_hash = xxhash64("node")
    block_counts = count_blocks(is_open).alias("open_blocks"), count_blocks(
        ~is_open
    ).alias("closed_blocks")
    return (
        join_salted(
            seats,
            seats.groupBy("leader").agg(*block_counts).where(open_blocks > 0),
            "leader",
            spread="node",
        )
        .join(sets, "node")
        .withColumn(
            "block",
            when(is_open, pmod(node_hash, open_blocks)).otherwise(
                open_blocks + pmod(node_hash, closed_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), open_blocks + when(is_open, closed_blocks).otherwise(0) - 1
                )
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "leader",
            "low",
            "high",
            "block",
            "node",
            "copies",
            "earlier_leaders",
            "shingles",
        )
    )


def _find_spanning_links(
    seats: DataFrame, compute_links: Callable[[DataFrame], DataFrame], block_sets: int
) -> DataFrame:
    """Find enough links to compute exact connected components, skipping only pairs that are already connected."""
    strides = seats.groupBy("leader").agg(ceil(count("*") / block_sets).alias("stride"))
    seats = materialize(join_salted(seats, strides, "leader", spread="node"), "seats")
    sample_links = compute_links(
        seats.withColumn("open", pmod(xxhash64("node", "leader"), col("stride")) == 0)
    )
    large_groups = seats.where("stride > 1")
    if large_groups.isEmpty():
        return sample_links
    labeled = large_groups.join(
        _label_components(sample_links), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    labeled = materialize(labeled, "placed")
    component_sizes = labeled.groupBy("leader", "component").count()
    largest_components = component_sizes.groupBy("leader").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    flagged = join_salted(
        labeled, largest_components, "leader", spread="node"
    ).withColumn("open", expr("component != largest"))
    return sample_links.unionByName(compute_links(materialize(flagged, "marked")))


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node's matching row count (``links``) and local component ``root`` within a tile.

    Pairs that share an earlier leader are handled by that leader's tile, so each link is counted exactly once.
    """
    tile = tile.sort_by("node")
    nodes, copies, block, low, high = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    shingles, sizes = flatten_list_array(tile["shingles"])
    sets = ShingleSets(shingles.view(np.uint64), sizes)
    sketches = sets.folded_sketches()
    shingle_bitmaps = sets.bitmaps()
    earlier_leader_bitmaps = ShingleSets(
        *flatten_list_array(tile["earlier_leaders"])
    ).bitmaps()
    numerator, denominator = threshold.as_integer_ratio()

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    high_indices = np.flatnonzero(block == high)
    for i in np.flatnonzero(block == low):
        candidates = (
            high_indices[high_indices > i] if low[0] == high[0] else high_indices
        )
        candidates = candidates[
            count_bits(earlier_leader_bitmaps[i] & earlier_leader_bitmaps[candidates])
            == 0
        ]
        max_distances = (
            (sizes[i] + sizes) * (denominator - numerator) // (denominator + numerator)
        )
        candidates = candidates[
            count_bits(sketches[i] ^ sketches[candidates]) <= max_distances[candidates]
        ]
        distances = (
            sizes[i]
            + sizes[candidates]
            - 2 * count_bits(shingle_bitmaps[i] & shingle_bitmaps[candidates])
        )
        candidates = candidates[distances <= max_distances[candidates]]
        if len(candidates):
            link_counts[i] += copies[candidates].sum()
            link_counts[candidates] += copies[i]
            roots_to_merge = np.append(roots[candidates], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.where("node != root").select("node", "root").distinct()
    )


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the per-row ``n_links`` and the component's minimum key (``first``) for each node's ``digest``."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        nodes.select("node", *DOC_KEY_COLUMNS)
        .join(_label_components(links), "node")
        .join(degrees, "node"),
        "linked",
    )
    min_keys = linked_nodes.groupBy("component").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    node_summaries = join_salted(
        linked_nodes, min_keys, "component", spread="node"
    ).select("node", "links", "first")
    return nodes.join(node_summaries, "node", "left").select(
        "digest",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("first", struct(*DOC_KEY_COLUMNS)).alias("first"),
    )
