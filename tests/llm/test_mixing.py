"""Tests that source mixing meets its targets, repeats nothing within an epoch and reports exact token usage."""

import random
from collections import Counter

import numpy as np
import pytest

from tapeloom.llm.mix_schedule import MixSchedule, allocate_capped_targets, permute
from tapeloom.llm.mixing import mix_sources
from tapeloom.llm.queries import source_mix_query, plan_standard_mix
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    spaced_words,
)
from tests.support import assert_same_rows, collect_rows

SOURCE_WEIGHTS = {"large": 1, "small": 5, None: 2, "absent": 3}


@pytest.fixture(scope="module")
def rows():
    """Build rows whose tokens encode their document ID and position, so each block can be traced to its input."""
    rng = random.Random(10)
    sources = ["large"] * 120 + ["small"] * 10 + [None] * 50 + ["unweighted"] * 5
    texts = (
        [f"{doc_id}:{pos}" for pos in range(rng.randrange(60))]
        for doc_id in range(len(sources))
    )
    return [
        dict(row, source=source)
        for row, source in zip(make_document_rows(texts), sources)
    ]


def build_mixing_plan(docs_df):
    return mix_sources(
        docs_df,
        SOURCE_WEIGHTS,
        budget=0.8,
        max_epochs=2.5,
        block_words=16,
        shard_blocks=20,
    )


@pytest.fixture(scope="module")
def mix(cramped, rows):
    return build_mixing_plan(documents(cramped, rows))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = np.array([10, 100, 1000, 0])
    weights = np.array([3.0, 1.0, 2.0, 3.0])
    assert allocate_capped_targets(sizes, weights, 1665, 2).tolist() == [
        20,
        200,
        1445,
        0,
    ]
    assert allocate_capped_targets(sizes, weights, 320, 2).tolist() == [20, 100, 200, 0]
    assert allocate_capped_targets(sizes, weights, 9999, 2).tolist() == [
        20,
        200,
        2000,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_indexes_are_permuted(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first.tolist() != second.tolist()


def test_shards_are_full_and_source_counts_have_expected_variance():
    schedule = MixSchedule(
        np.array([10**5, 10**4]),
        np.array([75_000, 25_000]),
        1,
        shard_blocks=400,
        seed=0,
    )
    counts = np.array(
        [
            np.bincount(schedule.slots(shard)["source_index"])
            for shard in range(schedule.shards)
        ]
    )
    assert counts.sum(axis=0).tolist() == [75_000, 25_000] and set(
        counts.sum(axis=1)
    ) == {400}
    assert 0.7 < counts[:, 1].std() / np.sqrt(400 * 0.25 * 0.75) < 1.7


def test_sources_meet_targets_and_blocks_match_reported_usage(mix):
    usage = collect_rows(mix.usage())
    blocks = collect_rows(mix.blocks())
    for source in {row["source"] for row in usage}:
        source_rows = [row for row in usage if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
        epochs = source_rows[0]["target"] / sum(row["size"] for row in source_rows)
        assert all(
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
            for row in source_rows
        )
        assert sum(
            len(block["tokens"]) != 16 for block in blocks if block["source"] == source
        ) <= np.ceil(epochs)
    sampled_tokens = [
        (block["epoch"], token) for block in blocks for token in block["tokens"]
    ]
    assert len(set(sampled_tokens)) == len(sampled_tokens)
    assert Counter(int(token.split(":")[0]) for _, token in sampled_tokens) == +Counter(
        {row["doc_id"]: row["taken"] for row in usage}
    )
    assert all(
        set(block["doc_ids"]) == {int(token.split(":")[0]) for token in block["tokens"]}
        for block in blocks
    )
    assert sorted(20 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )


def test_document_is_emitted_each_time_its_middle_token_is_sampled(spark, mix, rows):
    token_counts = Counter(
        token for block in collect_rows(mix.blocks()) for token in block["tokens"]
    )
    expected = [
        row
        for row in rows
        for _ in range(token_counts[f"{row['doc_id']}:{len(row['text'].split()) // 2}"])
    ]
    assert_same_rows(mix.documents(), documents(spark, expected))


def test_balanced_totals_are_within_half_a_document_of_each_target(mix):
    unbalanced_counts, balanced_counts = (
        Counter(row["doc_id"] for row in collect_rows(mix.documents(balanced)))
        for balanced in (False, True)
    )
    usage = collect_rows(mix.usage())
    for source in {row["source"] for row in usage}:
        source_rows = [row for row in usage if row["source"] == source and row["size"]]
        sizes, target = {
            row["doc_id"]: row["size"] for row in source_rows
        }, source_rows[0]["target"]
        n_sampled_tokens = sum(
            size * balanced_counts[doc_id] for doc_id, size in sizes.items()
        )
        epochs = target / sum(sizes.values())
        assert abs(n_sampled_tokens - target) <= max(sizes.values()) / 2 + 1
        assert {balanced_counts[doc_id] for doc_id in sizes} <= {
            np.floor(epochs),
            np.ceil(epochs),
        }
        assert {
            balanced_counts[doc_id] - unbalanced_counts[doc_id] for doc_id in sizes
        } in ({0}, {0, 1}, {0, -1})


def test_mix_is_deterministic_regardless_of_partitioning(spark, mix, rows):
    assert_same_rows(
        build_mixing_plan(documents(spark, rows[::-1]).repartition(7)).blocks(),
        mix.blocks(),
    )


def test_edge_case_rows_are_counted_and_sampled(spark):
    mix = mix_sources(
        documents(spark, make_edge_case_rows()), {None: 1}, budget=2, max_epochs=2
    )
    sizes = sorted(len(spaced_words(row["text"])) for row in make_edge_case_rows())
    assert sorted((row["size"], row["taken"]) for row in collect_rows(mix.usage())) == [
        (size, 2 * size) for size in sizes
    ]
    assert_same_rows(
        mix.documents(),
        documents(
            spark,
            [row for row in make_edge_case_rows() if spaced_words(row["text"])] * 2,
        ),
    )
    assert_same_rows(mix.documents(balanced=True), mix.documents())
    assert sum(len(block["tokens"]) for block in collect_rows(mix.blocks())) == 2 * sum(
        sizes
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_standard_mix(documents(spark, []))
    assert (
        mix.usage().isEmpty() and mix.blocks().isEmpty() and mix.documents().isEmpty()
    )
    assert mix.documents(balanced=True).isEmpty()


def test_standard_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    rows = [
        dict(row, source=source)
        for row, source in zip(
            make_document_rows([["w"] * 60] * 4), [None, "é", "a", "Z"]
        )
    ]
    targets = {
        row["source"]: row["target"]
        for row in collect_rows(plan_standard_mix(documents(spark, rows)).usage())
    }
    assert targets == pytest.approx({"Z": 120, "a": 40, "é": 80, None: 120})


def test_mix_meets_token_budget_on_sample_data(spark, sample_dir):
    usage = collect_rows(source_mix_query(spark, sample_dir))
    assert sum(row["taken"] for row in usage) == pytest.approx(
        1.5 * sum(row["size"] for row in usage), abs=10
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in usage)
