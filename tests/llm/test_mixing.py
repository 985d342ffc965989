import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailmart.llm import mixing, queries
from retailmart.llm.mixing import (
    MAX_PERIOD,
    mix_sources,
    build_pfair_schedule,
    schedule_sources,
    temperature_weights,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import support
from tests.llm.support import table

DOCUMENT_SOURCES_SCHEMA = "doc_id long, source string"


def assert_proportional_to_weights(order: list, weights: dict) -> None:
    """Assert that after every slot, each source deviates from its weighted share by less than one block."""
    allocated = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(order, 1):
        allocated[source] += 1
        assert all(
            abs(allocated[name] * total_weight - num_slots * weight) < total_weight
            for name, weight in weights.items()
        )


def compute_expected_source_order(block_counts: dict, weights: dict) -> list:
    """Return the source for each slot by repeating the schedule period and skipping exhausted sources."""
    sources = sorted(weights, key=repr)
    remaining = Counter(block_counts)
    order = []
    source_slots = zip(
        sources,
        build_pfair_schedule([weights[source] for source in sources]),
        strict=True,
    )
    period = sorted((slot, source) for source, slots in source_slots for slot in slots)
    while remaining.total():
        for _, source in period:
            if remaining[source]:
                remaining[source] -= 1
                order.append(source)
    return order


def take_until_source_exhausted(order: list, block_counts: dict) -> list:
    remaining = Counter(block_counts)
    for num_slots, source in enumerate(order, 1):
        remaining[source] -= 1
        if not remaining[source]:
            return order[:num_slots]
    return order


def get_validated_source_order(schedule: list) -> list:
    """Return the source of each selected slot.

    Assert that slots are contiguous, hold one block each and fall within [release, deadline).
    """
    blocks = sorted(
        {
            (row.slot, row.release, row.deadline, row.block, row.source)
            for row in schedule
            if row.selected
        }
    )
    assert [slot for slot, *_ in blocks] == list(range(len(blocks)))
    assert all(release <= slot < deadline for slot, release, deadline, *_ in blocks)
    return [source for *_, source in blocks]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_pfair_schedule_is_proportional_after_every_slot(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(build_pfair_schedule(weights))
        for slot in slots
    }
    assert_proportional_to_weights(
        [source_by_slot[slot] for slot in range(sum(weights))], dict(enumerate(weights))
    )


def test_mixture_is_proportional_and_continues_after_source_is_exhausted(spark):
    sources = ["web"] * 900 + ["books"] * 62 + [None] * 200 + ["unwanted"] * 5
    docs = table(spark, enumerate(sources), DOCUMENT_SOURCES_SCHEMA)
    weights = {"web": 5, "books": 3, None: 2}
    schedule = schedule_sources(docs, weights | {"absent": 4}, block_size=3).collect()
    order = get_validated_source_order(schedule)
    assert_proportional_to_weights(order[:71], weights)
    assert_proportional_to_weights(order[70:], {"web": 5, None: 2})
    for source, size in Counter(sources).items():
        assert sorted(row.position for row in schedule if row.source == source) == list(
            range(size)
        )
    selected = [row for row in schedule if row.selected]
    assert Counter(row.source for row in selected if row.slot < 71) == {
        "web": 108,
        "books": 62,
        None: 42,
    }
    assert Counter(row.source for row in selected) == {
        "web": 372,
        "books": 62,
        None: 147,
    }
    assert all(row.slot is None for row in schedule if row.source == "unwanted")
    assert_same_rows(
        schedule_sources(docs.repartition(7), weights, block_size=3), schedule
    )


@pytest.mark.parametrize("budget", [0, 101, 10_000])
def test_budget_limits_schedule_length_and_exhausted_sources_leave_no_gaps(
    spark, budget
):
    sizes = {"a": 300, "b": 41, "c": 18, None: 1}
    weights = {"a": 4, "b": 7, "c": 1, None: 5}
    docs = table(spark, enumerate(Counter(sizes).elements()), DOCUMENT_SOURCES_SCHEMA)
    expected = compute_expected_source_order(
        {source: -(-size // 2) for source, size in sizes.items()}, weights
    )
    assert (
        get_validated_source_order(
            schedule_sources(docs, weights, 2, budget=budget).collect()
        )
        == expected[: -(-budget // 2)]
    )


def test_many_small_sources_do_not_end_mixture_early(spark):
    docs = table(
        spark,
        enumerate(["web"] * 3000 + [f"host{i}" for i in range(1000)]),
        DOCUMENT_SOURCES_SCHEMA,
    )
    assert mix_sources(docs, temperature_weights(docs)).count() == 2000


def test_blocks_measured_in_tokens(spark):
    rows = [(i, "long", 90 + i % 20) for i in range(300)] + [
        (i, "short", i % 21 or None) for i in range(300, 2000)
    ]
    docs = table(spark, rows, f"{DOCUMENT_SOURCES_SCHEMA}, tokens long")
    mixed_df = mix_sources(docs, {"long": 1, "short": 1}, 500, F.col("tokens"))
    token_counts = dict(mixed_df.groupBy("source").sum("tokens").collect())
    assert (
        token_counts["short"] > 16_000
        and abs(token_counts["long"] - token_counts["short"]) < 2 * 500 + 110
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b")]
    docs = support.with_conflicting_columns(
        table(spark, rows, DOCUMENT_SOURCES_SCHEMA),
        "slot",
        "selected",
        "weight",
        "range",
        "size",
    )
    schedule_df = schedule_sources(docs, {"a": 1, "b": 1}).select(
        "slot", "source", "weight", "`dotted.name`"
    )
    assert_same_rows(
        schedule_df,
        [(slot, source, "weight", "dotted.name") for slot, source in enumerate("abab")],
    )
    assert_same_rows(mix_sources(docs, {"a": 1, "b": 1}), docs)


def test_handles_empty_input_and_rejects_weights_above_max_period(spark):
    empty_df = table(spark, [], DOCUMENT_SOURCES_SCHEMA)
    assert schedule_sources(empty_df, temperature_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="add up"):
        schedule_sources(
            table(spark, [(1, "a")], DOCUMENT_SOURCES_SCHEMA), {"a": MAX_PERIOD + 1}
        )


def test_temperature_flattens_source_distribution(spark):
    docs = table(
        spark, enumerate(["large"] * 900 + ["small"] * 100), DOCUMENT_SOURCES_SCHEMA
    )
    assert temperature_weights(docs, resolution=100) == {"large": 75, "small": 25}


def test_documents_are_shuffled_once(spark, no_broadcasts, corpus):
    mixed_df = mix_sources(
        spark.read.parquet(f"{corpus}/documents.parquet"), {"src0": 1}
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:row|text)#", get_physical_plan(mixed_df)
            )
        )
        == 1
    )


def test_corpus_schedule_is_complete_and_proportional(spark, corpus):
    schedule = queries.mixture_schedule(spark, corpus).collect()
    assert sorted(row.doc_id for row in schedule) == sorted(
        row["doc_id"] for row in support.read(corpus, "documents")
    )
    order = get_validated_source_order(schedule)
    weights = temperature_weights(spark.read.parquet(f"{corpus}/documents.parquet"))
    block_counts = Counter(
        source for source, _ in {(row.source, row.block) for row in schedule}
    )
    assert_proportional_to_weights(
        take_until_source_exhausted(order, block_counts), weights
    )
    assert (
        2 * len(order) >= block_counts.total()
        and order == compute_expected_source_order(block_counts, weights)[: len(order)]
    )


def test_fractional_and_integer_weights_produce_same_schedule(spark):
    docs = table(spark, [(i, "abc"[i % 3]) for i in range(90)], DOCUMENT_SOURCES_SCHEMA)
    fractional_schedule_df = schedule_sources(docs, {"a": 0.7, "b": 0.2, "c": 0.1})
    assert_same_rows(
        fractional_schedule_df, schedule_sources(docs, {"a": 7, "b": 2, "c": 1})
    )


def test_fractional_weights_are_scaled_exactly_or_rejected():
    assert mixing.to_integer_weights({"a": 1 / 3, None: 2 / 3}) == {"a": 1, None: 2}
    assert mixing.to_integer_weights({"a": 0.999_999, "b": 0.000_001}) == {
        "a": 999_999,
        "b": 1,
    }
    with pytest.raises(ValueError, match="fewer digits"):
        mixing.to_integer_weights({"a": 1, "b": 1e-9})
