import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailmart.llm import queries, queries_sql
from retailmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from retailmart.llm.fm_index import FmIndex, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS_STRATEGY = st.lists(st.integers(1, 4), max_size=200)


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, lower_ascii(item_text))
        ngram_size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@settings(deadline=None)
@given(SYMBOLS_STRATEGY, st.sampled_from([1, 1 << 25]))
def test_suffix_array_sorts_suffixes(symbols, scale):
    sequence = [symbol * scale for symbol in (*symbols, 0)]
    assert build_suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )


@settings(deadline=None)
@given(
    SYMBOLS_STRATEGY,
    st.lists(st.integers(1, 4), min_size=1, max_size=5),
    st.sampled_from([1, 3, 16]),
)
def test_fm_index_locates_every_occurrence(symbols, phrase, sample_every):
    index = FmIndex(np.array(symbols, np.int32), sample_every)
    encoded_phrase = np.array(
        [symbol if symbol in symbols else -1 for symbol in phrase]
    )
    (first_row,), (count,) = index.search(
        encoded_phrase, np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 30_000}])
def test_matches_brute_force_regardless_of_shard_and_block_size(spark, limits):
    items = [
        (item_id, generate_text(item_id, item_id % 9, 5)) for item_id in range(3, 17)
    ]
    items += [
        items[3],
        (99, items[4][1]),
        (None, "w4 w4"),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 70, 7) for seed in range(50, 110)),
        generate_text(1, 20_000, 9),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        window=4,
        **limits,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_spans_merge_and_never_cross_documents(spark):
    texts = ["é🙂 A b, C-d! keep. a b c", "x a b", "c d y", None]
    result_df = find_contamination(
        create_documents_df(spark, texts).coalesce(1),
        table(spark, [(1, "a b c d")], ITEMS_SCHEMA),
        window=3,
    )
    cleaned_df = result_df.select(
        "doc_id", "spans", remove_spans(F.col("text"), F.col("spans"))
    )
    assert_same_rows(
        cleaned_df,
        [
            (0, [(3, 11), (19, 24)], "é🙂 ! keep. "),
            (1, [], "x a b"),
            (2, [], "c d y"),
            (3, [], None),
        ],
    )


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    item_text = generate_text(0, 13)
    rows = [
        (1, f"{item_text} {generate_text(1, 247)}"),
        *[(2, f"{item_text} {generate_text(1, 248)}")] * 2,
        (None, None),
    ]
    docs_df = support.with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "contaminated", "n_hit"
    )
    cleaned_df = drop_contaminated(
        docs_df, table(spark, [(0, item_text)], ITEMS_SCHEMA)
    )
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(cleaned_df, docs_df.filter("doc_id IS DISTINCT FROM 1"))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), table(spark, [(0, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(
            create_documents_df(spark, ["a"]), table(spark, [], ITEMS_SCHEMA)
        ),
        [(0, "a")],
    )


def test_contamination_report_matches_reference_sql(spark, corpus):
    report_df = queries.contamination_report(spark, corpus)
    support.assert_matches_corpus_sql(
        report_df, queries_sql.CONTAMINATION_REPORT, corpus
    )


def test_nested_and_shared_ngrams_in_repetitive_text_merge_into_one_span(spark):
    items_df = table(
        spark,
        [(i, "a " * (1 + i % 40)) for i in range(400)],
        "item_id long, text string",
    )
    result_df = find_contamination(
        create_documents_df(spark, ["b " + "a " * 1_000_000]), items_df
    )
    expected = (1_000_001, 1_000_000, list(range(400)), [(2, 2_000_001)])
    assert result_df.select("n_words", "n_hit", "item_ids", "spans").collect() == [
        expected
    ]
