import random
import re

import pytest
from pyspark.sql import functions as F

from retailmart.llm import jaccard, queries, queries_sql
from retailmart.llm.components import find_connected_components
from retailmart.llm.frames import store
from retailmart.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from retailmart.operators import joins
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    generate_text,
    table,
)


def components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(
    texts: list[str | None], n: int, percent: int
) -> list[tuple]:
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)) for text in texts]
    shingles = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingles)
            if i != j
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for i, left in enumerate(shingles)
    ]
    labels = components(
        len(texts),
        [(i, j) for i, neighbor_ids in enumerate(neighbors) for j in neighbor_ids],
    )
    return [
        (i, len(shingles[i]), labels[i], len(neighbors[i])) for i in range(len(texts))
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_edge_case_corpus() -> list[str | None]:
    """Generate exact and near duplicates, a long similarity chain, borderline matches and texts sharing a passage."""
    base_text = generate_text(0, 120)
    long_text = generate_text(1, 6000)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 20,
        long_text,
        apply_random_edits(long_text, 0, 40),
        base_text.upper(),
    ]
    texts += [apply_random_edits(base_text, seed, seed % 7) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(generate_text(3, 200).split()[:length])
        for length in (83, 84, 104, 129, 130)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(30)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_rows", [256, 8])
def test_matches_brute_force(spark, block_rows):
    texts = generate_edge_case_corpus()
    assert_same_rows(
        cluster_near_duplicates(
            create_documents_df(spark, texts), block_rows=block_rows
        ),
        brute_force_near_duplicates(texts, 5, 80),
    )


def test_disabling_link_counts_preserves_clusters(spark):
    texts = generate_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), block_rows=8, count_links=False
    )
    assert_same_rows(
        clusters_df, [row[:3] for row in brute_force_near_duplicates(texts, 5, 80)]
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_multiply = jaccard._multiply
    tile_counts = []

    def multiply_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_multiply(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    docs = (
        spark.range(5000)
        .select("id", F.concat(F.lit(f"{generate_text(0, 60)} "), "id"))
        .toDF("doc_id", "text")
    )
    assert_same_rows(
        cluster_near_duplicates(docs).drop("doc_id").distinct(), [(57, 0, 4999)]
    )
    assert tile_counts == [0]


@pytest.mark.parametrize("n, percent", [(2, 30), (1, 100)])
def test_custom_thresholds_with_small_vocabulary(spark, n, percent):
    texts = [generate_text(seed, seed % 14, 6) for seed in range(120)]
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, texts), n, percent, 8),
        brute_force_near_duplicates(texts, n, percent),
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(edge), min(edge)) for edge in zip(path, path[1:], strict=False)] + [
        (99, i) for i in range(70, 99)
    ]
    expected = [
        (node, label)
        for node, label in enumerate(components(100, edges))
        if label != node
    ]
    assert_same_rows(
        find_connected_components(table(spark, edges, "high long, low long")), expected
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = "z " + generate_text(0, 30)
    other_text = "a " + generate_text(1, 300)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = support.with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "component_id", "grams"
    )
    singletons = [(None, 27, None, 0)] * 2 + [(3, 0, 3, 0), (4, 0, 4, 0)]
    assert_same_rows(
        cluster_near_duplicates(docs), [(1, 27, 1, 1), (2, 27, 1, 1), *singletons]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:]])


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_clusters_match_reference_sql(spark, corpus):
    clusters_df = queries.near_duplicate_groups(spark, corpus)
    support.assert_matches_corpus_sql(
        clusters_df, queries_sql.NEAR_DUPLICATE_GROUPS, corpus
    )


def test_block_assignment_spreads_skewed_family_across_tasks_without_broadcasts(
    spark, configure, no_broadcasts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = (
        "id AS node",
        "1L AS copies",
        "9L AS size",
        "array(id) AS grams",
        "0L AS family",
        "true AS in_core",
    )
    blocks_df = jaccard._assign_blocks(
        store(spark.range(2000).selectExpr(*columns)), block_rows=8
    )
    rows_per_task = (
        blocks_df.groupBy(F.input_file_name())
        .agg(F.sum(F.size("rows")).alias("rows"))
        .collect()
    )
    assert (
        sum(task.rows for task in rows_per_task) == 2000
        and max(task.rows for task in rows_per_task) < 500
    )


def test_salted_joins_preserve_clusters(spark, no_broadcasts, monkeypatch):
    salted_join_keys = set()

    def get_most_frequent_keys(df, key):
        salted_join_keys.add(key)
        return [
            row[0]
            for row in df.groupBy(F.xxhash64(key))
            .count()
            .orderBy(F.desc("count"))
            .take(2)
        ]

    monkeypatch.setattr(joins, "hot_keys", get_most_frequent_keys)
    texts = generate_edge_case_corpus()
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, texts), block_rows=8),
        brute_force_near_duplicates(texts, 5, 80),
    )
    assert salted_join_keys == {"fingerprint", "gram", "family", "kind", "unit"}
