import zlib
from collections import Counter

import numpy as np
import pytest

from retailmart.llm import queries
from retailmart.llm.sampling import balanced_sample
from retailmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import assert_same_rows, get_sample_data_dir
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_example_text(seed: int, is_toxic: bool) -> str:
    """Generate synthetic text whose toxicity depends only on the order of two markers separated by a random word."""
    first, second = ("zork", "grue") if is_toxic else ("grue", "zork")
    return f"{generate_text(seed, 8)} {first} {generate_text(seed + 1000, 1)} {second} {generate_text(seed + 2000, 8)}"


def test_learns_sparse_skip_gram_model_and_scores_edge_cases(spark):
    docs = create_documents_df(
        spark,
        [
            *(generate_example_text(seed, seed % 4 == 0) for seed in range(200)),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (0, 0),
        (200, 0),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        support.with_conflicting_columns(docs, "label"),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert 0 < len(model.features) < 200

    text_with_toxic_suffix = " ".join(
        [
            generate_text(0, 200_000),
            *(generate_example_text(seed, True) for seed in range(3000, 3050)),
        ]
    )
    texts = [
        generate_example_text(500, True),
        text_with_toxic_suffix,
        generate_example_text(501, False),
        generate_example_text(501, False),
        *EDGE_CASE_TEXTS,
    ]
    unseen_docs = support.with_conflicting_columns(
        create_documents_df(spark, texts), "score", "predicted"
    )
    predictions = score_toxicity(unseen_docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in predictions] == [1, 1] + [0] * (len(texts) - 2)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_same_rows(drop_toxic(unseen_docs, model), unseen_docs.filter("doc_id > 1"))


def test_training_sample_excludes_texts_exceeding_byte_budget(spark):
    texts = [generate_example_text(seed, seed % 2 == 0) for seed in range(20)]
    labels_df = table(
        spark, [(seed, 1 - seed % 2) for seed in range(21)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        create_documents_df(spark, [*texts, generate_text(0, 5000)]),
        labels_df,
        sample_bytes=10_000,
    )
    assert np.array_equal(
        model.weights,
        train_toxicity_model(create_documents_df(spark, texts), labels_df).weights,
    )


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 10 THEN 1 WHEN id >= 1000 THEN 0 END AS label"
    )
    sample = balanced_sample(df, 100).collect()
    assert Counter((row.label, row.stands_for) for row in sample) == {
        (1, 1.0): 10,
        (0, 40.0): 50,
    }
    assert_same_rows(balanced_sample(df.repartition(5), 100), sample)


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(
        create_documents_df(spark, ["text"]), model
    ).first().score == pytest.approx(0.1)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in support.read(data_dir, "labels")}
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert len(predictions) == len(support.read(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0]
    )
