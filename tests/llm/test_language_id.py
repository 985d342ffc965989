import zlib

import numpy as np
import pytest

from retailmart.llm import queries
from retailmart.llm.byte_network import WINDOW_BYTES, ByteNetwork, train_network
from retailmart.llm.language_id import identify_languages, train_language_model
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import create_documents_df, generate_text, table

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language: str, seed: int, num_words: int = 40) -> str:
    """Generate text in one of two synthetic languages."""
    return generate_text(seed, num_words, 10).replace(
        "w", {"aa": "kala", "bb": "жук"}[language]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(97, 123, (6, WINDOW_BYTES), np.uint8)
    classes = np.arange(6) % 3
    network = ByteNetwork(
        *(
            weights.astype(float)
            for weights in train_network(windows, classes, 3, steps=2)
        )
    )

    def compute_loss(perturbed_network: ByteNetwork) -> float:
        return -np.log(
            perturbed_network.probabilities(windows)[np.arange(6), classes]
        ).mean()

    for name, gradient in network.gradient(windows, classes)._asdict().items():
        weights = getattr(network, name)
        step = 1e-6 * rng.normal(size=weights.shape) * (weights != 0)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network._replace(**{name: weights - step}))
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_classifies_full_text_and_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for seed in range(20)
        for language in ("aa", "bb")
    ]
    rows += [
        rows[0],
        (None, generate_language_text("aa", 0), "aa"),
        (50, "unlabelled", None),
        (51, None, "cc"),
        (52, "12", "dd"),
    ]
    model = train_language_model(
        support.with_conflicting_columns(
            table(spark, rows, LABELLED_DOCUMENTS_SCHEMA), "label", "draw"
        ),
        steps=60,
    )
    assert model.languages == ("aa", "bb")

    mostly_bb_text = f"{generate_language_text('aa', 1, 3000)} {generate_language_text('bb', 2, 30_000)}"
    cases = [
        (mostly_bb_text, "bb"),
        *[("KALA3", "aa")] * 2,
        ("ж", "bb"),
        (None, "und"),
        ("", "und"),
        ("12 🙂!", "und"),
    ]
    docs = support.with_conflicting_columns(
        create_documents_df(spark, [text for text, _ in cases]), "lang_pred", "score"
    )
    predictions = identify_languages(docs, model).collect()
    assert_same_rows([(row.text, row.lang_pred) for row in predictions], cases)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_handles_empty_training_and_prediction_inputs(spark):
    model = train_language_model(table(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    assert_same_rows(
        identify_languages(create_documents_df(spark, ["text"]), model),
        [(0, "text", "und", 0.0)],
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, corpus):
    languages = {
        row["doc_id"]: row["lang"] for row in support.read(corpus, "documents")
    }
    predictions = queries.language_predictions(spark, corpus).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in languages
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out) for row in predictions], expected_split
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.95
    )
