"""Language identification using a convolutional network over consecutive byte windows of the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import offsets_of
from retailmart.llm.byte_network import (
    PADDING_BYTE,
    WINDOW_BYTES,
    ByteNetwork,
    train_network,
)
from retailmart.llm.sampling import balanced_sample
from retailmart.llm.texts import pack_texts, make_text_udf

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 128


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its labels. Model size is independent of the amount of training data."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language and its probability, averaged over windows weighted by non-padding bytes."""
        label_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.languages and len(valid_idx):
            windows, offsets = _split_into_windows(texts.take(valid_idx))
            batches = np.split(
                windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
            )
            window_probs = np.concatenate(
                [self.network.probabilities(batch) for batch in batches]
            )
            totals = np.add.reduceat(
                window_probs * (windows != PADDING_BYTE).sum(axis=1, keepdims=True),
                offsets[:-1],
            )
            label_idx[valid_idx], score[valid_idx] = totals.argmax(axis=1), totals.max(
                axis=1
            ) / totals.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays([labels, score], ["language", "score"])


def train_language_model(
    documents: DataFrame,
    sample_rows: int = 8_000,
    windows_per_text: int = 8,
    steps: int = 1_000,
) -> LanguageModel:
    """Train a model on ``documents`` (``doc_id``, ``text``, ``lang``) for ``steps`` batches.

    Samples at most ``sample_rows`` documents, balanced across up to 1,000 languages, and draws ``windows_per_text``
    windows from each at pseudo-random offsets. Rows with a null ``lang``, or whose text is null or has no letters, are
    excluded from training. Other columns are ignored.
    """
    labelled = documents.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    sample = balanced_sample(labelled, sample_rows).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    n_offsets = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", "number"), n_offsets).cast("int") + 1
    exploded = sample.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(windows_per_text)))
    )
    windows_df = exploded.select(
        "label",
        F.substring(F.col("text").cast("binary"), start, WINDOW_BYTES).alias("window"),
    )
    examples = windows_df.toArrow().sort_by(
        [("label", "ascending"), ("window", "ascending")]
    )

    encoded = examples["label"].combine_chunks().dictionary_encode()
    windows, _ = _split_into_windows(examples["window"].combine_chunks())
    network = train_network(
        windows,
        encoded.indices.to_numpy(),
        len(encoded.dictionary),
        steps if len(windows) else 0,
    )
    return LanguageModel(tuple(encoded.dictionary.to_pylist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the predicted language, ``lang_pred``, and its ``score`` from 0 to 1.

    Only ``text`` is read. If it is null or has no letters, or if the model has no languages, the prediction is
    ``und`` with score 0. Ties are broken by language name, ascending. Duplicate rows are preserved.
    """
    scored = documents.withColumn(
        "lang_pred",
        make_text_udf(model.identify, "language string, score double")("text"),
    )
    return scored.withColumn("score", F.col("lang_pred.score")).withColumn(
        "lang_pred", F.col("lang_pred.language")
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into byte windows, padding the last one. Return the windows and per-text window offsets."""
    lengths = pc.binary_length(texts).to_numpy()
    padding = pc.binary_repeat(bytes([PADDING_BYTE]), -lengths % WINDOW_BYTES)
    data, _ = pack_texts(
        pc.binary_join_element_wise(texts.cast(pa.binary()), padding, b"")
    )
    return np.frombuffer(data.lower(), np.uint8).reshape(-1, WINDOW_BYTES), offsets_of(
        -(-lengths // WINDOW_BYTES)
    )
