"""A unigram language model with additive smoothing, used as the baseline for a context model's scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.frames import store
from retailmart.llm.tallies import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from retailmart.llm.texts import SPLIT_AT_SPACE, TokenizedTexts

_END_TOKEN = 0


def compute_unigram_scores(
    documents: DataFrame,
    is_train: Column,
    smoothing: float = 0.1,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) with a unigram model trained on the rows where ``is_train`` is true.

    The result is ``(doc_id, text_hash, n_tokens, n_known, train_tokens, base_score)``. Tokens are 64-bit hashes of the
    whitespace-delimited words, with A-Z lowercased, followed by one end token. ``base_score`` is the text's log10
    probability after adding ``smoothing`` to the count of every vocabulary token and of one out-of-vocabulary token.

    Null texts are treated as empty. Duplicate rows all count in training but produce one output row; different texts
    with the same id, null or not, each produce a row. Other columns are ignored.
    """
    counts = store(count_keys(documents, _tokenize, is_train))
    in_vocab = F.col("count") > 0
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(in_vocab)
    ).first()
    log_prob = F.log10(
        (F.col("count") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    )
    token_scores = counts.select(
        "key",
        "uses",
        in_vocab.cast("double").alias("n_known"),
        log_prob.alias("base_score"),
    )
    return sum_over_keys(documents, _tokenize, token_scores, broadcast_keys).select(
        "doc_id",
        "text_hash",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, SPLIT_AT_SPACE)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))
