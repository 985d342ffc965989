"""Score texts with byte-level prediction by partial matching (PPM), using escape method C and full exclusion.

Each byte is predicted from the longest context in which it occurred during training. Backing off from a longer context
costs an escape, and the bytes seen in that context are excluded from the shorter ones. Below the empty context, the
remaining bytes are uniformly distributed.

The model is a context trie, most recent byte first, stored as a table of n-grams. An n-gram is a full-length context
plus the next byte, packed into one integer with the most recent byte most significant, so a right shift moves toward
the root. The top two levels (at most 65,536 counts) are broadcast. The subtrees below them are partitioned across
tasks, which score every n-gram that occurs in the documents. Counts are never pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.frames import store
from retailmart.llm.tallies import (
    MAX_BROADCAST_KEYS,
    merge_counts,
    count_keys,
    sum_over_keys,
)
from retailmart.llm.texts import sliding_uint64_view, pack_texts

# Sentinel bytes that never occur in UTF-8: one pads the context before a text, and the other marks its end.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_TOP_LEVELS = 2
_NGRAMS_PER_GROUP = 50_000


def count_ngrams(documents: DataFrame, is_train: Column, order: int = 4) -> DataFrame:
    """Count n-grams in the rows where ``is_train`` is true. Persist the result to score other documents later."""
    if not _TOP_LEVELS <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    return count_keys(documents, partial(_extract_ngrams, order), is_train)


def compute_ppm_scores(
    documents: DataFrame,
    is_train: Column,
    order: int = 4,
    pretrained: DataFrame | None = None,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) and return ``(doc_id, text_hash, score, bits_per_byte)``.

    ``score`` is the log10 probability of the text and its end marker. ``bits_per_byte`` is the code length per byte,
    counting the end marker as one byte. The model uses contexts of up to ``order`` bytes. It is trained on the rows
    where ``is_train`` is true, plus any ``pretrained`` counts from :func:`count_ngrams` with the same order.

    Null text is treated as empty. Duplicate rows all count in training but produce one output row; different texts
    with the same id, null or not, produce one row each. Without training data, every byte costs eight bits. Other
    columns are ignored.
    """
    counts_df = count_ngrams(documents, is_train, order)
    if pretrained is not None:
        counts_df = merge_counts(
            counts_df.unionByName(pretrained.withColumn("uses", F.lit(0)))
        )
    ngram_scores_df = store(_score_ngrams(store(counts_df), order))
    totals_df = sum_over_keys(
        documents, partial(_extract_ngrams, order), ngram_scores_df, broadcast_keys
    )
    bits_per_byte = -F.col("score") * float(np.log2(10)) / F.col("n_keys")
    return totals_df.select(
        "doc_id", "text_hash", "score", bits_per_byte.alias("bits_per_byte")
    )


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = pack_texts(texts, _START * order, _END)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - 1 - np.arange(order)] = False
    ngrams = sliding_uint64_view(data) & ((1 << 8 * (order + 1)) - 1)
    return ngrams[within_text].view(np.int64), offsets - order * np.arange(len(offsets))


def _score_ngrams(counts_df: DataFrame, order: int) -> DataFrame:
    """Return ``(key, uses, score)`` for each used n-gram, where ``score`` is the log10 probability of its last byte."""
    sc = counts_df.sparkSession.sparkContext
    last_two_bytes = F.col("key").bitwiseAND(0xFFFF << 8 * (order - 1)).alias("key")
    top_counts_broadcast = sc.broadcast(
        counts_df.groupBy(last_two_bytes).agg(F.sum("count").alias("count")).toArrow()
    )

    def score_subtrees(subtrees: pa.Table) -> pa.Table:
        columns = (
            table[name].to_numpy()
            for table in (subtrees, top_counts_broadcast.value)
            for name in ("key", "count")
        )
        return subtrees.select(["key", "uses"]).append_column(
            "score", [_log_probabilities(order, *columns)]
        )

    n_groups = max(counts_df.count() // _NGRAMS_PER_GROUP, sc.defaultParallelism)
    subtree_key = F.shiftright("key", 8 * (order - _TOP_LEVELS)).bitwiseAND(0xFFFF)
    grouped = counts_df.withColumn(
        "group", F.pmod(F.xxhash64(subtree_key), n_groups)
    ).groupBy("group")
    return grouped.applyInArrow(
        score_subtrees, "key long, uses long, score double"
    ).filter(F.col("uses") > 0)


def _log_probabilities(
    order: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
    top_ngrams: np.ndarray,
    top_counts: np.ndarray,
) -> np.ndarray:
    """Compute log10 probabilities for the n-grams of complete subtrees, backing off until each last byte is found."""
    keys = np.concatenate([ngrams, top_ngrams])
    subtree_counts = np.concatenate([counts, np.zeros_like(top_counts)])
    top_level_counts = np.concatenate([np.zeros_like(counts), top_counts])
    probability = np.ones(len(keys))
    escaping = np.ones(len(keys), bool)
    # The node each key just backed off from, and one key index per byte seen in those nodes, used for exclusion.
    child = np.zeros(len(keys), np.int64)
    excluded = np.zeros(0, np.int64)
    for context_length in range(order, -1, -1):
        edges, edge_key, edge = np.unique(
            keys >> 8 * (order - context_length), return_index=True, return_inverse=True
        )
        edge_node = np.unique(
            edges & ((1 << 8 * context_length) - 1), return_inverse=True
        )[1]
        edge_count = np.bincount(
            edge, top_level_counts if context_length < _TOP_LEVELS else subtree_counts
        )
        node, count = edge_node[edge], edge_count[edge]

        total = (
            np.bincount(edge_node, edge_count)[node]
            - np.bincount(child[excluded], count[excluded], len(keys))[child]
        )
        n_distinct = (
            np.bincount(edge_node, edge_count > 0)[node]
            - np.bincount(child[excluded], minlength=len(keys))[child]
        )
        update_mask = escaping & (n_distinct > 0)
        probability[update_mask] *= (
            np.where(count > 0, count, n_distinct)[update_mask]
            / (total + n_distinct)[update_mask]
        )
        escaping &= count == 0
        child, excluded = node, edge_key[edge_count > 0]
    probability[escaping] /= _ALPHABET_SIZE - len(excluded)
    return np.log10(probability[: len(ngrams)])
