import math
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailmart.llm import queries, queries_sql
from retailmart.llm.ppm import count_ngrams, compute_ppm_scores
from retailmart.llm.unigrams import compute_unigram_scores
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 3 * seed, 300) for seed in range(30)),
    "abracadabra",
    "zebra abra",
    "unseen: ¿Ж?",
]
EVEN_IDS_FILTER = "doc_id % 2 = 0"


class ReferencePpm:
    """Byte-level reference implementation of PPM, using escape method C with exclusion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for backoff in range(order + 1):
                self.followers[context[backoff:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\xfe" * self.order + (text or "").encode() + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        excluded, escape_prob = set(), 1.0
        for backoff in range(self.order + 1):
            counts = {
                byte: n
                for byte, n in self.followers[context[backoff:]].items()
                if byte not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def query_unigram_scores(rows: list[tuple[int, str | None, bool]]) -> list[tuple]:
    arrow_table = pa.table(list(zip(*rows, strict=True)), ["doc_id", "text", "learn"])
    return (
        duckdb.connect()
        .register("documents", arrow_table)
        .execute(queries_sql.UNIGRAM_SCORES)
        .fetchall()
    )


@pytest.mark.parametrize("context", [b"abra", b"zbra", b"????"])
def test_reference_ppm_probabilities_sum_to_one(context):
    model = ReferencePpm(TEXTS[-3:], 4)
    assert sum(
        model.probability(context, symbol) for symbol in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_keys", [(4, 1 << 20), (2, 50), (6, 0)])
def test_ppm_scores_match_reference_across_broadcast_limits(
    spark, order, broadcast_keys
):
    model = ReferencePpm(TEXTS[::2], order)
    scores_df = compute_ppm_scores(
        create_documents_df(spark, TEXTS),
        F.expr(EVEN_IDS_FILTER),
        order,
        broadcast_keys=broadcast_keys,
    )
    assert_same_rows(
        scores_df.select("doc_id", "score"), enumerate(map(model.score, TEXTS)), 1e-9
    )


def test_pretrained_counts_score_unseen_documents(spark):
    counts = count_ngrams(create_documents_df(spark, TEXTS[:-2]), F.lit(True))
    scores_df = compute_ppm_scores(
        create_documents_df(spark, TEXTS[-2:]), F.lit(False), pretrained=counts
    )
    model = ReferencePpm(TEXTS[:-2], 4)
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        enumerate(map(model.score, TEXTS[-2:])),
        1e-9,
    )


def test_unigram_scores_match_reference_sql_with_low_broadcast_limit(spark):
    scores_df = compute_unigram_scores(
        create_documents_df(spark, TEXTS), F.expr(EVEN_IDS_FILTER), broadcast_keys=20
    ).drop("text_hash")
    assert_same_rows(
        scores_df,
        query_unigram_scores([(i, text, i % 2 == 0) for i, text in enumerate(TEXTS)]),
        1e-9,
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "ab"), (1, "ab"), (1, "abc"), (None, "b")]
    docs = support.with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "score", "key", "learn"
    )
    model = ReferencePpm(["ab", "ab", "abc"], 4)
    scores_df = compute_ppm_scores(docs, F.col("doc_id") > 0, broadcast_keys=2).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scores_df, [(doc_id, model.score(text)) for doc_id, text in rows[1:]], 1e-9
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    assert_same_rows(
        compute_ppm_scores(create_documents_df(spark, ["abc"]), F.lit(False)).select(
            "bits_per_byte"
        ),
        [(8.0,)],
    )
    assert (
        compute_ppm_scores(create_documents_df(spark, []), F.lit(True)).collect() == []
    )
    assert (
        compute_unigram_scores(create_documents_df(spark, []), F.lit(True)).collect()
        == []
    )


def test_corpus_scores_use_ten_percent_holdout(spark, generated_exports):
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(str(row["doc_id"]).encode()) % 10 != 0)
        for row in support.read(generated_exports, "documents")
    ]
    model = ReferencePpm([text for _, text, is_train in rows if is_train], 4)
    baseline = {doc_id: values for doc_id, *values in query_unigram_scores(rows)}
    expected = [
        (doc_id, not is_train, *baseline[doc_id], model.score(text))
        for doc_id, text, is_train in rows
    ]
    assert_same_rows(
        queries.language_model_scores(spark, generated_exports).drop("bits_per_byte"),
        expected,
        1e-9,
    )
