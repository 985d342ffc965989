"""Queries that run each text operator with production settings on a directory of ``<table>.parquet`` files.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark`` (``item_id``, ``text``),
``labels`` (``doc_id``, ``toxic``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``,
``turn``, ``role``, ``text``). Queries that train a model hold out one fold for evaluation.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm import (
    chat,
    decontamination,
    hamming,
    jaccard,
    language_id,
    licenses,
    mixing,
    ppm,
    reply_trees,
    token_files,
    toxicity,
    unigrams,
)
from retailmart.llm.frames import read_table, store
from retailmart.llm.sampling import assign_fold
from retailmart.sources import scratch

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MIXING_BLOCK_DOCUMENTS = 4
QUERY_SAMPLE_INTERVAL = 100


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, number of matched spans and a digest of the matched item ids."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    contamination_df = decontamination.find_contamination(
        documents, read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    digest_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *digest_cols, "contaminated", n_spans
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return jaccard.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses declared in each document."""
    documents = read_table(spark, sf_dir, "documents")
    return licenses.scan_licenses(documents).select(
        "doc_id", "license", "dice", "licenses"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a unigram baseline, both trained with a 10% holdout."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = assign_fold("doc_id", 10) == 0
    baseline_df = store(unigrams.compute_unigram_scores(documents, ~held_out))
    ppm_df = ppm.compute_ppm_scores(documents, ~held_out).withColumnsRenamed(
        {"doc_id": "ppm_id", "text_hash": "ppm_hash"}
    )
    joined_df = baseline_df.join(
        ppm_df, F.expr("doc_id <=> ppm_id AND text_hash = ppm_hash")
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return joined_df.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte"
    )


def hamming_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest embeddings to every 100th embedding, by Hamming distance between binary-quantized codes."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    codes_df = embeddings.select(
        F.col("vec_id").alias("id"), hamming.binary_quantize("embedding").alias("code")
    )
    return hamming.find_nearest_neighbors(
        codes_df, codes_df.filter(F.col("id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def token_file_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents into ORC shards and list the shard contents."""
    return write_and_list_tokens(read_table(spark, sf_dir, "documents"))


def write_and_list_tokens(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids.

    ``path`` defaults to a new directory in the shared scratch space, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    path = path or scratch.create_scratch_dir(spark, "tokens").location.path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(
        documents, path, tokenizer_path, EOS_TOKEN_ID, by_words=True
    )
    checksum = F.arrow_udf(_checksums, "long")("ids").alias("ids_crc32")
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def _checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_numpy())
        ],
        pa.int64(),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    model = language_id.train_language_model(documents.filter(~held_out))
    predictions_df = language_id.identify_languages(
        documents.select("doc_id", "text"), model
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format flat conversations, then hash the turns and loss spans parsed back from the formatted text."""
    formatted_df = chat.format_conversations(reply_trees.turns_to_messages(turns))
    loss_text = F.array_join(
        chat.extract_loss_texts(F.col("formatted"), "loss_spans"), ""
    )
    parsed_df = formatted_df.withColumns(
        {"turns": chat.parse_turns("formatted"), "loss": loss_text}
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 4) == 2


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table with a 25% holdout."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored_df = toxicity.score_toxicity(documents, toxicity_model(spark, sf_dir))
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def mixture_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule documents into a mixture that weights each source by the square root of its document count."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(
        documents, mixing.temperature_weights(documents), MIXING_BLOCK_DOCUMENTS
    )
