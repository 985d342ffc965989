import os
import random
import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from retailmart.llm import queries
from retailmart.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, table

EOS_TOKEN_ID = 2
# Fragments that could make a word normalize or split differently in isolation than within a text.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0 ̸́하eaZΣİ7'!=,.…",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_rows(
    texts: list[tuple[int, str | None]], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in texts
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(texts, offsets, encoded, strict=False)
    ]


def expected_listing(texts: list[tuple[int, str | None]]) -> list[tuple]:
    return [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in expected_rows(texts)
    ]


@pytest.mark.parametrize(
    "name, by_words", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_across_multiple_shards(spark, configure, tmp_path, name, by_words):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(200)),
    ]
    write_token_files(
        create_documents_df(spark, texts),
        str(tmp_path),
        get_tokenizer_path(name),
        EOS_TOKEN_ID,
        by_words,
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        expected_rows(list(enumerate(texts)), name),
    )


def test_orc_files_support_stripe_splits_and_bloom_filter_pruning(
    spark, configure, tmp_path
):
    docs = spark.range(20_000).selectExpr("2 * id AS doc_id", "md5(string(id)) AS text")
    configure("spark.sql.shuffle.partitions", "1")
    write_token_files(
        docs,
        str(tmp_path),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        by_words=True,
        stripe_bytes=1 << 16,
    )
    (orc_path,) = tmp_path.glob("tokens/*.orc")
    assert (
        orc.ORCFile(orc_path).nstripes > 2
        and orc.ORCFile(orc_path).row_index_stride == 1000
    )

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = read_token_files(spark, str(tmp_path)).filter(
            f"doc_id = {doc_id}"
        )
        assert (
            f"EqualTo(doc_id,{doc_id})" in get_physical_plan(filtered_df)
            and len(filtered_df.collect()) == 1 - doc_id % 2
        )
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(12_344) <= 1000
    assert count_scanned_rows(12_345) == 0
    configure("spark.sql.files.maxPartitionBytes", str(orc_path.stat().st_size // 3))
    assert (
        read_token_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_writes_duplicate_and_null_ids_and_rejects_overwrite(spark, tmp_path):
    rows = [(None, "no id"), (5, "twice"), (5, "twice"), (7, None)]
    docs = support.with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "shard", "ids", "offset"
    )
    write_token_files(docs, str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID)
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected_rows(rows))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID)


def test_by_words_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            create_documents_df(spark, ["a"]),
            str(tmp_path),
            get_tokenizer_path("byte_bpe_50k.json"),
            EOS_TOKEN_ID,
            True,
        )


def test_handles_empty_input(spark):
    assert queries.write_and_list_tokens(create_documents_df(spark, [])).collect() == []


def test_listing_matches_tokenizer_output(spark, generated_exports):
    texts = sorted(
        (row["doc_id"], row["text"])
        for row in support.read(generated_exports, "documents")
    )
    assert_same_rows(
        queries.token_file_listing(spark, generated_exports), expected_listing(texts)
    )
