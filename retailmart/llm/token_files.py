"""Store tokenized documents as ORC shards that a trainer can scan by stripe or query by document id.

``<path>/tokens`` has one row per document, sorted by id within and across files. ORC stores the token ids with integer
run-length encoding, and keeps a row index and a Bloom filter on ``doc_id`` for every thousand documents. Readers can
therefore split files at stripe boundaries and skip stripes and row groups that cannot contain a requested id.
``<path>/shards`` has each file's offset in the global token stream. It is written last and acts as a completion marker.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from retailmart.llm.arrays import to_list_array, offsets_of
from retailmart.llm.texts import TokenizedTexts, pack_texts, slices_by_bytes

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 3 << 20
_ENCODED_BYTES = 1 << 13
_MAX_CACHE_BYTES = 48 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_words: bool = False,
    stripe_bytes: int = 32 << 20,
) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``eos_id`` to each, and write them to a new directory.

    ``tokenizer_path`` points to a definition for the ``tokenizers`` library; no special tokens are added. Set
    ``by_words`` if the tokenizer drops whitespace and splits on punctuation. Each distinct word is then encoded once,
    which produces the same ids much faster.

    Null texts are treated as empty. Every row is written: duplicate ids are adjacent and ordered deterministically,
    and null ids come first. Empty input produces an empty dataset. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    probe = pa.array(
        [
            " Two  words,\n\tand more.\r\n",
            *(f"it{char}s a{char}{char}" for char in string.punctuation),
        ]
    )
    if by_words and _CachedWordEncoder(definition).encode(probe) != _TextEncoder(
        definition
    ).encode(probe):
        raise ValueError(
            f"{tokenizer_path} keeps white space or joins punctuation, so it cannot be applied by words"
        )
    state = spark.sparkContext.broadcast({"definition": definition})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in state.value:
            state.value["encoder"] = (_CachedWordEncoder if by_words else _TextEncoder)(
                state.value["definition"]
            )
        tokens_written = 0
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _SLICE_BYTES):
                encoded = state.value["encoder"].encode(batch["text"][chunk])
                ids = np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
                )
                offsets = encoded.offsets.to_numpy() + np.arange(len(encoded) + 1)
                key_cols = {name: batch[name][chunk] for name in ("doc_id", "shard")}
                span_cols = {
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {**key_cols, **span_cols, "ids": to_list_array(offsets, ids)}
                )
                tokens_written += len(ids)
            pa.default_memory_pool().release_unused()

    sort_keys = "doc_id", F.xxhash64("text")
    shards = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        *sort_keys
    )
    tokens = (
        shards.sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
    )
    orc_options = {
        "orc.bloom.filter.columns": "doc_id",
        "orc.row.index.stride": 1000,
        "orc.stripe.size": stripe_bytes,
    }
    tokens.write.options(**orc_options).orc(f"{path}/tokens")
    _write_shard_offsets(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's offset in the global token stream.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shard_starts = dict(
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards").collect()
    )
    starts_json = str(
        [
            shard_starts.get(shard, 0)
            for shard in range(max(shard_starts, default=0) + 1)
        ]
    )
    start = F.from_json(F.lit(starts_json), "array<long>")[F.col("shard")] + F.col(
        "offset"
    )
    return tokens.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _write_shard_offsets(spark: SparkSession, path: str) -> None:
    """Write each shard's start offset, computed from the output files so that it stays correct after task retries."""
    sizes = sorted(
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    starts = offsets_of([size for _, size in sizes])[:-1]
    manifest = pa.table(
        {
            "shard": pa.array([shard for shard, _ in sizes], pa.int32()),
            "shard_start": starts,
        }
    )
    spark.createDataFrame(manifest).coalesce(1).write.orc(f"{path}/shards")


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        encoded = [self._ids(text or "") for text in texts.to_pylist()]
        return to_list_array(
            offsets_of([len(ids) for ids in encoded]), np.concatenate(encoded)
        )


class _CachedWordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(self, definition: str):
        super().__init__(definition)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = _build_byte_mask(
            set(string.punctuation) - set(added_token_chars)
        )
        # Register the space as a delimiter token so that many words can be encoded in one call and split afterwards.
        self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._space = self._tokenizer.token_to_id(" ")
        self._known = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = TokenizedTexts(texts, _WHITESPACE_TO_SPACE)
        return self._joined(segments.strings(), segments.offsets, self._encode_spaced)

    @staticmethod
    def _joined(
        segments: pa.Array,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Encode each distinct segment once, then concatenate the token ids of each group defined by ``offsets``."""
        dict_array = segments.dictionary_encode()
        encoded = encode(dict_array.dictionary).take(dict_array.indices)
        return to_list_array(encoded.offsets.to_numpy()[offsets], encoded.values)

    def _encode_spaced(self, segments: pa.Array) -> pa.ListArray:
        """Encode whitespace-delimited segments, splitting them further wherever punctuation follows a letter."""
        data, offsets = pack_texts(segments)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            _build_byte_mask(string.ascii_letters)[codes[:-1]]
            & self._ends_word[codes[1:]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return self._joined(
            words, np.searchsorted(boundaries, offsets), self._encode_distinct
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._known["word"], words)
        is_new = np.ones(len(words), bool)
        is_new[positions.drop_null().to_numpy()] = False
        new_words = words.filter(is_new)
        encoded = [
            self._encode_each(new_words[chunk])
            for chunk in slices_by_bytes(new_words, _ENCODED_BYTES)
        ]
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks(),
            }
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        # Frequent words are cached early, so evict the newer half when the cache is full.
        retained = (
            self._known[: len(self._known) // 2]
            if self._known.nbytes > _MAX_CACHE_BYTES
            else self._known
        )
        self._known = (
            pa.concat_tables([retained, new_entries]) if len(new_entries) else retained
        )
        return ids.take(
            np.argsort(
                np.concatenate(
                    [positions.drop_null().to_numpy(), np.flatnonzero(is_new)]
                )
            )
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        ids = self._ids(" " + pack_texts(words, after=b" ")[0].decode())
        space_idx = np.flatnonzero(ids == self._space)
        return to_list_array(
            space_idx - np.arange(len(words) + 1), np.delete(ids, space_idx)
        )
