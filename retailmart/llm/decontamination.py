"""Benchmark contamination detection for training text, using one FM-index per corpus shard.

The corpus is never shuffled. Each task splits its documents into shards of a few megabytes, indexes each shard's words
and searches it for every benchmark window. The benchmark is broadcast in size-limited blocks, with one pass per block.
Overlapping matches are merged within the task, so a highly repetitive passage produces a single span.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    bounded_slices,
    to_list_array,
    offsets_of,
    owners,
    concat_ranges,
    run_start_mask,
)
from retailmart.llm.fm_index import FmIndex
from retailmart.llm.frames import let
from retailmart.llm.texts import SPLIT_AT_PUNCTUATION, TokenizedTexts, make_text_udf
from retailmart.sources.scratch import IterationCheckpointer

_DOCUMENT_END, _FIRST_WORD = 1, 2
_SPAN_BOUNDARY_FIELDS = ("word_starts", "word_ends", "starts", "ends")
_ITEM_BATCH_SIZE = 1 << 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each row of ``documents`` (``text``) with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window``
    consecutive words of a benchmark item, or the whole item if it is shorter. A hit is a word inside a window match.

    Adds or replaces these columns: ``n_words``; ``n_hit``; ``item_ids``, the matched items in ascending order;
    ``spans``, the merged ``(start, end)`` ranges to remove, as zero-based code point offsets; and ``contaminated``,
    true if there are hits and they make up at least ``percent`` percent of the words.

    Null and empty texts have no words, in either input. Rows are evaluated independently, so duplicate documents are
    preserved. Benchmark items are deduplicated, and an item with a null id produces hits but is omitted from
    ``item_ids``. An empty benchmark produces no hits.
    """
    items = benchmark.select("item_id", "text").distinct()
    n_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // block_bytes
    )
    element_types = dict.fromkeys(_SPAN_BOUNDARY_FIELDS, "int") | {
        "item_ids": dict(items.dtypes)["item_id"]
    }
    schema = ", ".join(
        [
            "n_words long",
            *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
        ]
    )
    temp_name = "_" * max(map(len, documents.columns)) + "found"
    matches = F.col(temp_name)
    checkpointer = IterationCheckpointer()
    for block in range(n_blocks):
        block_df = items.filter(
            F.col("text").isNotNull()
            & (F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block)
        )
        windows = documents.sparkSession.sparkContext.broadcast(
            _build_benchmark_windows(block_df.toArrow(), window)
        )
        block_matches = make_text_udf(
            partial(_search_shard, windows), schema, shard_bytes
        )("text")
        if block == 0:
            documents = documents.withColumn(temp_name, block_matches)
        else:
            documents = checkpointer.store(documents).withColumn(
                temp_name, let(block_matches, partial(_combine, matches))
            )

    hit_spans = _merge_spans(matches.word_starts, matches.word_ends)
    n_hit = F.aggregate(
        hit_spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return documents.withColumns(
        {
            "n_words": matches.n_words,
            "n_hit": n_hit,
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(matches.item_ids))
            ),
            "spans": _merge_spans(matches.starts, matches.ends),
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * matches.n_words),
        }
    ).drop(temp_name)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving all columns unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, window, percent)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, so the rest of a document that quotes a benchmark can be kept."""
    starts = F.array_prepend(spans.getField("end"), 0)
    ends = F.array_append(spans.getField("start"), F.length(text))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


def _combine(earlier: Column, new: Column) -> Column:
    merged_fields = (
        F.concat(earlier[name], new[name]).alias(name)
        for name in (*_SPAN_BOUNDARY_FIELDS, "item_ids")
    )
    return F.struct(new.n_words.alias("n_words"), *merged_fields)


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping spans: sort starts and ends separately, then split where a start exceeds the previous end."""

    def merge(bounds: Column) -> Column:
        sorted_starts, sorted_ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            sorted_starts,
            lambda start, i: F.coalesce(start > F.get(sorted_ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda end, i: F.coalesce(F.get(sorted_starts, i + 1) > end, F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(F.array(F.sort_array(starts), F.sort_array(ends)), merge)


def _build_benchmark_windows(items: pa.Table, window: int) -> dict:
    """Dictionary-encode a benchmark block's words and compute the end offset, length and item of each window."""
    words = TokenizedTexts(items["text"].combine_chunks(), SPLIT_AT_PUNCTUATION)
    encoded = words.strings().dictionary_encode()
    lengths = np.minimum(words.counts, window)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "ends": concat_ranges(words.offsets[:-1] + lengths, counts).astype(np.int32),
        "lengths": np.repeat(lengths, counts).astype(np.int32),
        "items": owners(counts).astype(np.int32),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(block: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Index one shard and return each text's word count, matched spans and matched benchmark item ids."""
    windows = block.value
    words = TokenizedTexts(texts, SPLIT_AT_PUNCTUATION)
    encoded = words.strings().dictionary_encode()
    sequence = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END
    )
    index = FmIndex(sequence)
    position_to_text = owners(words.counts + 1)
    symbols = (
        pc.add(pc.index_in(windows["vocabulary"], encoded.dictionary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(
        symbols[windows["words"]], windows["ends"], windows["lengths"]
    )

    # Distinct phrases of equal length cannot start at the same word, so each iteration has at most one match per word.
    match_lengths = np.zeros(len(sequence), np.int64)
    text_item_pairs = np.zeros(0, np.int64)
    for length in np.unique(windows["lengths"][counts > 0]):
        matched = np.flatnonzero((counts > 0) & (windows["lengths"] == length))
        # Deduplicate windows so each phrase is located once, regardless of how many items contain it.
        row_item_pairs, window_idx = np.unique(
            _pack_pairs(rows[matched], windows["items"][matched]), return_index=True
        )
        first_rows, items = _unpack_pairs(row_item_pairs)
        phrase_offsets = np.flatnonzero(run_start_mask(first_rows))
        occurrences = counts[matched[window_idx[phrase_offsets]]]
        positions = index.locate(concat_ranges(first_rows[phrase_offsets], occurrences))
        match_lengths[positions] = length

        text_idx, phrase_idx = _unpack_pairs(
            np.unique(_pack_pairs(position_to_text[positions], owners(occurrences)))
        )
        item_counts = np.diff(phrase_offsets, append=len(row_item_pairs))[phrase_idx]
        for batch in bounded_slices(item_counts, _ITEM_BATCH_SIZE):
            batch_items = items[
                concat_ranges(phrase_offsets[phrase_idx[batch]], item_counts[batch])
            ]
            text_item_pairs = np.union1d(
                text_item_pairs,
                _pack_pairs(
                    np.repeat(text_idx[batch], item_counts[batch]), batch_items
                ),
            )

    def group_by_text(
        text_idx: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        return to_list_array(
            offsets_of(np.bincount(text_idx, minlength=len(texts))), values
        )

    covered_spans = _find_covered_spans(match_lengths)
    text_idx = position_to_text[covered_spans[0]]
    start, end = covered_spans - text_idx
    bounds = [
        start - words.offsets[text_idx],
        end - words.offsets[text_idx],
        *words.character_spans(text_idx, start, end - 1),
    ]
    spans = (group_by_text(text_idx, bound.astype(np.int32)) for bound in bounds)
    matched_texts, matched_items = _unpack_pairs(text_item_pairs)
    columns = [
        words.counts,
        *spans,
        group_by_text(matched_texts, windows["item_ids"].take(matched_items)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", *_SPAN_BOUNDARY_FIELDS, "item_ids"]
    )


def _find_covered_spans(match_lengths: np.ndarray) -> np.ndarray:
    """Merge overlapping matches into span starts and ends, given the longest match length starting at each word."""
    starts = np.flatnonzero(match_lengths)
    ends = np.maximum.accumulate(starts + match_lengths[starts])
    is_span_start = starts >= np.append(0, ends)[:-1]
    return np.stack([starts[is_span_start], ends[np.roll(is_span_start, -1)]])


def _pack_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack index pairs into single integers, preserving their lexicographic order."""
    return major << 32 | minor


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << 32)
