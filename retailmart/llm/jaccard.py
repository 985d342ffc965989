"""An exact n-gram Jaccard self-join, as a blocked sparse product of the document-by-n-gram matrix with its transpose.

At threshold ``t``, sets of sizes ``a`` and ``b`` are linked when they share at least ``t / (1 + t) * (a + b)`` n-grams,
so each shares at least a fraction ``t`` of its own. These bounds prune the matrix without losing any links:

1. Rows with too many singleton n-grams (found in no other row) are dropped, and identical rows are deduplicated.
2. The remaining rows are partitioned into bounded blocks by MinHash bucket (``family``) to co-locate similar rows.
3. In a bucket too large for one block, the rows close to its representative (``hub``) form a core, whose links follow
   from the bounds. A core is never multiplied with itself, so a huge near-duplicate cluster takes linear time.
4. Prefix filtering: two blocks form a tile only if they share an n-gram rare enough to be a linked pair's first match.
5. Each task multiplies a tile's blocks and keeps the overlaps that meet the bound. It emits a spanning forest and a
   link count per row instead of the pairs.

Any one text, n-gram or bucket may cover a large fraction of the rows, so joins on them salt their hot keys.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    offsets_of,
    owners,
    concat_ranges,
    run_start_mask,
)
from retailmart.llm.components import find_connected_components
from retailmart.llm.frames import store, materialize_and_clean_up
from retailmart.llm.texts import SPLIT_AT_SPACE, TokenizedTexts, make_text_udf
from retailmart.operators.joins import skew_join
from retailmart.operators.ranking import top_n_per_group

_ROW_COLUMNS = ("node", "copies", "size", "grams")
# Minimum entries counted per row when sizing a block, so one limit bounds both its rows and its entries.
_MIN_ROW_ENTRIES = 512
_PANEL_COLUMNS = 2048
# The prefilter's n-gram sample fraction, as a multiple of the largest singleton fraction a linked row can have.
_PREFILTER_MARGIN = 1.6


def cluster_near_duplicates(
    documents: DataFrame,
    n: int = 5,
    percent: int = 80,
    block_rows: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each document in ``documents`` (``doc_id``, ``text``).

    A document's shingles are its distinct word n-grams, split on whitespace with A-Z lower-cased and compared by 64-bit
    hash; a text with fewer than ``n`` words is one shingle. Documents are linked if their Jaccard similarity is at
    least ``percent`` percent. ``component_id`` is the minimum id in the connected component, and ``n_links`` counts
    directly linked documents. If ``count_links`` is false, that column is omitted and cores include every row linked
    to the representative.

    A null or blank text has no shingles and no links. Rows are deduplicated by id, keeping the maximum text. A row with
    a null id has no links and a null component. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return materialize_and_clean_up(
        texts.sparkSession, partial(_groups, texts, n, percent, block_rows, count_links)
    )


def _groups(
    texts: DataFrame, n: int, percent: int, block_rows: int, count_links: bool
) -> DataFrame:
    shingle_sets = store(
        _prefilter_shingle_sets(texts.dropna(subset="doc_id"), n, percent)
    )
    distinct_sets = store(
        shingle_sets.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("grams").alias("grams"),
        )
    )
    blocks = _assign_blocks(
        _mark_cores(
            _keep_shared_shingles(distinct_sets, percent),
            percent,
            block_rows,
            count_links,
        ),
        block_rows,
    )
    links = store(
        _multiply(_tiles(blocks, percent), blocks, percent).union(
            _compute_core_links(blocks)
        )
    )

    forest = (
        links.filter(F.col("root") < F.col("node"))
        .select("node", "root")
        .toDF("high", "low")
    )
    node_results = store(
        distinct_sets.drop("grams")
        .join(find_connected_components(forest), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    )
    output_columns = {
        "component_id": F.coalesce("component", "node"),
        "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
    }
    candidate_docs = skew_join(
        shingle_sets.drop("grams").dropna(subset="fingerprint"),
        node_results,
        "fingerprint",
    )
    candidate_docs = candidate_docs.withColumns(output_columns).select(
        "doc_id", "n_shingles", *output_columns
    )
    null_id_docs = texts.filter(F.isnull("doc_id")).select(
        "doc_id", F.size(hash_shingles("text", n))
    )
    isolated_docs = (
        shingle_sets.filter(F.isnull("fingerprint"))
        .select("doc_id", "n_shingles")
        .union(null_id_docs)
    )
    clusters = candidate_docs.union(isolated_docs.select("*", "doc_id", F.lit(0)))
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row of each cluster from :func:`cluster_near_duplicates`, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, n, percent, count_links=False)
    duplicate_ids = store(
        clusters.filter(F.col("component_id") < F.col("doc_id")).select("doc_id")
    )
    keyed_docs = documents.dropna(subset="doc_id").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduped = top_n_per_group(
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti"),
        ["doc_id"],
        [F.desc("row.text")],
        1,
    )
    return deduped.select("row.*").union(documents.filter(F.isnull("doc_id")))


def hash_shingles(text: Column | str, n: int = 5, share: float = 1.0) -> Column:
    """Return a text's distinct word n-gram hashes, limited to a fixed fraction (``share``) of the hash space."""
    return make_text_udf(partial(_build_shingle_sets, n, share), "array<long>")(text)


def _build_shingle_sets(n: int, share: float, texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts(texts, SPLIT_AT_SPACE)
    starts = offsets_of(words.counts + n - 1)
    padded = np.zeros(starts[-1] + n - 1, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    grams = padded[: starts[-1]]
    for shift in range(1, n):
        grams = grams * GOLDEN_RATIO_64 + padded[shift : shift + len(grams)]
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    grams = mix64(grams[concat_ranges(starts[:-1], counts)])
    offsets = offsets_of(counts)
    for start, end in pairwise(offsets):
        grams[start:end].sort()
    is_run_start = run_start_mask(grams)
    is_run_start[offsets[:-1][counts > 0]] = True
    selected_idx = np.flatnonzero(is_run_start & (grams < int(share * 2**64)))
    return to_list_array(
        np.searchsorted(selected_idx, offsets), grams[selected_idx].view(np.int64)
    )


def _prefilter_shingle_sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Return each document's shingle count, plus its set and fingerprint unless singleton n-grams rule out any link.

    Counting over a sample of the hash space can only underestimate the singleton n-grams, and prunes most documents
    at a fraction of the shuffle cost.
    """
    share = _PREFILTER_MARGIN * (101 - percent) / 100
    entries = texts.select(
        "doc_id", F.explode(hash_shingles("text", n, share)).alias("gram")
    )
    doc_freqs = entries.groupBy("gram").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    singleton_counts = store(
        doc_freqs.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )

    deduped = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.count("*").alias("versions")
    )
    shingle_sets = deduped.join(singleton_counts, "doc_id", "left").withColumn(
        "grams", hash_shingles("text", n)
    )
    size = F.size("grams").cast("long")
    is_pruned = (F.col("versions") == 1) & (
        100 * (size - F.coalesce("private", F.lit(0))) < percent * size
    )
    is_candidate = (size > 0) & ~is_pruned
    fingerprint = F.struct(
        F.xxhash64("grams").alias("first"), F.xxhash64(size, "grams").alias("second")
    )
    return shingle_sets.select(
        "doc_id",
        size.alias("n_shingles"),
        F.when(is_candidate, fingerprint).alias("fingerprint"),
        F.when(is_candidate, F.col("grams")).alias("grams"),
    )


def _keep_shared_shingles(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Keep only each row's shared n-grams, rarest first, and drop rows with too few to meet the threshold."""
    entries = distinct_sets.select(
        "node", "copies", F.size("grams").cast("long").alias("size"), "grams"
    )
    entries = entries.select("node", "copies", "size", F.explode("grams").alias("gram"))
    shared_grams = store(
        entries.groupBy("gram")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    rows = skew_join(entries, shared_grams, "gram").groupBy("node", "copies", "size")
    rows = rows.agg(
        F.sort_array(F.collect_list(F.struct("holders", "gram")))
        .getField("gram")
        .alias("grams"),
        F.min("gram").alias("family"),
        F.sum("holders").alias("all_overlaps"),
    )
    return store(
        rows.filter(100 * F.size("grams").cast("long") >= percent * F.col("size"))
    )


def _block_count(block_rows: int) -> Column:
    """Return the number of blocks a group needs, at ``block_rows`` rows per block or fewer if the rows are long."""
    n_entries = F.sum(F.greatest("size", F.lit(_MIN_ROW_ENTRIES)))
    return F.ceil(n_entries / (block_rows * _MIN_ROW_ENTRIES)).alias("blocks")


def _mark_cores(
    df: DataFrame, percent: int, block_rows: int, count_links: bool
) -> DataFrame:
    """Add ``in_core`` based on each row's overlap with its bucket's ``hub``, the row that overlaps the others most.

    Two rows share at least the hub n-grams they both contain. With ``count_links``, a core is limited to rows for which
    this lower bound guarantees that every pair is linked. Otherwise each row only needs to be linked to the hub.
    """
    hub = F.max_by(
        F.struct("node", "size", "grams"),
        F.struct(F.col("all_overlaps") / F.col("size"), "node"),
    )
    buckets = df.groupBy("family").agg(_block_count(block_rows), hub.alias("hub"))
    hub_overlap = F.size(F.array_intersect("grams", "hub.grams")).cast("long")
    if count_links:
        in_core = (100 + percent) * (
            2 * hub_overlap - F.size("hub.grams")
        ) >= 2 * percent * F.col("size")
    else:
        is_linked = (100 + percent) * hub_overlap >= percent * (
            F.col("size") + F.col("hub.size")
        )
        in_core = is_linked | (F.col("node") == F.col("hub.node"))
    with_hubs = skew_join(
        df, store(buckets.filter(F.col("blocks") > 1)), "family", "left"
    )
    return store(
        with_hubs.select(
            *_ROW_COLUMNS, "family", (F.isnotnull("hub") & in_core).alias("in_core")
        )
    )


def _assign_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition the rows into blocks. A core's blocks share one ``unit``; every other block is its own unit."""
    df = df.withColumn("kind", F.struct("family", "in_core"))
    block_keys = ["family", "in_core", "lot"]
    with_block_counts = skew_join(
        df, store(df.groupBy("kind").agg(_block_count(block_rows))), "kind"
    )
    # Repartition explicitly, or the aggregation could reuse the join's partitioning, with a whole bucket in one task.
    partitioned = with_block_counts.withColumn(
        "lot", F.pmod(F.xxhash64("node"), "blocks")
    ).repartition(*block_keys)
    blocks = partitioned.groupBy(*block_keys).agg(
        F.min("node").alias("block"),
        F.collect_list(F.struct(*_ROW_COLUMNS)).alias("rows"),
    )
    return store(
        blocks.selectExpr(
            "block", "rows", "struct(in_core, if(in_core, family, block) AS id) AS unit"
        )
    )


def _compute_core_links(blocks: DataFrame) -> DataFrame:
    """Return ``(node, root, links)`` for core rows, as if each core had been multiplied with itself."""
    members = (
        blocks.filter("unit.in_core")
        .select("unit", F.inline("rows"))
        .select("unit", "node", "copies")
    )
    cores = store(
        members.groupBy("unit").agg(
            F.min("node").alias("root"), F.sum("copies").alias("members")
        )
    )
    return skew_join(members, cores, "unit").select(
        "node", "root", F.col("members") - F.col("copies")
    )


def _tiles(blocks: DataFrame, percent: int) -> DataFrame:
    """Return the candidate block pairs (``left``, ``right``) that may contain a link not internal to a core.

    Uses positional filtering: two rows overlap by at most the length of either row's suffix from their first shared
    n-gram. This gives each entry an upper bound, ``reach``, on the size of a matching row.
    """
    rows = blocks.select("unit", F.inline("rows")).withColumn(
        "shared", F.size("grams").cast("long")
    )
    prefix = F.slice(
        "grams",
        1,
        (F.col("shared") - F.floor(F.col("size") * percent / 100) + 1).cast("int"),
    )
    entries = rows.select(
        "unit", "size", "shared", F.posexplode(prefix).alias("position", "gram")
    )
    size_bound = F.floor(
        (F.col("shared") - F.col("position")) * (100 + percent) / percent
    ) - F.col("size")
    prefix_index = store(
        entries.groupBy("gram", "unit").agg(
            F.min("size").alias("size"), F.max(size_bound).alias("reach")
        )
    )
    pairs = prefix_index.alias("a").join(prefix_index.alias("b"), "gram")
    tiles = pairs.filter(
        "a.unit < b.unit AND a.size <= b.reach AND b.size <= a.reach"
    ).select("a.unit", "b.unit")
    tiles = tiles.toDF("left_unit", "right_unit").distinct()
    for side in ("left", "right"):
        tiles = tiles.join(
            blocks.select("unit", "block").toDF(f"{side}_unit", side), f"{side}_unit"
        )
    return tiles.select("left", "right").union(
        blocks.filter("NOT unit.in_core").select("block", "block")
    )


def _multiply(tiles: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, root, links)`` for each linked row per tile: its local component's minimum node and link count."""
    for side in ("left", "right"):
        tiles = tiles.join(
            blocks.select("block", "rows").toDF(side, f"{side}_rows"), side
        )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left_rows"], batch["right_rows"], strict=True)
            links = [
                _compute_tile_links(
                    _IncidenceBlock(left.values), _IncidenceBlock(right.values), percent
                )
                for left, right in pairs
            ]
            yield pa.record_batch(
                list(np.concatenate(links, axis=1)), ["node", "root", "links"]
            )

    return tiles.mapInArrow(multiply, "node long, root long, links long")


class _IncidenceBlock:
    """A block of incidence matrix rows in COO format: entry ``i`` is at row ``owners[i]``, column ``grams[i]``."""

    def __init__(self, rows: pa.StructArray):
        *numeric_columns, grams = rows.flatten()
        self.nodes, self.copies, self.sizes = (
            column.to_numpy() for column in numeric_columns
        )
        self.grams = grams.flatten().to_numpy()
        self.owners = owners(grams.value_lengths().to_numpy())

    def panels(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the block's entries in ``columns`` (sorted ascending) as narrow, dense 0/1 matrices."""
        col_idx = np.searchsorted(columns, self.grams)
        for start in range(0, len(columns), _PANEL_COLUMNS):
            in_panel = (col_idx // _PANEL_COLUMNS == start // _PANEL_COLUMNS) & (
                columns.take(col_idx, mode="clip") == self.grams
            )
            panel = np.zeros(
                (len(self.nodes), min(_PANEL_COLUMNS, len(columns) - start)), np.float32
            )
            panel[self.owners[in_panel], col_idx[in_panel] - start] = 1
            yield panel


def _compute_tile_links(
    left: _IncidenceBlock, right: _IncidenceBlock, percent: int
) -> np.ndarray:
    """Compute pairwise overlaps over the blocks' shared columns and reduce the links to ``(node, root, links)``."""
    left_columns, right_columns = (
        grams[run_start_mask(grams)]
        for grams in map(np.sort, (left.grams, right.grams))
    )
    columns = np.intersect1d(left_columns, right_columns, assume_unique=True)
    overlap = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    for left_panel, right_panel in zip(
        left.panels(columns), right.panels(columns), strict=True
    ):
        overlap += (left_panel @ right_panel.T).astype(np.int64)
    is_linked = (100 + percent) * overlap >= percent * (
        left.sizes[:, None] + right.sizes
    )
    if left.nodes[0] == right.nodes[0]:
        is_linked = np.triu(is_linked, 1)

    nodes, node_idx = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    links = np.bincount(
        node_idx, np.concatenate([is_linked @ right.copies, left.copies @ is_linked])
    ).astype(np.int64)
    left_idx, right_idx = np.nonzero(is_linked)
    roots = _find_component_roots(
        len(nodes), node_idx[left_idx], node_idx[len(left.nodes) + right_idx]
    )
    return np.stack([nodes, nodes[roots], links])[:, links > 0]


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the minimum index in its connected component, given edges ``(src, dst)``."""
    roots = np.arange(count)
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        roots = roots[roots]
    return roots
