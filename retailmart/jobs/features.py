"""Build purchase features from orders: index dictionaries, user-SKU pair files and the purchase matrix."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators import encoding, purchases
from retailmart.operators.joins import FREQUENCY_COLUMN
from retailmart.session import run_concurrently
from retailmart.sources import pair_files, schemas
from retailmart.sources.scratch import materialize
from retailmart.sources.tables import overwrite_tables
from retailmart.sources.warehouse import Warehouse

# Export paths for the index pairs, relative to the warehouse root.
PAIR_CSV_FOLDER = "exports/user_sku_mapping.csv"
PAIR_TEXT_FOLDER = "exports/user_sku_mapping.txt"

_DICTIONARIES = {"user": schemas.USER_DICTIONARY, "sku": schemas.SKU_DICTIONARY}


def read_purchase_inputs(
    warehouse: Warehouse,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the order lines, the order headers and the latest SKU snapshot."""
    lines = warehouse.read(schemas.ORDER_LINES)
    headers = warehouse.read(schemas.ORDER_HEADERS)
    return lines, headers, warehouse.latest(schemas.DIM_SKUS)


def materialize_purchases(warehouse: Warehouse) -> DataFrame:
    """Materialize all purchases in scratch storage."""
    return materialize(purchases.find_purchases(*read_purchase_inputs(warehouse)))


def materialize_purchased_ids(warehouse: Warehouse) -> DataFrame:
    """Materialize all buyer and purchased SKU IDs in scratch storage, each with the load it first appeared in."""
    return materialize(purchases.find_purchased_ids(*read_purchase_inputs(warehouse)))


def materialize_target_purchases(warehouse: Warehouse) -> DataFrame:
    """Materialize the target users' purchases in scratch storage."""
    lines, headers, skus = read_purchase_inputs(warehouse)
    headers = materialize(
        purchases.filter_purchases_by_users(
            headers, warehouse.read(schemas.TARGET_USERS)
        )
    )
    return materialize(purchases.find_purchases(lines, headers, skus))


def materialize_dated_purchases(warehouse: Warehouse) -> DataFrame:
    """Materialize all purchases in scratch storage, each with its first order date."""
    return materialize(purchases.find_dated_purchases(*read_purchase_inputs(warehouse)))


def user_sku_mapping(warehouse: Warehouse) -> DataFrame:
    """Assign zero-based indices to buyers and SKUs, and return the mapping.

    Overwrites the mapping table, both index tables, and the CSV and text exports.
    """
    pairs = materialize_purchases(warehouse)
    user_index, sku_index = purchases.index_ids(pairs)
    mapping = purchases.format_pairs(
        purchases.apply_index(pairs, user_index, sku_index)
    )
    overwrite_tables(
        (warehouse.table(schemas.USER_SKU_MAPPING), mapping),
        (warehouse.table(schemas.USER_INDEX), user_index.drop(FREQUENCY_COLUMN)),
        (warehouse.table(schemas.SKU_INDEX), sku_index.drop(FREQUENCY_COLUMN)),
    )
    mapping = warehouse.read(schemas.USER_SKU_MAPPING)
    run_concurrently(
        warehouse.spark,
        partial(pair_files.export_csv, mapping, warehouse.folder(PAIR_CSV_FOLDER).path),
        partial(
            pair_files.export_text, mapping, warehouse.folder(PAIR_TEXT_FOLDER).path
        ),
    )
    return mapping


def read_exported_pairs(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Read user-SKU pairs from ``folder``, which defaults to the CSV export of :func:`user_sku_mapping`."""
    return pair_files.read_pairs(
        warehouse.spark.read, folder or warehouse.folder(PAIR_CSV_FOLDER).path
    )


def exported_purchases(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Deduplicate the result of :func:`read_exported_pairs` and materialize it so the files are parsed only once."""
    return materialize(purchases.distinct_pairs(read_exported_pairs(warehouse, folder)))


def rebuild_purchase_matrix(
    warehouse: Warehouse, folder: str | None = None, *, pairs: DataFrame | None = None
) -> DataFrame:
    """Rebuild the purchase matrix table from a folder of pair files, and return it.

    Pass ``pairs`` to reuse an existing :func:`exported_purchases` result for the folder.
    """
    if pairs is None:
        pairs = materialize(
            read_exported_pairs(warehouse, folder).select(*purchases.PAIR_COLUMNS)
        )
    return warehouse.table(schemas.PURCHASE_MATRIX).overwrite(
        encoding.build_purchase_matrix(pairs)
    )


def one_hot_encode_exported_pairs(
    warehouse: Warehouse, folder: str | None = None
) -> DataFrame:
    """One-hot encode the SKU label of each pair in ``folder``, parsing the files only once."""
    return encoding.one_hot_encode_purchases(
        materialize(
            read_exported_pairs(warehouse, folder).select("user_id", "sku_label")
        )
    )


def rebuild_buyer_features(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Rebuild the buyer feature vectors and the feature index dictionary, and return both as stored."""
    vectors = warehouse.table(schemas.BUYER_FEATURES)
    dictionary = warehouse.table(schemas.FEATURE_DICTIONARY)
    feature_dfs = encoding.build_buyer_features(
        materialize_purchases(warehouse), warehouse.latest(schemas.DIM_USERS)
    )
    overwrite_tables(*zip((vectors, dictionary), feature_dfs, strict=True))
    return vectors.read(extra_columns=True), dictionary.read()


def extend_dictionaries(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Append each new ``kind, id`` to the persistent dictionaries with the next available index.

    Existing indices are unchanged, so stored matrices stay valid. Each extension is written atomically as one new
    partition, so it cannot leave index gaps. Returns every ``kind, id, dense_index``, with ``is_new`` flagging the
    entries added by this call.
    """

    def extend_dictionary(kind: str) -> DataFrame:
        table = warehouse.table(_DICTIONARIES[kind])
        existing = table.read()
        size = existing.count()
        new_ids = ids.filter(F.col("kind") == kind).join(existing, "id", "left_anti")
        new_entries = purchases.dense_index(new_ids, "id", "dense_index", start=size)
        table.replace_partitions(new_entries.withColumn("first_index", F.lit(size)))
        return table.read().selectExpr(
            f"'{kind}' as kind", "id", "dense_index", f"dense_index >= {size} as is_new"
        )

    users, skus = run_concurrently(
        warehouse.spark, *(partial(extend_dictionary, kind) for kind in _DICTIONARIES)
    )
    return users.union(skus)
