"""Plans that build indices and binary feature vectors from orders and archived pair files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retailmart.functions.times import PYTHON_DAY_FORMAT
from retailmart.jobs import features
from retailmart.operators import encoding, purchases
from retailmart.plans.dates import HISTORY_END
from retailmart.sources import pair_files
from retailmart.sources.schemas import PAIR_LINES
from retailmart.sources.scratch import materialize
from retailmart.sources.warehouse import get_export_table, create_scratch_warehouse


def _read_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_files.parse_pairs(get_export_table(spark, data_dir, PAIR_LINES).read())


def archived_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the distinct purchases from the archived pair files in scratch space, so they are parsed once."""
    return materialize(purchases.distinct_pairs(_read_pair_lines(spark, data_dir)))


def user_sku_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build distinct user-SKU pairs with dense indices from all orders, then export and return them."""
    return features.user_sku_mapping(create_scratch_warehouse(spark, data_dir))


def extend_id_indices(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Index the ids loaded before ``history_end``, then extend the dictionaries to all ids without reindexing."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ids = features.materialize_purchased_ids(warehouse)
    features.extend_dictionaries(
        warehouse,
        ids.filter(ids.first_load < int(history_end.strftime(PYTHON_DAY_FORMAT))),
    )
    return features.extend_dictionaries(warehouse, ids)


def join_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and SKU ids of every order line with a buyer and a known SKU."""
    return purchases.join_purchases(
        *features.read_purchase_inputs(create_scratch_warehouse(spark, data_dir))
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-SKU pairs across all orders."""
    return purchases.distinct_pairs(join_purchases(spark, data_dir))


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a zero-based dense index, ordered by id."""
    return purchases.dense_index(
        join_purchases(spark, data_dir), "user_id", "user_index"
    )


def apply_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases with their dense user and SKU indices."""
    pairs = features.materialize_purchases(create_scratch_warehouse(spark, data_dir))
    return purchases.apply_index(pairs, *purchases.index_ids(pairs))


def format_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed purchases with each index pair formatted as ``user:sku``."""
    return purchases.format_pairs(apply_index(spark, data_dir))


def mapping_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` indexed purchases, ordered by user and SKU index."""
    return purchases.mapping_preview(format_pairs(spark, data_dir), n)


def export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the indexed purchases as ``(user,sku)`` lines and read the lines back."""
    output_dir = (
        create_scratch_warehouse(spark, data_dir).folder(features.PAIR_TEXT_FOLDER).path
    )
    pair_files.export_text(apply_index(spark, data_dir), output_dir)
    return spark.read.text(output_dir).toDF("line")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each SKU in the pair files a zero-based index, ordered by id."""
    return encoding.index_labels(_read_pair_lines(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each SKU in the pair files."""
    return encoding.one_hot_encode(index_labels(spark, data_dir)).select(
        "sku_id", "sku_index", "vector.*"
    )


def attach_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase in the pair files to its SKU's one-hot vector."""
    pairs = archived_pairs(spark, data_dir)
    encoded = encoding.attach_encoding(
        pairs, encoding.one_hot_encode(encoding.index_labels(pairs))
    )
    return encoded.select(*purchases.PAIR_COLUMNS, "vector.*")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the user and SKU one-hot vectors, in that order, for each purchase in the pair files."""
    encoded = pairs = archived_pairs(spark, data_dir)
    for kind, labels in zip(("user", "sku"), purchases.index_ids(pairs), strict=True):
        encoded = encoding.attach_encoding(
            encoded,
            encoding.one_hot_encode(labels, f"{kind}_index", kind),
            f"{kind}_id",
        )
    return encoding.assemble_features(encoded, ["user", "sku"]).select(
        *purchases.PAIR_COLUMNS, "features.*"
    )


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the purchased SKU ids for each user in the pair files."""
    return encoding.build_user_baskets(
        _read_pair_lines(spark, data_dir), "sku_id", "sku_ids"
    )


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse purchase matrix row for each user in the pair files."""
    return encoding.build_purchase_matrix(archived_pairs(spark, data_dir)).drop(
        "first_five"
    )


def format_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first five purchase matrix entries as text for each user in the pair files."""
    return encoding.build_purchase_matrix(archived_pairs(spark, data_dir)).select(
        "user_id", "first_five"
    )


def matrix_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five entries of the purchase matrix's first row."""
    return encoding.matrix_preview(format_features(spark, data_dir))


def buyer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each buyer's purchases and level as a feature vector for model training, and return the decoded table."""
    return encoding.decode_buyer_features(
        *features.rebuild_buyer_features(create_scratch_warehouse(spark, data_dir))
    )
