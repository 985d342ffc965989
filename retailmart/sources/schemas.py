"""Schema definitions for all tables.

Layers: ``source`` holds the shop's upstream data, ``ods`` the raw daily changes, ``dwd`` the cleaned dimensions and
facts, ``dws`` the aggregates, ``result`` the published reports and ``ml`` the recommender's tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key, partitioning and file format.

    ``key`` uniquely identifies a row within its partition. ``order_by`` lists the columns used to rank rows with the
    same key during deduplication. Reading a missing ``required`` table raises an error, since a job would otherwise
    overwrite its results with empty output; any other table reads as empty until it is first written. ``format`` is
    the file format: ``parquet`` or ``orc``.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    partition_by: str | None = None
    required: bool = False
    format: str = "parquet"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


ID = "bigint"
TIME = "timestamp_ntz"
MONEY = "decimal(16,2)"
MONEY_TOTAL = "decimal(26,2)"
FACTORS = "array<double>"

_USER_COLUMNS = dict(
    id=ID,
    login_name="string",
    nick_name="string",
    user_level="int",
    create_time=TIME,
    operate_time=TIME,
)
_SKU_COLUMNS = dict(
    id=ID,
    sku_name="string",
    sku_desc="string",
    category_id=ID,
    price=MONEY,
    create_time=TIME,
)
_AUDIT_COLUMNS = dict(
    dwd_insert_user="string",
    dwd_modify_user="string",
    dwd_insert_time=TIME,
    dwd_modify_time=TIME,
)
_ORDER_LINE_COLUMNS = dict(
    order_id=ID,
    sku_id=ID,
    sku_name="string",
    province_id=ID,
    region_id=ID,
    order_date=TIME,
    final_total_amount=MONEY,
)
_MONTH_COLUMNS = dict(year="int", month="int")
_GEOGRAPHY_COLUMNS = dict(
    province_id=ID, province_name="string", region_id=ID, region_name="string"
)
_CONSUMPTION_COLUMNS = (
    _MONTH_COLUMNS
    | _GEOGRAPHY_COLUMNS
    | dict(total_amount=MONEY_TOTAL, total_count="bigint", sequence="int")
)
_PRODUCT_SALES_COLUMNS = dict(
    sku_id=ID, sku_name="string", quantity="bigint", revenue=MONEY_TOTAL
)
_PURCHASE_COLUMNS = dict(user_id=ID, sku_id=ID)


def _daily_table_spec(
    name: str, layer: str, columns: Mapping[str, str], **options
) -> TableSpec:
    return TableSpec(
        name,
        layer,
        {**columns, "etl_date": "string"},
        partition_by="etl_date",
        **options,
    )


def _bucketed_table_spec(
    name: str, layer: str, columns: Mapping[str, str], **options
) -> TableSpec:
    return TableSpec(
        name, layer, {**columns, "bucket": "int"}, partition_by="bucket", **options
    )


USER_INFO = TableSpec("user_info", "source", _USER_COLUMNS)
SKU_INFO = TableSpec("sku_info", "source", _SKU_COLUMNS)
TARGET_USERS = TableSpec("target_users", "source", dict(user_id=ID), required=True)
PAIR_LINES = TableSpec(
    "pair_csv_lines",
    "source",
    dict(file_name="string", line_no="bigint", line_text="string"),
    required=True,
)

RAW_USERS = _daily_table_spec(
    "ods_user_info", "ods", _USER_COLUMNS, key=("id",), order_by=("operate_time",)
)
RAW_SKUS = _daily_table_spec(
    "ods_sku_info", "ods", _SKU_COLUMNS, key=("id",), order_by=("create_time",)
)

DIM_USERS = _daily_table_spec(
    "dim_user_info",
    "dwd",
    _USER_COLUMNS | _AUDIT_COLUMNS,
    key=("id",),
    order_by=("operate_time",),
)
DIM_SKUS = _daily_table_spec(
    "dim_sku_info",
    "dwd",
    _SKU_COLUMNS | _AUDIT_COLUMNS,
    key=("id",),
    order_by=("dwd_modify_time",),
)
DIM_PROVINCES = _daily_table_spec(
    "dim_province",
    "dwd",
    dict(id=ID, province_name="string"),
    key=("id",),
    required=True,
)
DIM_REGIONS = _daily_table_spec(
    "dim_region", "dwd", dict(id=ID, region_name="string"), key=("id",), required=True
)
ORDER_HEADERS = _daily_table_spec(
    "fact_order_info", "dwd", dict(order_id=ID, user_id=ID), required=True
)
ORDER_LINES = _daily_table_spec(
    "fact_order_detail", "dwd", _ORDER_LINE_COLUMNS, required=True
)

DELETED_IDS = TableSpec(
    "deleted_ids",
    "dwd",
    dict(kind="string", id=ID, deleted_on="string", last_seen="string"),
)
# The load job writes this table's partition directories itself, by year, month and load run.
MONTHLY_LINES = TableSpec(
    "order_detail_by_month",
    "dwd",
    {**ORDER_LINES.columns, **_MONTH_COLUMNS, "load_run": "int"},
)
WIDE_LINES = TableSpec(
    "wide_order_detail",
    "dwd",
    dict(ORDER_LINES.columns, user_id=ID, user_level="int", user_version_time=TIME)
    | dict(
        category_id=ID,
        price=MONEY,
        sku_version_time=TIME,
        province_name="string",
        region_name="string",
    ),
)

CHECKED_LINES = TableSpec(
    "checked_order_detail",
    "dwd",
    {**ORDER_LINES.columns, "reasons": "array<string>", "destination": "string"},
    partition_by="destination",
)
CLEAN_LINES = TableSpec("clean_order_detail", "dwd", ORDER_LINES.columns)
QUARANTINED_LINES = TableSpec(
    "quarantined_order_detail",
    "dwd",
    {**ORDER_LINES.columns, "reasons": "array<string>"},
)

_CONSUMPTION_KEY = ("year", "month", "province_id", "region_id")
PROVINCE_CONSUMPTION = TableSpec(
    "province_consumption_day_aggr",
    "dws",
    _CONSUMPTION_COLUMNS | dict(uuid="string"),
    key=_CONSUMPTION_KEY,
)
CLOSED_CONSUMPTION = TableSpec(
    "province_consumption_closed",
    "dws",
    _CONSUMPTION_COLUMNS | dict(uuid="string", batch="int"),
    key=_CONSUMPTION_KEY,
)
CONSUMPTION_BY_MONTH = TableSpec(
    "province_consumption_by_month",
    "dws",
    _CONSUMPTION_COLUMNS | dict(last_load="string", period="string"),
    partition_by="period",
)

TOP_TEN = TableSpec(
    "topten",
    "result",
    dict(topquantityid=ID, topquantityname="string", topquantity="bigint")
    | dict(toppriceid=ID, toppricename="string", topprice=MONEY_TOTAL, sequence="int"),
)
NATION_MEDIAN = TableSpec(
    "nationmedian",
    "result",
    _GEOGRAPHY_COLUMNS | dict(provincemedian="double", regionmedian="double"),
)

USER_INDEX = TableSpec("user_index", "ml", dict(user_id=ID, user_index="bigint"))
SKU_INDEX = TableSpec("sku_index", "ml", dict(sku_id=ID, sku_index="bigint"))
USER_SKU_MAPPING = TableSpec(
    "user_sku_mapping",
    "ml",
    _PURCHASE_COLUMNS
    | dict(user_index="bigint", sku_index="bigint", pair_text="string"),
)
_DICTIONARY_COLUMNS = dict(id=ID, dense_index="bigint", first_index="bigint")
USER_DICTIONARY = TableSpec(
    "user_dictionary", "ml", _DICTIONARY_COLUMNS, partition_by="first_index"
)
SKU_DICTIONARY = TableSpec(
    "sku_dictionary", "ml", _DICTIONARY_COLUMNS, partition_by="first_index"
)
PURCHASE_MATRIX = TableSpec(
    "purchase_matrix",
    "ml",
    dict(user_id=ID, width="int", positions="array<int>", first_five="string"),
)
# The second column, ``features``, uses MLlib's vector type, which cannot be declared in SQL DDL.
BUYER_FEATURES = TableSpec("buyer_features", "ml", dict(user_id=ID))
FEATURE_DICTIONARY = TableSpec(
    "buyer_feature_dictionary", "ml", dict(position="int", sku_id=ID, user_level="int")
)
USER_FACTORS = TableSpec("user_factors", "ml", dict(user_id=ID, factors=FACTORS))
SKU_FACTORS = TableSpec("sku_factors", "ml", dict(sku_id=ID, factors=FACTORS))
SINGULAR_VALUES = TableSpec(
    "singular_values",
    "ml",
    dict(component="int", singular_value="double"),
    required=True,
)
USER_PREFERENCES = TableSpec("user_preference_factors", "ml", USER_FACTORS.columns)
SKU_PREFERENCES = TableSpec("sku_preference_factors", "ml", SKU_FACTORS.columns)
TOP_RECOMMENDATIONS = TableSpec(
    "recommend_top", "ml", dict(rank="int", sku_id=ID, score="double", message="string")
)

# Tables maintained by the streaming jobs.
CURRENT_SKUS = _bucketed_table_spec(
    "current_sku_info",
    "dwd",
    _SKU_COLUMNS | dict(source_etl_date="string", last_batch="bigint"),
    key=("id",),
    order_by=("create_time", "source_etl_date"),
)
LIVE_CONSUMPTION = TableSpec("live_province_consumption", "dws", _CONSUMPTION_COLUMNS)
LIVE_PRODUCT_SALES = TableSpec(
    "live_product_sales",
    "dws",
    _MONTH_COLUMNS | _PRODUCT_SALES_COLUMNS | dict(last_batch="bigint"),
    key=("month", "sku_id", "sku_name"),
    partition_by="year",
)
LIVE_TOP_PRODUCTS = TableSpec(
    "live_top_products",
    "result",
    _MONTH_COLUMNS | dict(measure="string", sequence="int") | _PRODUCT_SALES_COLUMNS,
    partition_by="year",
)
SEEN_ORDERS = TableSpec(
    "seen_orders",
    "ml",
    dict(order_id=ID, **_PURCHASE_COLUMNS, order_date=TIME, id_range="bigint"),
    partition_by="id_range",
)
LIVE_PURCHASES = _bucketed_table_spec(
    "live_purchases",
    "ml",
    _PURCHASE_COLUMNS | dict(first_order_date=TIME, last_batch="bigint"),
    key=("user_id", "sku_id"),
)
LIVE_BASKETS = _bucketed_table_spec(
    "live_baskets",
    "ml",
    dict(user_id=ID, sku_ids="array<bigint>", pair_lines="bigint", last_batch="bigint"),
    key=("user_id",),
)
AUDIENCE_PURCHASES = _bucketed_table_spec(
    "audience_purchases", "ml", _PURCHASE_COLUMNS, key=("user_id", "sku_id")
)
LIVE_RECOMMENDATIONS = _bucketed_table_spec(
    "live_recommendations",
    "ml",
    dict(user_id=ID, offers="array<struct<rank:int,sku_id:bigint,similarity:double>>"),
    key=("user_id",),
)

DAILY_TABLES = (
    RAW_USERS,
    RAW_SKUS,
    DIM_USERS,
    DIM_SKUS,
    DIM_PROVINCES,
    DIM_REGIONS,
    ORDER_HEADERS,
    ORDER_LINES,
)
EXPORTED_TABLES = (USER_INFO, SKU_INFO, TARGET_USERS, PAIR_LINES, *DAILY_TABLES)
