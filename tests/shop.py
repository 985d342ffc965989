"""A small synthetic retail dataset covering the edge cases the table schemas allow.

Values are sampled from short lists, so nulls, ties, duplicates and orphaned foreign keys are common.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailmart.sources.schemas import EXPORTED_TABLES, MONEY, TIME, TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(16, 2),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "mug",
    "Mug",
    "mug ",
    "café",
    "café",
    "茶杯",
    "～",
    "😀",
    'a,"b"\n\tc',
]
EDGE_CASE_AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0.01", "-0.01", "-2.70", "2.70", "10", "10", "10.01", "99999999999.99"],
    ),
]
OLD_TIMES = [
    None,
    datetime(1500, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 6),
    datetime(2024, 12, 8, 12),
]
ALL_TIMES = [
    *OLD_TIMES,
    datetime(2024, 12, 8, 12, 0, 0, 1),
    datetime(2024, 12, 9, 23, 59, 59, 999999),
]
ORDER_TIMES = [
    None,
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2020, 1, 2),
    datetime(2020, 2, 29),
    datetime(2020, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 1, 1),
    datetime(2024, 1, 1),
]

# Deliberately malformed synthetic CSV lines.
MALFORMED_LINES = [
    *[
        "7",
        "7,",
        ",7",
        ",",
        "1,2,3",
        "1,2,",
        " 1,2",
        "1, 2",
        "1,2 ",
        "-1,2",
        "+1,2",
        "1,2.0",
        "1;2",
        "1,１２",
        "\t",
    ],
    *[
        '"1,2',
        '"1,2"',
        '1,"2',
        '1,2"',
        '""1"",2',
        '"1"2,3',
        "1,null",
        "#1,2",
        "1,\\2",
        "1,2 ",
        "USER_ID,SKU_ID",
    ],
    "1," + "9" * 19,
    "1," * 30_000,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every exported table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-3, *range(24), 2**40]
    sku_ids = [*range(12, 30), 100, 2**62]
    order_ids = [None, *range(90)]

    def generate_user(times: Sequence) -> tuple:
        return (
            choice(EDGE_CASE_TEXTS[:5]),
            choice(EDGE_CASE_TEXTS),
            choice([None, 1, 2]),
            choice(times),
            choice(times),
        )

    def generate_sku(times: Sequence) -> tuple:
        return (
            choice(EDGE_CASE_TEXTS[:5]),
            choice(EDGE_CASE_TEXTS),
            choice([None, 1, 2]),
            choice(EDGE_CASE_AMOUNTS[:3]),
            choice(times),
        )

    def generate_audit_values() -> tuple:
        return (
            choice([None, "user1", "ops"]),
            choice([None, "ops"]),
            choice(OLD_TIMES),
            choice(OLD_TIMES),
        )

    def generate_daily_rows(
        ids: Sequence[int], days: Sequence[int], values_fn
    ) -> list[tuple]:
        return [
            (i, *values_fn(i), f"202412{day:02}")
            for day in days
            for i in ids
            if rng.random() < 0.8
        ]

    def sample_etl_date() -> str:
        return (
            choice(["20200102", "20231231", "20240101", *["20241207"] * 2])
            if rng.random() < 0.98
            else "20241208"
        )

    def generate_csv_line() -> str:
        if rng.random() < 0.1:
            return choice(["", "  ", "user_id,sku_id"])
        return ",".join(
            choice(["{}", "{}", '"{}"', "00{}"]).format(rng.randrange(limit))
            for limit in (30, 14)
        )

    tables = {}
    for entity, ids, generate in (
        ("user", user_ids, generate_user),
        ("sku", sku_ids, generate_sku),
    ):
        versions = {i: [generate(OLD_TIMES), generate(OLD_TIMES)] for i in [None, *ids]}
        source_rows = [
            (i, *choice([*versions[i], generate(ALL_TIMES)]))
            for i in rng.choices([None, *ids], k=2 * len(ids))
        ]
        tables[f"{entity}_info"] = [
            *source_rows,
            *source_rows[:5],
            (998, *generate(OLD_TIMES)),
            (999, *generate(ALL_TIMES[-1:])),
        ]
        tables[f"ods_{entity}_info"] = generate_daily_rows(
            ids, [1, 2, 6, 8], lambda i, by_id=versions: choice(by_id[i])
        )
        tables[f"dim_{entity}_info"] = generate_daily_rows(
            ids,
            [1, 3, 6, 7],
            lambda i, by_id=versions: (*choice(by_id[i]), *generate_audit_values()),
        )
    tables["dim_province"] = generate_daily_rows(
        range(1, 6), [7, 8], lambda _: [choice(EDGE_CASE_TEXTS)]
    )
    tables["dim_region"] = generate_daily_rows(
        range(1, 5), [6, 7], lambda _: [choice(EDGE_CASE_TEXTS)]
    )
    headers = [
        (choice(order_ids), choice([None, 555, *user_ids]), sample_etl_date())
        for _ in range(150)
    ]
    tables["fact_order_info"] = [
        *headers,
        *headers[:10],
        (201, 301, "20240601"),
        (202, 302, "20240601"),
    ]
    location_ids = [None, 1, 1, 2, 3, 4, 9]
    order_lines = [
        (
            choice(order_ids),
            choice([None, 555, *sku_ids]),
            choice(EDGE_CASE_TEXTS),
            choice(location_ids),
            choice(location_ids),
            choice(ORDER_TIMES),
        )
        + (choice(EDGE_CASE_AMOUNTS), sample_etl_date())
        for _ in range(400)
    ]
    order_lines.append((1, 12, "mug", 5, 1, datetime(2020, 6, 1), None, "20200601"))
    # Cold-start cases: two buyers who are new in 2024, one of whom bought only a SKU that is also new.
    tables["dim_sku_info"].append(
        (31, *generate_sku(OLD_TIMES), *generate_audit_values(), "20241207")
    )
    for order_id, sku_id in [(201, 12), (201, 13), (201, 14), (201, 31), (202, 31)]:
        order_lines.append(
            (
                order_id,
                sku_id,
                "mug",
                1,
                1,
                datetime(2024, 6, 1),
                Decimal(5),
                "20240601",
            )
        )
    tables["fact_order_detail"] = [*order_lines, *order_lines[:20]]
    for file_index, csv_lines in enumerate(
        [["user_id,sku_id", *MALFORMED_LINES], ["user_id,sku_id"], ["9" * 18 + ",77"]]
    ):
        csv_lines = [*csv_lines, *(generate_csv_line() for _ in range(50))]
        file_rows = [
            (f"pairs {file_index}+ü.csv", line_no, text)
            for line_no, text in enumerate(csv_lines, start=1)
        ]
        tables.setdefault("pair_csv_lines", []).extend(file_rows)
    tables["target_users"] = [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (301,),
        (302,),
        (2**40,),
        (777,),
    ]
    return tables


def write_rows(path: Path, spec: TableSpec, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_exports(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per exported table. Tables missing from `tables` are written empty."""
    for spec in EXPORTED_TABLES:
        write_rows(output_dir / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(output_dir)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
