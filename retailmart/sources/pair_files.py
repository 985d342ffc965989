"""Pair files: CSV files with the header ``user_id,sku_id`` in which each line says that a user bought a SKU.

A pair is exactly two fields of 1 to 18 ASCII digits, each optionally in double quotes. The header is recognised by its
text and not by its place: concatenated files repeat it further down, and a file without one must not lose a pair.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from retailmart.sources.files import Location

HEADER = "user_id,sku_id"
PAIR_SCHEMA = "user_id bigint, sku_id bigint"

_FIELD_PATTERN = '(?:[0-9]{1,18}|"[0-9]{1,18}")'


def _full_match(column: str, pattern: str) -> Column:
    return F.col(column).rlike(rf"\A{pattern}\z")


def _is_pair(column: str) -> Column:
    return _full_match(column, f"{_FIELD_PATTERN},{_FIELD_PATTERN}")


def _parse_pair_line(line: Column) -> Column:
    """Parse a line with ``PAIR_SCHEMA``. Validate lines first, since malformed input can make the CSV parser fail."""
    return F.from_csv(line, PAIR_SCHEMA, {"mode": "FAILFAST"}).alias("pair")


def parse_pairs(lines_df: DataFrame, column: str = "line_text") -> DataFrame:
    """``user_id, sku_id, sku_label`` for each pair among lines of text; all other lines are skipped.

    ``sku_label`` is the SKU as it was written, leading zeros included.
    """
    sku_label = F.replace(F.substring_index(column, ",", -1), F.lit('"')).alias(
        "sku_label"
    )
    return (
        lines_df.filter(_is_pair(column))
        .select(_parse_pair_line(F.col(column)), sku_label)
        .select("pair.*", "sku_label")
    )


def read_pairs(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the files under ``folder`` and apply :func:`parse_pairs`. Pass ``spark.read`` or ``spark.readStream``."""
    return parse_pairs(reader.text(folder, recursiveFileLookup=True), "value")


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per line, with ``file_name`` and either the parsed pair or the malformed text in ``bad_line``.

    Headers and blank lines are skipped. Lines are parsed independently, so a malformed line is preserved verbatim
    and cannot affect adjacent lines.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).filter(
        ~_full_match("value", f"(?:{HEADER}| *)")
    )
    is_pair = _is_pair("value")
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return lines_df.select(
        file_name.alias("file_name"),
        _parse_pair_line(F.when(is_pair, F.col("value"))),
        F.when(~is_pair, F.col("value")).alias("bad_line"),
    ).select("file_name", "pair.*", "bad_line")


def export_csv(mapped: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with pair files containing ``user_index`` and ``sku_index`` in place of the IDs."""
    Location(mapped.sparkSession, folder).require_replaceable()
    pairs_df = mapped.selectExpr("user_index as user_id", "sku_index as sku_id")
    pairs_df.write.csv(folder, mode="overwrite", header=True)


def export_text(mapped: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with text files containing one ``(user_index,sku_index)`` line per pair."""
    Location(mapped.sparkSession, folder).require_replaceable()
    line = F.concat(F.lit("("), F.concat_ws(",", "user_index", "sku_index"), F.lit(")"))
    mapped.select(line).write.mode("overwrite").text(folder)
