"""Tests for table upserts, appends and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retailmart.sources.files import Location
from retailmart.sources.schemas import TableSpec
from retailmart.sources.tables import Table, IncompleteWriteError, overwrite_tables
from tests.compare import assert_same_rows
from tests.shop import create_df

NOTES = TableSpec(
    "notes",
    "ods",
    dict(code="bigint", version="int", note="string", day="string"),
    key=("code",),
    order_by=("version",),
    partition_by="day",
)
EXISTING_ROWS = [(1, 5, "old", "01"), (2, 5, "old", "01"), (1, 5, "old", "02")]


@pytest.fixture
def notes(request, spark, tmp_path) -> Table:
    spec = replace(NOTES, format=getattr(request, "param", "parquet"))
    table = Table(spec, Location(spark, str(tmp_path / "my notes")))
    table.overwrite(create_df(spark, NOTES.schema, EXISTING_ROWS))
    return table


def list_partition_files(table: Table, day: str) -> set[Path]:
    return set(Path(table.location.path, f"day={day}").iterdir())


@pytest.mark.parametrize("notes", ["parquet", "orc"], indirect=True)
def test_upsert_deduplicates_and_drops_null_keys(spark, notes):
    batch = [
        (1, 2, "b", "01"),
        (1, 2, "a", "01"),
        (1, None, "z", "01"),
        (3, None, None, "03"),
    ]
    files_before = list_partition_files(notes, "02")
    for _ in range(2):
        notes.upsert(
            create_df(
                spark,
                NOTES.schema,
                [*batch, (None, 9, "no key", "02"), (4, 9, "no day", None)],
            )
        )
        assert_same_rows(notes.read(), [batch[0], batch[3], *EXISTING_ROWS[1:]])
    assert list_partition_files(notes, "02") == files_before


def test_upsert_with_keep_newer_preserves_newer_existing_rows(spark, notes):
    notes.upsert(
        create_df(spark, NOTES.schema, [(1, 4, "new", "01"), (2, 6, "new", "01")]),
        keep_newer=True,
    )
    assert_same_rows(notes.read(["01"]), [EXISTING_ROWS[0], (2, 6, "new", "01")])


@pytest.mark.parametrize("partitions", [None, ["01"]])
def test_empty_batch_rewrites_nothing(spark, notes, partitions):
    files_before = list_partition_files(notes, "01")
    notes.upsert(create_df(spark, NOTES.schema, []), partitions)
    assert list_partition_files(notes, "01") == files_before


def test_upsert_outside_target_partitions_fails_and_leaves_table_unchanged(
    spark, notes
):
    with pytest.raises(
        (PySparkException, Py4JError), match="outside the named partitions"
    ):
        notes.upsert(
            create_df(spark, NOTES.schema, [(7, 1, "x", "03"), (7, 1, "x", "02")]),
            ["03"],
        )
    assert_same_rows(notes.read(), EXISTING_ROWS)


@pytest.mark.parametrize("notes", ["parquet", "orc"], indirect=True)
def test_later_upserts_preserve_extra_columns(spark, notes):
    notes.upsert(
        create_df(spark, f"{NOTES.schema}, colour string", [(2, 6, "new", "01", "red")])
    )
    notes.upsert(create_df(spark, NOTES.schema, [(1, 6, "new", "01")]))
    assert_same_rows(
        notes.read(["01"], extra_columns=True),
        [(1, 6, "new", "01", None), (2, 6, "new", "01", "red")],
    )


def test_task_failure_does_not_commit_partition(spark, notes):
    failing_col = F.when(F.col("id") == 999, F.raise_error("lost task")).otherwise(
        "new"
    )
    df = (
        spark.range(0, 1000, 1, 10)
        .select("id", F.lit(1), failing_col, F.lit("03"))
        .toDF(*NOTES.columns)
    )
    with pytest.raises((PySparkException, Py4JError), match="lost task"):
        notes.replace_partitions(df)
    assert notes.partitions() == ["01", "02"]
    assert_same_rows(notes.read(), EXISTING_ROWS)


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, notes, monkeypatch
):
    def fail_after_delete(table: Table, df) -> None:
        shutil.rmtree(Path(table.location.path, "day=01"))
        raise ConnectionError("stopped")

    batch_df = create_df(spark, NOTES.schema, [(1, 6, "new", "01")])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_swap_in", fail_after_delete)
        notes.upsert(batch_df)
    with pytest.raises(IncompleteWriteError):
        notes.read()
    notes.upsert(batch_df)
    assert_same_rows(notes.read(), [(1, 6, "new", "01"), *EXISTING_ROWS[1:]])

    notes.upsert(create_df(spark, NOTES.schema, [(2, 7, "later", "01")]))
    notes.recover()
    assert_same_rows(notes.read(["01"]), [(1, 6, "new", "01"), (2, 7, "later", "01")])


def test_append_skips_existing_keys_including_nulls(spark, notes):
    batch = [(1, 9, "again", "01"), (None, 1, "new", "01")]
    for _ in range(2):
        notes.append(create_df(spark, NOTES.schema, batch))
    assert_same_rows(notes.read(), [*EXISTING_ROWS, batch[1]])


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, notes, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert_same_rows(
        notes.overwrite(create_df(spark, NOTES.schema, EXISTING_ROWS[:1])),
        EXISTING_ROWS[:1],
    )


def test_task_failure_during_overwrite_leaves_all_tables_unchanged(spark, notes):
    other_table = Table(NOTES, notes.location.sibling("other"))
    other_table.overwrite(notes.read())
    failing_df = notes.read().withColumn("note", F.raise_error("lost task"))
    with pytest.raises((PySparkException, Py4JError), match="lost task"):
        overwrite_tables((other_table, notes.read(["02"])), (notes, failing_df))
    assert_same_rows(notes.read(), EXISTING_ROWS)
    assert_same_rows(other_table.read(), EXISTING_ROWS)


def test_read_raises_after_interrupted_overwrite_until_recovered(
    spark, notes, monkeypatch
):
    def fail_after_delete(table: Table, df) -> None:
        shutil.rmtree(table.location.path, ignore_errors=True)
        raise ConnectionError("stopped")

    for rows in (EXISTING_ROWS[:1], EXISTING_ROWS[1:2]):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "_replace_all", fail_after_delete)
            notes.overwrite(create_df(spark, NOTES.schema, rows))
        with pytest.raises(IncompleteWriteError):
            notes.read()
    notes.recover()
    assert_same_rows(notes.read(), EXISTING_ROWS[1:2])


def test_delete_affects_only_target_partition_even_when_emptied(spark, notes):
    keys_df = create_df(spark, "code bigint", [(1,)])
    notes.delete(keys_df, "01")
    assert_same_rows(notes.read(), EXISTING_ROWS[1:])
    notes.delete(keys_df, "02")
    assert_same_rows(notes.read(), EXISTING_ROWS[1:2])
    with pytest.raises(ValueError, match="expired"):
        notes.append(create_df(spark, NOTES.schema, EXISTING_ROWS))
    notes.upsert(create_df(spark, NOTES.schema, [(3, 1, "anew", "02")]))
    assert_same_rows(notes.read(["02"]), [(3, 1, "anew", "02")])


def test_latest_reads_only_max_partition(notes):
    assert_same_rows(notes.latest(), EXISTING_ROWS[2:])
    assert all("day=02" in path for path in notes.latest().inputFiles())


def test_missing_table_reads_as_empty_unless_required(spark, tmp_path):
    missing_location = Location(spark, str(tmp_path / "nowhere"))
    assert Table(NOTES, missing_location).latest().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(replace(NOTES, required=True), missing_location).read()


def test_read_only_table_rejects_writes(spark, notes):
    table = replace(notes, read_only=True)
    df = create_df(spark, NOTES.schema, EXISTING_ROWS[:1])
    for write in (
        table.overwrite,
        table.append,
        table.upsert,
        table.replace_partitions,
    ):
        with pytest.raises(PermissionError):
            write(df)


def test_overwrite_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("made up for the test")
    with pytest.raises(FileExistsError):
        Table(NOTES, Location(spark, str(tmp_path))).overwrite(
            create_df(spark, NOTES.schema, EXISTING_ROWS)
        )
    assert (tmp_path / "thesis.txt").exists()


def test_partitioned_upsert_rejects_unpartitioned_layout(spark, tmp_path):
    create_df(spark, NOTES.schema, EXISTING_ROWS).write.parquet(str(tmp_path / "flat"))
    unpartitioned_table = Table(NOTES, Location(spark, str(tmp_path / "flat")))
    with pytest.raises(ValueError, match="not partitioned"):
        unpartitioned_table.upsert(create_df(spark, NOTES.schema, EXISTING_ROWS[:1]))
    assert_same_rows(unpartitioned_table.read(), EXISTING_ROWS)
