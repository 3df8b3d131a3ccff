"""Tests for Parquet table updates and recovery from failed writes."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JError

from chainage.operators.scope import Scope
from chainage.sinks.table import ParquetTable
from chainage.sources.folder import Folder
from tests.helpers import collect_tuples

SCHEMA = "survey_year int, linkid string, v int"
KEY_COLUMNS = ["survey_year", "linkid"]
STORED_ROWS = [(2024, "a", 1), (2025, "a", 2), (2025, "a", 3), (2025, "b", 4)]


@pytest.fixture
def table(tables, warehouse) -> ParquetTable:
    table = warehouse.table("routes", ["survey_year"])
    assert table.upsert(tables.other(SCHEMA, STORED_ROWS), KEY_COLUMNS) == 4
    return table


def test_upsert_replaces_all_rows_for_key_and_leaves_other_partitions_untouched(
    spark, tables, table
):
    files_before = sorted(Path(table.path, "survey_year=2024").iterdir())
    for _ in range(2):
        assert (
            table.upsert(
                tables.other(SCHEMA, [(2025, "a", 5), (2026, "c", 6)]), KEY_COLUMNS
            )
            == 2
        )
    expected = [(2024, "a", 1), (2025, "a", 5), (2025, "b", 4), (2026, "c", 6)]
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.read.parquet(table.path), *KEY_COLUMNS, "v")
        == expected
    )
    assert sorted(Path(table.path, "survey_year=2024").iterdir()) == files_before
    assert not list(Path(table.path).glob("_aside/*"))


def test_upsert_ignores_older_versions(tables, table):
    batch_df = tables.other(
        SCHEMA, [(2024, "a", 7), (2025, "b", None), (2025, "c", None)]
    )
    assert table.upsert(batch_df, KEY_COLUMNS, version=["v"]) == 2
    assert collect_tuples(table.read()) == [
        (2024, "a", 7),
        *STORED_ROWS[1:],
        (2025, "c", None),
    ]


def test_replace_with_empty_dataframe_deletes_rows_in_scope(tables, table):
    empty_df = tables.other(SCHEMA, [])
    assert table.upsert(empty_df, KEY_COLUMNS) == 0
    assert table.replace(empty_df, Scope(routes="a")) == 0
    assert collect_tuples(table.read()) == [(2025, "b", 4)]
    table.replace(empty_df, Scope())
    assert table.read().isEmpty() and table.read().dtypes == empty_df.dtypes


def test_empty_table_preserves_schema(tables, warehouse):
    table = warehouse.table("empty", ["survey_year"])
    empty_df = tables.other(SCHEMA, [])
    assert not table.exists()
    assert table.overwrite(empty_df) == 0
    assert table.read().dtypes == empty_df.dtypes


def test_schema_evolution_is_opt_in(tables, table):
    extra_column_df = tables.other(f"{SCHEMA}, note string", [(2025, "b", 9, "new")])
    with pytest.raises(ValueError, match="note"):
        table.upsert(extra_column_df, KEY_COLUMNS)
    with pytest.raises(ValueError, match="other types"):
        table.upsert(
            extra_column_df.selectExpr(*KEY_COLUMNS, "note AS v"),
            KEY_COLUMNS,
            add_columns=True,
        )
    table.upsert(extra_column_df, KEY_COLUMNS, add_columns=True)
    assert collect_tuples(table.read(), "v", "note") == [
        (1, None),
        (2, None),
        (3, None),
        (9, "new"),
    ]


@pytest.mark.parametrize(
    "write", [lambda table, df: table.replace(df, Scope()), ParquetTable.overwrite]
)
def test_failed_write_preserves_existing_rows(spark, table, write):
    failing_df = spark.range(4).selectExpr(
        "2025 AS survey_year", "'a' AS linkid", "int(assert_true(id < 3)) AS v"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(table, failing_df)
    assert collect_tuples(table.read()) == STORED_ROWS


def test_update_interrupted_during_copy_is_recovered(
    tables, table, warehouse, monkeypatch
):
    def clear_partition_and_fail(self, staged):
        tables.other(SCHEMA, []).write.parquet(
            f"{table.path}/survey_year=2025", mode="overwrite"
        )
        raise ConnectionError("a stop made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_copy_in", clear_partition_and_fail)
        table.upsert(tables.other(SCHEMA, [(2025, "a", 5)]), KEY_COLUMNS)
    reopened_table = warehouse.table("routes", ["survey_year"])
    assert collect_tuples(reopened_table.read()) == [
        (2024, "a", 1),
        (2025, "a", 5),
        (2025, "b", 4),
    ]


def test_partitioning_mismatch_raises(table, warehouse):
    with pytest.raises(ValueError, match="partitioned by"):
        warehouse.table("routes", ["v"]).read()


def test_truncated_layout_metadata_does_not_duplicate_rows(tables, table):
    Path(table.path, "_layout.json").write_text("")
    assert collect_tuples(table.read(), *KEY_COLUMNS, "v") == STORED_ROWS
    assert table.overwrite(tables.other(SCHEMA, STORED_ROWS[1:])) == 3
    assert collect_tuples(table.read()) == STORED_ROWS[1:]


def test_metadata_file_is_replaced_atomically(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("note.json", "old")
    with pytest.raises(Py4JError):
        folder.write_file(
            "note.json", "text cannot be written, which stands in for a stop"
        )
    assert folder.read_note("note.json") == "old"
    folder.write_note("note.json", "new")
    folder.write_note("newer.json", "newer")
    assert folder.read_note("note.json") == "new"
    folder._rename_over(folder._child("newer.json"), folder._child("note.json"))
    assert folder.read_note("note.json") == "newer"
