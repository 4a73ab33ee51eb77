"""Tests for source validation, table storage and shared folder resolution."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import collect_rows, collect_sorted_rows
from tests.interruptions import stopped_while_writing
from wagebasket import folders
from wagebasket.parallel import map_concurrently
from wagebasket.sources.catalog import drop_mart, save_mart
from wagebasket.sources.schemas import SourceError, conform_to_schema
from wagebasket.sources.stored import StoredTable, partition_by_range
from wagebasket.sources.tables import Sources

SCHEMA = "code string, amount int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA)


def test_schema_error_lists_all_invalid_columns(spark):
    source_df = spark.createDataFrame(
        [], "code string, name string, price_value double"
    )
    with pytest.raises(
        SourceError, match="code is string, not bigint; column price_unit is miss"
    ):
        conform_to_schema(source_df, "categories")


def test_compatible_types_are_cast_without_floating_point_error(spark):
    day = date(2010, 1, 4)
    source_df = spark.createDataFrame(
        [(1, day, day, 2, None, 16.12, day, "ignored")],
        "ID int, date_from date, date_to date, category_code short, region_code string, "
        "value float, loaded_at date, note string",
    )
    midnight = datetime(2010, 1, 4)
    expected = (1, midnight, midnight, 2, None, Decimal("16.12"), midnight)
    assert tuple(conform_to_schema(source_df, "prices").first()) == expected


def test_sources_can_be_catalog_views(spark, awkward_dir):
    payroll_df = Sources(spark, awkward_dir)["payroll"]
    fingerprints = []
    for view_df in (payroll_df, payroll_df.filter("value > 0")):
        view_df.createOrReplaceGlobalTempView("payroll")
        sources = Sources(spark, "catalog:global_temp")
        assert collect_sorted_rows(sources["payroll"]) == collect_sorted_rows(view_df)
        fingerprints.append(sources.fingerprint("payroll"))
    assert fingerprints[0] != fingerprints[1]


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        assert (
            map_concurrently(spark, sc.getLocalProperty, [job_group_key] * 2)
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty(job_group_key, None)


def test_interrupted_write_preserves_existing_rows(spark, rows, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/amounts")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))
    with stopped_while_writing("amounts"):
        table.replace(rows(("b", 2)))
    assert collect_rows(StoredTable(spark, table.path).read()) == [("a", 1)]
    assert collect_rows(table.replace(rows(("c", 3)))) == [("c", 3)]


def test_path_can_contain_glob_characters(spark, rows, tmp_path):
    path = f"{tmp_path}/trial [2] {{final}}*"
    assert collect_rows(save_mart(rows(("a", 1)), "oddly_placed", path)) == [("a", 1)]
    assert collect_rows(StoredTable(spark, path, SCHEMA).read()) == [("a", 1)]


def test_labelled_append_is_idempotent(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    for label in ("monday", "tuesday", "monday"):
        table.append(rows((label, 1)), label)
    assert collect_sorted_rows(table.read()) == [("monday", 1), ("tuesday", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


@pytest.mark.parametrize("writes_per_fold", [2, 16])
def test_upserts_replace_and_delete_all_rows_for_key(
    spark, rows, tmp_path, writes_per_fold
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["code"], writes_per_fold)
    table.upsert(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)), "one")
    table.upsert(rows(("a", 3), (None, 2)), "two", cleared=rows(("a", 0), ("b", 0)))
    table.upsert(rows(("b", 4), ("d", 4)), "three")
    table.upsert(rows(), "four", cleared=rows(("d", 0)))
    table.upsert(rows(("a", 99)), "two")

    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("a", 3),
        ("b", 4),
        ("c", 1),
    ]
    assert collect_sorted_rows(table.read(as_of="two")) == [
        (None, 2),
        ("a", 3),
        ("c", 1),
    ]
    assert len(table.folders()) == (2 if writes_per_fold == 2 else 4)
    with pytest.raises(ValueError, match="only with its key"):
        StoredTable(spark, str(tmp_path)).read()


def test_only_partitions_over_write_threshold_are_compacted(spark, rows, tmp_path):
    def open_table():
        partition = partition_by_range("amount", width=10)
        return StoredTable(spark, str(tmp_path), SCHEMA, ["amount"], 2, partition)

    open_table().upsert(rows(("a", 1), ("a", 2), ("a", 11), ("a", -(2**31))))
    for code in "bcd":
        open_table().upsert(rows((code, 1)), cleared=rows((code, 2)))
    assert [path.name for path in tmp_path.glob("*.folded.*/part=*")] == ["part=0"]
    assert len(open_table().folders()) == 4
    assert len(open_table().superseded()) == 2
    for reader in (open_table(), StoredTable(spark, str(tmp_path), key=["amount"])):
        assert collect_sorted_rows(reader.read()) == [
            ("a", -(2**31)),
            ("a", 11),
            ("d", 1),
        ]
    assert collect_rows(
        open_table().lookup(rows(("", 1), ("", 2), ("", 99)).drop("code"))
    ) == [("d", 1)]


def test_mart_can_be_saved_twice_and_dropped_twice(spark, rows, tmp_path):
    for amount in (1, 2):
        save_mart(rows(("a", amount)), "trial_mart", str(tmp_path))
        assert collect_rows(spark.sql("SELECT * FROM trial_mart")) == [("a", amount)]
    for _ in range(2):
        drop_mart(spark, "trial_mart")
        assert not spark.catalog.tableExists("trial_mart")
    assert collect_rows(StoredTable(spark, str(tmp_path)).read()) == [("a", 2)]


def test_only_external_tables_are_dropped(spark, rows):
    rows().createOrReplaceTempView("not_a_mart")
    with pytest.raises(ValueError, match="not an external table"):
        drop_mart(spark, "not_a_mart")


def test_outputs_default_to_configured_shared_folder(spark, settings, tmp_path):
    folders.get_shared_folder(spark)
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            folders.CHECKPOINT_DIR_KEY: str(tmp_path),
        }
    )
    assert Path(folders.resolve_output_folder(spark, None)).parent == tmp_path


def test_cluster_without_shared_folder_raises():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(mock_spark)
