"""Input schemas are validated, and writes are atomic, overwrite only their target and lose no data."""

import os
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog
from strainloom.sources.batches import BatchHistory, KeyedTable
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.schemas import SchemaError
from strainloom.sources.storage import Storage
from strainloom.sources.tables import SnapshotTable, VersionedTable, write_table
from strainloom.sources.text_files import read_lines, sort_lines, write_lines
from strainloom.sources.workspace import (
    iterate,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparison import (
    session_with_settings,
    make_df,
    collect_sorted,
    written_bytes,
)


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    return spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("broken"))
        .alias("id")
    )


def test_schema_error_reports_missing_tables_and_missing_or_mistyped_columns(
    spark, tmp_path
):
    spark.range(1).selectExpr("'x' AS str_id_str").write.parquet(
        str(tmp_path / "mutations_strains.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="str_id_str should be bigint but is string; mut_id .* is missing",
    ):
        open_catalog(spark, tmp_path).require("mutations_strains")
    with pytest.raises(SchemaError, match="table genes cannot be read"):
        open_catalog(spark, tmp_path).require("genes", "people")


def test_failed_write_preserves_table_and_overwrite_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="broken"):
        write_table(make_failing_df(spark), path)
    assert os.listdir(tmp_path) == ["table"]
    assert write_table(spark.range(5), path).count() == 5
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 2


def test_failed_version_is_not_committed_and_new_version_can_read_previous(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    first_path = table.save(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.save(make_failing_df(spark))
    assert table.latest() == first_path
    table.save(spark.read.parquet(first_path).filter("id > 0"))
    assert [
        spark.read.parquet(path).count() for path in (first_path, table.latest())
    ] == [3, 2]


def test_snapshot_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    schema = "snapshot_date date, value long"
    table = SnapshotTable(spark, str(tmp_path), schema)
    table.write(make_df(spark, schema, [(day, 1) for day in days]))
    table.write(make_df(spark, schema, [(days[1], 2)]), [days[2]])
    assert table.dates() == days
    assert collect_sorted(table.read()) == [(days[0], 1), (days[1], 2)]


@pytest.mark.parametrize("single_file", [False, True])
def test_lines_round_trip_in_order_across_part_files_and_splits(
    spark, tmp_path, single_file
):
    settings = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    spark = session_with_settings(spark, settings)
    texts = [
        ["", f' "é{number}" \r', f"a\t{number}\nb\n"][number % 3]
        for number in range(900)
    ]
    texts[:500] = [f"\ufeff{text}" for text in texts[:500]]
    lines_df = make_df(
        spark, "place long, line_text string", enumerate(texts)
    ).repartition(5)
    write_lines(sort_lines(lines_df, ["place"]), str(tmp_path / "out.dat"), single_file)
    assert (tmp_path / "out.dat").is_file() == single_file
    assert written_bytes(tmp_path / "out.dat") == ("\n".join(texts) + "\n").encode()
    assert collect_sorted(read_lines(spark, str(tmp_path / "out.dat"))) == list(
        enumerate("\n".join(texts).split("\n"), 1)
    )


def test_keyed_table_applies_upserts_across_compactions_and_batch_retries(
    spark, tmp_path
):
    def make_batch(*pairs):
        return make_df(spark, "key long, value string", pairs)

    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    table.seed(make_batch((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(0, make_batch((1, "e")), removed=make_batch((2, None)))
    table.upsert(5, make_batch((4, "abandoned")))
    table.upsert(5, make_batch((2, "f"), (2, "f")))
    table.upsert(7, make_batch(), removed=make_batch((1, None)))

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    reopened.seed(make_batch((9, "ignored")))
    assert (tmp_path / "changes" / "batches_0_to_5_level_1").exists()
    assert collect_sorted(reopened.read()) == [(2, "f"), (2, "f"), (3, "d")]
    assert collect_sorted(reopened.read(before=5)) == [(1, "e"), (3, "d")]
    assert collect_sorted(
        reopened.read(KeyFilter(make_batch((1, None), (2, None)), "key"), before=5)
    ) == [(1, "e")]
    assert reopened.next_batch() == 8


def test_batch_history_is_compacted_and_key_lookup_prunes_pages(spark, tmp_path):
    spark = session_with_settings(spark, {"spark.sql.adaptive.enabled": False})
    history = BatchHistory(spark, str(tmp_path), "id long", "id", fan_in=2)
    for batch_id in range(5):
        history.append(batch_id, spark.range(batch_id, 200_000, 5))
    assert len({file.rpartition("/")[0] for file in history.read().inputFiles()}) == 2
    assert history.read(before=3).count() == 120_000

    lookup_keys = list(range(7, 200_000, 16_001))
    matched_df = KeyFilter(make_df(spark, "id long", zip(lookup_keys)), "id").narrow(
        history.read()
    )
    assert collect_sorted(matched_df) == [(key, key % 5) for key in lookup_keys]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    storage = Storage(spark)
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        assert storage.uri(scratch_file).startswith(
            storage.uri(get_checkpoint_dir(spark))
        )
    assert not storage.exists(scratch_file)
    assert outer_df.count() == 3


def test_iterate_deletes_checkpoints_from_earlier_iterations(spark):
    checkpoint_files = []

    def double_ids(state_df, iteration):
        checkpoint_files.extend(state_df.inputFiles()[:1])
        assert not any(map(Storage(spark).exists, checkpoint_files[:-1]))
        return state_df.selectExpr("2 * id AS id") if iteration <= 3 else None

    assert collect_sorted(iterate(spark.range(1, 2), double_ids)) == [(8,)]


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_mock_session(master):
        return Mock(
            conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn"))
    local_session = make_mock_session("local[4]")
    get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
