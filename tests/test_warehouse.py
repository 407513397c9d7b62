import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from calibrant import storage
from calibrant.plans.models import queries
from calibrant.sources import tables
from calibrant.sources.schemas import BRANDS, LEDGER
from calibrant.sources.tables import TableNotFoundError, Table, write_incremental
from tests.building import LOAD_1, LOAD_2, write_export_file, fail_task_when, make_df
from tests.comparing import assert_same_rows

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a [odd] {name}"), ["k"])


def test_reading_unwritten_table_raises_unless_schema_is_set(table):
    with pytest.raises(TableNotFoundError):
        table.read()
    table.schema = SCHEMA
    assert (table.read().dtypes, table.read().count()) == (make_df(SCHEMA).dtypes, 0)


def test_replacing_table_from_itself_preserves_earlier_snapshot(table):
    table.append(make_df(SCHEMA, [(1, "a")]))
    table.append(make_df(SCHEMA, [(2, "b")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", F.upper("v")))
    assert_same_rows(table.read().collect(), [(1, "A"), (2, "B")])
    assert_same_rows(snapshot_df.collect(), [(1, "a"), (2, "b")])
    assert [Path(path).name for path in table.superseded()] == [
        "00000001-append",
        "00000002-append",
    ]


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.upsert])
def test_failed_write_leaves_table_unchanged(table, write):
    table.append(make_df(SCHEMA, [(1, "old")]))
    new_df = make_df(SCHEMA, [(key, "new") for key in range(2, 10)])
    with pytest.raises(Exception, match="stopped on purpose"):
        write(
            table,
            new_df.repartition(4).filter(fail_task_when(F.spark_partition_id() == 3)),
        )
    assert table.read().collect() == [(1, "old")]
    write(table, new_df)
    assert table.read().filter("v = 'new'").count() == 8


@pytest.mark.parametrize("write", [Table.append, Table.upsert])
def test_tagged_write_is_idempotent(spark, table, write):
    table.append(make_df(SCHEMA, [(1, "a")]))
    write(table, make_df(SCHEMA, [(2, "b")]), tag="batch-1")
    reopened_table = Table(spark, table.path, ["k"])
    assert write(
        reopened_table, make_df(SCHEMA, [(3, "c")]), tag="batch-1"
    ).collect() == [(2, "b")]
    assert reopened_table.read().count() == 2


def test_upserts_match_dict_semantics_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNFOLDED_UPSERTS", 2)
    table.initial = make_df(SCHEMA, [(1, "first"), (99, "first")])
    rng, expected = random.Random(0), {1: "first", 99: "first"}
    for step in range(7):
        *upsert_keys, deleted_key = rng.sample([None, 1, 2, 3, 4], 3)
        updates = {key: rng.choice([str(step), None]) for key in upsert_keys}
        table.upsert(
            make_df(SCHEMA, updates.items()), removed=make_df("k int", [(deleted_key,)])
        )
        expected = {
            key: value
            for key, value in {**expected, **updates}.items()
            if key != deleted_key
        }
        for reader in (table, Table(spark, table.path, initial=table.initial)):
            assert_same_rows(reader.read().collect(), list(expected.items()))
    assert table.superseded()


def test_incremental_write_inserts_each_key_once(table):
    write_incremental(make_df(SCHEMA, [(1, "a"), (1, "a")]), table)
    assert write_incremental(
        make_df(SCHEMA, [(1, "changed"), (2, "b")]), table
    ).collect() == [(2, "b")]
    assert_same_rows(table.read().collect(), [(1, "a"), (2, "b")])


def test_export_view_reads_new_files_after_refresh(spark, tmp_path):
    write_export_file(tmp_path, BRANDS, [(1, "first", LOAD_1)])
    queries.stg_brands(spark, str(tmp_path))
    write_export_file(tmp_path, BRANDS, [(1, "second", LOAD_2)])
    spark.sql("REFRESH TABLE stg_brands")
    assert spark.table("stg_brands").collect() == [("1", "second")]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = storage.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert storage.shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
