from datetime import date, timedelta
from fnmatch import fnmatch
from itertools import count
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.trips import SimulatedJobFailure, stopping_before_release
from tripmill.plans.maintenance import (
    compact,
    load_zones,
    get_partition_file_stats,
    find_orphaned_folders,
)
from tripmill.plans.publish import upsert
from tripmill.sources.storage import Journal
from tripmill.sources.tables import Table

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
FRIDAY = date(2023, 1, 6)


@pytest.fixture
def table(spark, lake) -> Table:
    lake.silver.replace(
        days(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)), ["day"], {"origin": "first"}
    )
    return lake.silver


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, trips bigint")


def content(table: Table) -> set[tuple]:
    return set(to_tuples(table.spark.sql(f"SELECT * FROM {table.name}")))


def create_df_with_failing_task(spark):
    trips_col = F.when(F.col("id") == 7, F.raise_error("lost the disk")).otherwise(
        F.col("id")
    )
    return spark.range(0, 8, 1, 4).select(
        F.lit(MONDAY).alias("day"), trips_col.alias("trips")
    )


def test_sql_read_preserves_column_order(table):
    assert content(table) == {(MONDAY, 1), (TUESDAY, 2), (None, 3)}


def test_replace_overwrites_rows_and_schema_while_open_reader_keeps_its_snapshot(
    spark, table
):
    snapshot_df = table.read()
    table.replace(spark.createDataFrame([("north", 2.5)], "zone string, fare double"))
    assert content(table) == {("north", 2.5)}
    assert table.properties() == {}
    assert snapshot_df.count() == 3


parametrize_write_modes = pytest.mark.parametrize(
    "write",
    [
        lambda table, df: table.replace(df, ["day"]),
        lambda table, df: table.append(df),
        lambda table, df: table.replace_partitions(df, [(MONDAY,)]),
    ],
    ids=["replace", "append", "replace_partitions"],
)


@parametrize_write_modes
def test_failed_write_leaves_table_unchanged_and_writable(spark, table, write):
    before = content(table)
    with pytest.raises(PySparkException, match="lost the disk"):
        write(table, create_df_with_failing_task(spark))
    assert content(table) == before
    table.append(days(spark, (FRIDAY, 4)))
    assert content(table) == before | {(FRIDAY, 4)}


@parametrize_write_modes
def test_commit_rolls_back_when_any_catalog_statement_fails(spark, table, write):
    table.replace(table.read(), ["day"])
    before, original_sql = content(table), spark.sql
    for failure_index in count():
        statement_counter = count()

        def fail_once(*args, **kwargs):
            if next(statement_counter) == failure_index:
                raise SimulatedJobFailure("The catalog is down")
            return original_sql(*args, **kwargs)

        try:
            with mock.patch.object(spark, "sql", fail_once):
                write(table, days(spark, (FRIDAY, failure_index)))
            break
        except SimulatedJobFailure:
            new_session_table = Table(spark.newSession(), table.name, table.location)
            assert (
                content(table)
                == set(to_tuples(table.read()))
                == set(to_tuples(new_session_table.read()))
                == before
            )
    assert failure_index >= 3
    assert content(table) - before == {(FRIDAY, failure_index)}


@parametrize_write_modes
def test_commit_rolls_back_when_journal_write_fails(spark, table, write):
    before = content(table)
    with mock.patch.object(
        Journal, "write", side_effect=OSError("The disk is full")
    ), pytest.raises(OSError):
        write(table, days(spark, (MONDAY, 9)))
    assert content(table) == before
    table.append(days(spark, (FRIDAY, 4)))
    assert content(table) == before | {(FRIDAY, 4)}


def test_supports_dotted_column_names(spark, table):
    df = days(spark, (MONDAY, 1)).withColumnRenamed("trips", "fare.usd")
    table.replace(df, ["day"])
    table.append(df)
    compact(table)
    assert_same_rows(table.read(), df.union(df))
    assert_same_rows(table.changes_since(1).new_rows, df.union(df))


def test_task_retry_does_not_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    lake.silver.replace(
        spark.range(0, 40, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert sorted(to_tuples(lake.silver.read())) == [(i,) for i in range(40)]


def test_replace_partitions_leaves_other_partitions_untouched(spark, table):
    monday_folders = [
        folder
        for folder in table.published().folders
        if folder.partition == ("2023-01-02",)
    ]
    table.replace_partitions(
        days(spark, (TUESDAY, 20)), [(TUESDAY,), (None,)], {"note": 1}
    )
    assert content(table) == {(MONDAY, 1), (TUESDAY, 20)}
    assert table.published().folders[:1] == monday_folders
    assert table.properties() == {"origin": "first", "note": 1}


def test_changes_since_returns_net_changes(spark, table):
    table.append(days(spark, (MONDAY, 10), (FRIDAY, 11)))
    table.replace_partitions(days(spark), [(TUESDAY,), (FRIDAY,)])
    changes = table.changes_since(1)
    assert to_tuples(changes.new_rows) == [(MONDAY, 10)]
    assert (changes.extended, changes.withdrawn) == (
        {("2023-01-02",)},
        {("2023-01-03",)},
    )


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(days(spark, (FRIDAY, 4)).withColumn("trips", F.lit("many")))


def test_empty_table_keeps_its_schema(spark, lake):
    lake.silver.replace(days(spark), ["day"])
    assert lake.silver.read().dtypes == [("day", "date"), ("trips", "bigint")]
    assert lake.silver.read().isEmpty()


def test_missing_catalog_entry_is_restored_from_storage(spark, table):
    table.append(days(spark, (FRIDAY, 4)))
    spark.sql(f"DROP SCHEMA {table.name.split('.')[0]} CASCADE")
    assert table.read().count() == 4


def test_stale_external_tables_are_dropped_from_catalog(spark, table):
    for trip_count in range(3):
        table.replace(days(spark, (MONDAY, trip_count)))
    assert len(spark.catalog.listTables(table.name.split(".")[0], "trips*")) == 3


def test_supports_catalog_qualified_table_names(spark, lake):
    table = lake.table(f"spark_catalog.{lake.settings.tables.bronze}")
    table.replace(days(spark, (MONDAY, 1)))
    assert content(table) == {(MONDAY, 1)}


def test_table_created_outside_tripmill_can_be_read_but_not_replaced(
    spark, lake, tmp_path
):
    days(spark, (MONDAY, 1)).write.saveAsTable(
        "default.their_trips", path=str(tmp_path / "theirs")
    )
    foreign_table = lake.table("default.their_trips")
    with pytest.raises(ValueError, match="another kind"):
        foreign_table.replace(days(spark, (FRIDAY, 4)))
    assert to_tuples(foreign_table.read()) == [(MONDAY, 1)]


def test_write_leaves_session_conf_unchanged(spark, table):
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, table
):
    table.append(days(spark, (MONDAY, 1), (None, 4), (FRIDAY, 5)))
    before = table.read().toArrow()
    assert compact(table, target_bytes=100) == []
    assert set(compact(table)) == {("2023-01-02",), (None,)}
    assert_same_rows(table.read(), before)
    assert len(table.read().inputFiles()) == 4
    assert (compact(table), table.properties()["origin"]) == ([], "first")


def test_compaction_splits_large_partition_and_is_idempotent(spark, table):
    table.append(
        spark.range(0, 40_000, 1, 20).select(
            F.lit(MONDAY).alias("day"), F.xxhash64("id").alias("trips")
        )
    )
    before = table.read().toArrow()
    file_stats = get_partition_file_stats(table)["2023-01-02",]
    with stopping_before_release(table), pytest.raises(SimulatedJobFailure):
        compact(table)
    assert compact(table, target_bytes=file_stats.size_bytes // 3 - 1) == [
        ("2023-01-02",)
    ]
    assert (
        file_stats.count == 21
        and 1 < get_partition_file_stats(table)["2023-01-02",].count <= 4
    )
    assert compact(table, target_bytes=file_stats.size_bytes // 3 - 1) == []
    assert_same_rows(table.read(), before)


def test_compaction_assigns_one_partition_per_task(spark, lake):
    dates = [
        None,
        *(
            MONDAY + timedelta(offset)
            for offset in range(2 * spark.sparkContext.defaultParallelism)
        ),
    ]
    batch_df = days(
        spark, *((day, trip_count) for day in dates for trip_count in (1, 1, None))
    )
    for _ in range(2):
        lake.silver.append(batch_df, ["day"])
    with mock.patch.object(
        Table, "write_files", autospec=True, side_effect=Table.write_files
    ) as write_files_spy:
        compact(lake.silver)
    task_assignments = set(
        to_tuples(
            write_files_spy.call_args.args[1].select(F.spark_partition_id(), "day")
        )
    )
    assert (
        len({task_id for task_id, _ in task_assignments})
        == len(task_assignments)
        == len(dates)
    )
    assert_same_rows(lake.silver.read(), batch_df.union(batch_df))


def test_compaction_scales_file_count_with_partition_size(spark, table):
    table.append(
        spark.range(0, 40_000, 1, 20).select(
            F.lit(MONDAY).alias("day"), F.xxhash64("id").alias("trips")
        )
    )
    table.append(days(spark, (TUESDAY, None), (None, 3)))
    before = table.read().toArrow()
    compact(
        table,
        target_bytes=get_partition_file_stats(table)["2023-01-02",].size_bytes // 10
        + 1,
    )
    file_counts = {
        day: stats.count for (day,), stats in get_partition_file_stats(table).items()
    }
    assert file_counts == {"2023-01-02": 10, "2023-01-03": 1, None: 1}
    assert_same_rows(table.read(), before)


def test_compaction_of_empty_table_is_noop(spark, lake):
    lake.silver.replace(days(spark), ["day"])
    assert (compact(lake.silver), lake.silver.release_number()) == ([], 1)


def test_compacts_unpartitioned_table(spark, lake):
    for trip_count in (1, 2):
        lake.silver.append(days(spark, (MONDAY, trip_count)))
    compact(lake.silver)
    assert (content(lake.silver), len(lake.silver.read().inputFiles())) == (
        {(MONDAY, 1), (MONDAY, 2)},
        1,
    )


def test_finds_folders_orphaned_by_overwrites_and_failed_writes(spark, table):
    assert find_orphaned_folders(table) == []
    table.replace_partitions(days(spark, (MONDAY, 10)), [(MONDAY,)])
    with stopping_before_release(table), pytest.raises(SimulatedJobFailure):
        table.append(days(spark, (FRIDAY, 4)))
    replaced_folder, uncommitted_folder = (
        folder.removeprefix(f"{table.location}/")
        for folder in find_orphaned_folders(table)
    )
    assert fnmatch(replaced_folder, "write-1-*/day=2023-01-02")
    assert fnmatch(uncommitted_folder, "write-3-????????")


def test_load_zones_rejects_duplicate_location_ids(spark, lake):
    zones_df = spark.createDataFrame(
        [(7, "Harbour"), (7, "Hills")], "location_id bigint, borough string"
    )
    with pytest.raises(ValueError, match="zone 7 more than once"):
        load_zones(lake, zones_df)


def test_journal_detects_write_conflict(tmp_path):
    journal = Journal(str(tmp_path))
    journal.append({"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"writer": "second"})
    assert journal.last() == {"writer": "first"}


def test_journal_finds_latest_entry_at_any_length(tmp_path):
    journal = Journal(str(tmp_path))
    for entry_count in range(20):
        assert journal.last_number() == entry_count
        journal.append({})


def test_upsert_modifies_only_changed_rows(spark, lake):
    def create_metric_df(*rows):
        return spark.createDataFrame(list(rows), "code int, mean double")

    def get_updated_at_by_code() -> dict:
        return {row.code: row.updated_at for row in gold.read().collect()}

    gold, nan = lake.monthly_amount, float("nan")
    upsert(
        gold,
        create_metric_df(
            (None, 1.0), (1, nan), (2, None), (3, 3.0), (4, 4.0), (9, 9.0)
        ),
        ["code"],
    )
    before = get_updated_at_by_code()
    source_df = create_metric_df((None, 1.0), (1, nan), (2, None), (3, None), (5, 5.0))

    actions = {
        row.code: row.action
        for row in upsert(gold, source_df, ["code"], F.col("code") < 9).collect()
    }
    unchanged = dict.fromkeys([None, 1, 2, 9], "unchanged")
    assert actions == unchanged | {3: "updated", 4: "deleted", 5: "inserted"}
    assert {
        code
        for code, updated_at in get_updated_at_by_code().items()
        if updated_at == before.get(code)
    } == set(unchanged)

    version = gold.release_number()
    upsert(gold, source_df, ["code"], F.col("code") < 9)
    assert gold.release_number() == version
