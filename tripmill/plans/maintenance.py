"""Maintenance for incrementally loaded tables. Like any write, it must not overlap other writes to the same table."""

import logging
import math
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.lakehouse import Lakehouse
from tripmill.operators.joins import with_join_hint
from tripmill.sources import storage
from tripmill.sources.manifests import ManifestStats, map_files, repartition_by_workload
from tripmill.sources.tables import Partition, Table, quoted

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class PartitionFileStats(NamedTuple):
    count: int
    size_bytes: int


def get_partition_file_stats(table: Table) -> dict[Partition, PartitionFileStats]:
    """Return the data file count and total size of each partition, listing storage on the executors."""
    folders = table.published().folders
    location = table.location
    partitions = pa.array(
        [folder.partition for folder in folders], pa.list_(pa.string())
    )
    paths = pa.array([folder.path for folder in folders], pa.string())
    folders_df = table.spark.createDataFrame(
        pa.table({"partition": partitions, "path": paths})
    )

    def list_data_file_sizes(folder: dict) -> list[dict]:
        entries = storage.list_directory(f"{location}/{folder['path']}")
        return [
            {"size_bytes": entry.size}
            for entry in entries
            if entry.is_file and entry.base_name[0] not in "._"
        ]

    files_df = map_files(
        repartition_by_workload(folders_df, ManifestStats(len(folders), 0)),
        list_data_file_sizes,
        "size_bytes bigint",
    )
    totals_df = files_df.groupBy("partition").agg(F.count("*"), F.sum("size_bytes"))
    return {
        tuple(partition): PartitionFileStats(*stats)
        for partition, *stats in totals_df.collect()
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[Partition]:
    """Compact the partitions that have more files than the target file size requires, and return them.

    Late-arriving trips make every load add a small file to dozens of date partitions, which slows later scans.
    Compacted files are smaller than their inputs combined, so a partition is not recompacted at the same target size
    unless it has new data.
    """
    release = table.published()
    active_releases = {str(folder.release) for folder in release.folders}
    compactions = {
        number: size
        for number, size in release.properties.get("compactions", {}).items()
        if number in active_releases
    }
    changed_partitions = {
        folder.partition
        for folder in release.folders
        if compactions.get(str(folder.release)) != target_bytes
    }
    target_file_counts = {
        partition: target_count
        for partition, stats in get_partition_file_stats(table).items()
        if stats.count > (target_count := math.ceil(stats.size_bytes / target_bytes))
        and partition in changed_partitions
    }
    if target_file_counts:
        properties = {
            "compactions": compactions | {str(release.number + 1): target_bytes}
        }
        table.replace_partitions(
            _repartition_for_compaction(
                table.read(), release.partition_by, target_file_counts
            ),
            target_file_counts,
            properties,
        )
    log.info(
        "Compacted %d of %d partition(s) of %s",
        len(target_file_counts),
        len(release.partitions),
        table.name,
    )
    return list(target_file_counts)


def _repartition_for_compaction(
    df: DataFrame, partition_by: list[str], target_file_counts: dict[Partition, int]
) -> DataFrame:
    """Filter to the given table partitions and repartition to one task per output file.

    A task that writes one table partition streams rows to its file. One that writes several would buffer and sort them.
    """
    columns = [df[quoted(name)] for name in df.columns]
    partition_key = F.array(*(df[quoted(name)].cast("string") for name in partition_by))
    file_counts = list(target_file_counts.values())
    *first_task_ids, num_tasks = accumulate(file_counts, initial=0)
    assignments = pa.table(
        {
            "partition": pa.array(target_file_counts, pa.list_(pa.string())),
            "files": file_counts,
            "first_task": first_task_ids,
        }
    )
    assignments = with_join_hint(
        df.sparkSession.createDataFrame(assignments), len(target_file_counts)
    )
    filtered_df = df.where(
        partition_key.isin(
            [F.array(*map(F.lit, values)) for values in target_file_counts]
        )
    )
    task_id = (
        assignments["first_task"] + F.pmod(F.xxhash64(*columns), assignments["files"])
    ).cast("int")
    return (
        filtered_df.join(assignments, partition_key == assignments["partition"])
        .repartitionById(num_tasks, task_id)
        .select(*columns)
    )


def find_orphaned_folders(table: Table) -> list[str]:
    """Return the unreferenced folders left by overwrites and failed writes.

    Nothing is deleted, since only the table's owner knows when the last reader of an earlier release has finished.
    """
    referenced_paths = {folder.path for folder in table.published().folders}
    ancestor_paths = {
        path.rsplit("/", levels)[0]
        for path in referenced_paths
        for levels in range(1, path.count("/") + 1)
    }
    pending_paths = [
        entry.base_name
        for entry in storage.list_directory(table.location)
        if not entry.base_name.startswith("_")
    ]
    orphaned_paths = []
    while pending_paths:
        path = pending_paths.pop()
        if path in ancestor_paths:
            children = storage.list_directory(f"{table.location}/{path}")
            pending_paths += [
                f"{path}/{entry.base_name}" for entry in children if not entry.is_file
            ]
        elif path not in referenced_paths:
            orphaned_paths.append(f"{table.location}/{path}")
    return sorted(orphaned_paths)


def load_zones(lake: Lakehouse, zones_df: DataFrame) -> DataFrame:
    """Overwrite the zone lookup table. Duplicate IDs are rejected because they would double-count trips in reports."""
    if (
        duplicate := zones_df.groupBy("location_id")
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise ValueError(f"The lookup has zone {duplicate.location_id} more than once")
    lake.zones.replace(zones_df)
    return lake.zones.read()
