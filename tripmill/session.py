"""Helpers for Spark session setup, partition sizing and checkpointing."""

import os
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Several tasks per core mitigate stragglers. The minimum covers clusters whose executors have not registered yet.
_COALESCED_TASKS_PER_CORE = 4
_MIN_COALESCED_TASKS = 8192


def start_session(app_name: str = "tripmill") -> SparkSession:
    """Get or create a session for unattended jobs. Master, memory and catalog are left to ``spark-submit``."""
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL settings for work started inside the context, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a scheme-less path with Spark's default file system, so Python tasks resolve it the same way."""
    path = path.rstrip("/")
    if urlsplit(path).scheme:
        return path
    default_fs = urlsplit(spark.sql("SET fs.defaultFS").first().value)
    if default_fs.scheme in ("", "file"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give {path!r} as an absolute path or a URI")
    return f"{default_fs.scheme}://{default_fs.netloc}{path}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's directory under ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def coalesce_to_cluster_size(df: DataFrame) -> DataFrame:
    """Coalesce ``df``, without a shuffle, to a partition count that scales with cluster size rather than data size.

    Each task emits its own partial sketches or counts. When these are large, fewer tasks mean less to shuffle and merge.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(_MIN_COALESCED_TASKS, _COALESCED_TASKS_PER_CORE * cores))
