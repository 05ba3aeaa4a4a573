"""The context passed to every job: the Spark session, the settings, and the configured tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tripmill.session import qualify_path, get_checkpoint_dir
from tripmill.settings import Settings, TableNames
from tripmill.sources.storage import Journal
from tripmill.sources.tables import Table


@dataclass(frozen=True)
class Lakehouse:
    spark: SparkSession
    settings: Settings

    @classmethod
    def scratch(cls, spark: SparkSession, **overrides) -> Self:
        """Create an empty lakehouse in the shared checkpoint directory, with unique schemas to isolate the run."""
        run_id = uuid.uuid4().hex[:12]
        tables = TableNames().with_schema_suffix(run_id)
        return cls(
            spark,
            Settings.under(
                f"{get_checkpoint_dir(spark)}/lakehouse-{run_id}",
                tables=tables,
                **overrides,
            ),
        )

    def with_settings(self, **overrides) -> Self:
        return replace(self, settings=replace(self.settings, **overrides))

    def with_inputs(self, **inputs: DataFrame) -> Self:
        """Return a copy that reads the given DataFrames instead of stored tables, e.g. ``with_inputs(bronze=df)``."""
        view_names = {
            table_key: f"{table_key}_{uuid.uuid4().hex[:12]}" for table_key in inputs
        }
        for table_key, df in inputs.items():
            df.createTempView(view_names[table_key])
        return self.with_settings(tables=replace(self.settings.tables, **view_names))

    @cached_property
    def warehouse(self) -> str:
        return qualify_path(self.spark, self.settings.warehouse_path)

    def table(self, name: str) -> Table:
        location = "/".join([self.warehouse, *name.split(".")[-2:]])
        return Table(self.spark, name, location, self.settings.table_format.lower())

    def journal(self, job_name: str) -> Journal:
        """Return the journal that stores a job's run history."""
        return Journal(f"{self.warehouse}/_runs/{job_name}")

    @property
    def bronze(self) -> Table:
        return self.table(self.settings.tables.bronze)

    @property
    def silver(self) -> Table:
        return self.table(self.settings.tables.silver)

    @property
    def monthly_amount(self) -> Table:
        return self.table(self.settings.tables.monthly_amount)

    @property
    def hourly_passengers(self) -> Table:
        return self.table(self.settings.tables.hourly_passengers)

    @property
    def zones(self) -> Table:
        return self.table(self.settings.tables.zones)
