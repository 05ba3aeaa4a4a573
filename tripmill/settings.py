"""Deployment configuration that can be changed without modifying job code."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"A period must start before it ends, got {self}")

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        start = date(year, month, 1)
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``YYYY-MM`` as a single month, or ``YYYY-MM-DD/YYYY-MM-DD`` as start and end dates."""
        if "/" not in text:
            month_start = date.fromisoformat(f"{text}-01")
            return cls.month(month_start.year, month_start.month)
        start, end = text.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the period."""
        return sorted(
            {
                (self.start + timedelta(days=offset)).replace(day=1)
                for offset in range(self.days)
            }
        )

    def contains(self, column: str) -> Column:
        """Build a date or timestamp range predicate. String bounds are cast to the column's type, allowing pushdown."""
        return (F.col(column) >= self.start.isoformat()) & (
            F.col(column) < self.end.isoformat()
        )


@dataclass(frozen=True)
class OutlierRule:
    """Totals above ``quantile`` of all valid totals are outliers. A ``rank_error`` of 0 requests the exact quantile.

    Streaming jobs never see the full distribution, so they flag totals above ``frozen_threshold`` instead.
    """

    quantile: float = 0.995
    rank_error: float = 0.001
    frozen_threshold: float = 100.0

    def __post_init__(self) -> None:
        if not (0 < self.quantile <= 1 and 0 <= self.rank_error < 1):
            raise ValueError(
                f"The quantile must lie in (0, 1] and the rank error in [0, 1), got {self}"
            )


YEARS = (2023,)
PERIOD = Period(date(2023, 1, 1), date(2023, 6, 1))
REPORT_MONTH = Period.month(2023, 5)
OUTLIER_RULE = OutlierRule()


@dataclass(frozen=True)
class TableNames:
    """Public table names, as ``schema.table`` or ``catalog.schema.table``."""

    bronze: str = "bronze.trips"
    file_ledger: str = "bronze.file_ledger"
    unique_trips: str = "bronze.unique_trips"
    held_trips: str = "bronze.held_trips"
    silver: str = "silver.trips"
    quarantine: str = "silver.rejected_trips"
    monthly_amount: str = "gold.monthly_amount"
    hourly_passengers: str = "gold.hourly_passengers"
    trip_cube: str = "gold.trip_cube"
    amount_summaries: str = "monitoring.amount_summaries"
    verdicts: str = "monitoring.expectation_verdicts"
    file_verdicts: str = "monitoring.file_verdicts"
    quality_windows: str = "monitoring.quality_windows"
    late_trips: str = "monitoring.late_trips"
    load_pickups: str = "monitoring.load_pickups"
    zones: str = "lookups.taxi_zones"

    def with_schema_suffix(self, suffix: str) -> TableNames:
        """Return a copy with ``suffix`` appended to each schema name, e.g. ``bronze_dev.trips`` for ``dev``."""
        suffixed_names = {}
        for field_name, qualified_name in asdict(self).items():
            schema, _, table = qualified_name.rpartition(".")
            suffixed_names[field_name] = f"{schema}_{suffix}.{table}"
        return TableNames(**suffixed_names)


@dataclass(frozen=True)
class Settings:
    """Storage locations and processing scope. All three paths must be accessible from every executor."""

    upload_path: str
    landing_path: str
    warehouse_path: str
    tables: TableNames = TableNames()
    years: tuple[int, ...] = YEARS
    period: Period = PERIOD
    report_month: Period = REPORT_MONTH
    outliers: OutlierRule = OUTLIER_RULE
    table_format: str = "parquet"

    @classmethod
    def under(cls, root: str, **overrides) -> Settings:
        """Create settings with the upload, landing and warehouse directories under ``root``."""
        root = root.rstrip("/")
        paths = {
            "upload_path": f"{root}/uploads",
            "landing_path": f"{root}/landing",
            "warehouse_path": f"{root}/warehouse",
        }
        return cls(**paths | overrides)
