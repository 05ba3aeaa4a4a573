"""Spark jobs that turn uploaded taxi-trip files into curated tables, metrics and quality reports."""

from tripmill.lakehouse import Lakehouse
from tripmill.settings import OutlierRule, Period, Settings, TableNames

__all__ = ["Lakehouse", "OutlierRule", "Period", "Settings", "TableNames"]
