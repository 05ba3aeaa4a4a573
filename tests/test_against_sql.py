"""Compare SQL-expressible queries with their DuckDB reference SQL on sample, edge-case and empty inputs."""

import pytest
from tripmill.quality import (
    evidence,
    expectations,
    lineage,
    quarantine,
)


def test_negative_amount_breakdown_is_sorted_by_count_descending(spark, sample_dir):
    counts = [
        row.records
        for row in evidence.negative_amount_breakdown(spark, sample_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)
