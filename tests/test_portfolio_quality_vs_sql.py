"""Portfolio reports and data-quality checks against their reference SQL."""

from __future__ import annotations

import pytest

from retailkit import jobs


def test_durations_are_sorted_longest_first(spark, tables_dir):
    d = [r.duration_days for r in jobs.project_durations(spark, tables_dir).collect()]
    assert d == sorted(d, reverse=True)
