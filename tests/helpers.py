"""The folder of test tables, and comparisons that several test modules share."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Multiset (or ordered) equality of two row lists, with a readable diff."""
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:10]
        extra = list((a - e).elements())[:10]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; missing {missing}; unexpected {extra}")
