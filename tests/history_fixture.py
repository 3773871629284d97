"""A five-commit history small enough to check by hand.

All rows are made up for the tests. Everything is in repository 1, and
2024-01-01 is a Monday. c2 is late on 1 January in its author's own time
zone (it is already 2 January in UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.sources import schemas

COMMITS = [
    ("c1", "", "ann", "2024-01-01 09:00:00 +0300", "Init parser", "demo", 1),
    ("c2", "c1", "ann", "2024-01-01 23:30:00 -0800", "fix parser", "demo", 1),
    ("c3", "c2", "bob", "2024-01-03 10:00:00 +0000", "Add UI", "demo", 1),
    ("c4", "c3", "ann", "2024-01-08 09:15:00 +0300", "docs", "demo", 1),
    ("c5", "c4", "cy", "2024-01-08 12:00:00 +0000", "Merge branch", "demo", 1),
]

# (commit, hunk_no, dst_file, count_add, count_del, is_add)
_CHANGES = [
    ("c1", 1, "a.py", 10, 0, True),
    ("c2", 1, "a.py", 2, 1, False),
    ("c2", 1, "a.py", 2, 1, True),
    ("c3", 1, "a.py", 3, 0, True),
    ("c3", 2, "ui.js", 20, 0, True),
    ("c4", 1, "README.md", 5, 0, True),
]


def commits(spark: SparkSession, without: tuple[str, ...] = ()) -> DataFrame:
    rows = [r for r in COMMITS if r[0] not in without]
    return spark.createDataFrame(rows, schemas.COMMITS)


def changes(spark: SparkSession) -> DataFrame:
    rows = [
        (c, f, f, h * 10, d, h * 10, a, "x", side, "demo", 1, h)
        for c, h, f, a, d, side in _CHANGES
    ]
    return spark.createDataFrame(rows, schemas.CHANGES)
