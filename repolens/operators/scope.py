"""Commit and change sets every report starts from.

Stored tables are appended to by repeated loads, so they hold exact copies.
A commit is identified by ``(repo_id, commit)``; a change row by all of its
columns. Both deduplications shuffle on ``(repo_id, commit)`` - a hash key
with no skew - and the join of changes to commits then reuses that
partitioning, so each fact table crosses the network once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.dates import local_day
from repolens.functions.membership import may_hold
from repolens.sources.schemas import CHANGE_COLUMNS

COMMIT_KEY = ["repo_id", "commit"]
NO_FILE = "/dev/null"
# The commit columns most reports need; passing the same set lets Spark reuse one shuffle.
REPORT_COLUMNS = ("author", "date")


def distinct_commits(commits: DataFrame, columns: Iterable[str] | None = REPORT_COLUMNS) -> DataFrame:
    """One row per (repo_id, commit) with the given columns (all when None).

    Stored copies of a commit are identical, so a distinct over the key plus
    the needed columns is exact. Rows are hash-partitioned on (repo_id,
    commit) first: the deduplication then needs no further exchange, and
    joins to change rows on the same key reuse this partitioning.
    """
    from repolens.sources.schemas import COMMIT_COLUMNS

    keep = COMMIT_COLUMNS if columns is None else list(dict.fromkeys([*COMMIT_KEY, *columns]))
    return commits.select(*keep).repartition(*COMMIT_KEY).distinct()


def dated(commits: DataFrame) -> DataFrame:
    """Add ``day`` (wall-clock date) and keep only commits with a valid one."""
    return commits.withColumn("day", local_day("date")).where(F.col("day").isNotNull())


def authored(commits: DataFrame) -> DataFrame:
    return commits.where(F.col("author").isNotNull())


def distinct_changes(changes: DataFrame, keep: Iterable[str] | None = None) -> DataFrame:
    """Distinct change rows, projected to ``keep`` (all columns when None).

    Rows are compared on all twelve stored columns. The wide side text is
    compared through a 64-bit fingerprint plus its length, so it is shuffled
    only when the caller keeps it.
    """
    keep = list(CHANGE_COLUMNS if keep is None else keep)
    identity = [c for c in CHANGE_COLUMNS if c != "src"]
    fp = changes.withColumns(
        {
            "_src_fp": F.xxhash64("src"),
            "_src_len": F.length("src"),
        }
    )
    cols = list(dict.fromkeys(identity + ["_src_fp", "_src_len"] + keep))
    return (
        fp.select(*cols)
        .repartition(*COMMIT_KEY)
        .dropDuplicates(identity + ["_src_fp", "_src_len"])
        .select(*keep)
    )


def counted_lines(changes: DataFrame, line_counts: str = "per_side", by: Iterable[str] = ()) -> DataFrame:
    """Changes whose ``count_add`` and ``count_del`` can be summed, with their commit's key and the columns ``by``.

    ``per_side`` counts every stored side row, so a hunk that adds and deletes
    counts twice; ``per_hunk`` counts each hunk once and never reads the side text.
    """
    if line_counts == "per_hunk":
        return changes.groupBy(*COMMIT_KEY, *by, "hunk_no").agg(F.max("count_add").alias("count_add"), F.max("count_del").alias("count_del"))
    if line_counts == "per_side":
        return distinct_changes(changes, [*COMMIT_KEY, *by, "count_add", "count_del"])
    raise ValueError(f"line_counts must be 'per_side' or 'per_hunk', not {line_counts!r}")


def matched_changes(
    changes: DataFrame,
    commits: DataFrame,
    keep: Iterable[str],
    commit_columns: Iterable[str] = ("author",),
) -> DataFrame:
    """Distinct change rows joined to their commit on (repo_id, commit).

    ``commits`` must already be one row per (repo_id, commit). Change rows
    whose commit is not stored (orphans) are dropped.
    """
    keep = list(dict.fromkeys(COMMIT_KEY + list(keep)))
    ch = distinct_changes(changes, keep)
    cm = commits.select(*dict.fromkeys(COMMIT_KEY + list(commit_columns)))
    return ch.join(cm, on=COMMIT_KEY, how="inner")


def touched_files(changes: DataFrame, commits: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Author and path of changes matched to a stored commit, for reports that count distinct files.

    Repeated change rows cannot alter such counts, so only the paths are read:
    neither the side text nor the line counts leave the scan.
    """
    paths = changes.where(real_file()).select(*COMMIT_KEY, "dst_file", *keep).distinct()
    return paths.join(commits.select(*COMMIT_KEY, "author"), on=COMMIT_KEY, how="inner")


def filter_date_range(commits: DataFrame, start: _dt.date | str | None, end: _dt.date | str | None) -> DataFrame:
    """Commits whose wall-clock day lies in [start, end]; no bound means open.

    The bound is applied to the ``date`` text as well (``date >= 'start'``),
    which parquet can use for row-group skipping, and then exactly to the day.
    """
    out = commits.withColumn("_day", local_day("date")).where(F.col("_day").isNotNull())
    if start is not None:
        s = str(start)
        out = out.where((F.col("date") >= F.lit(s)) & (F.col("_day") >= F.lit(s).cast("date")))
    if end is not None:
        e = str(end)
        nxt = str(_dt.date.fromisoformat(e) + _dt.timedelta(days=1))
        out = out.where((F.col("date") < F.lit(nxt)) & (F.col("_day") <= F.lit(e).cast("date")))
    return out.drop("_day")


def scope_commits(
    commits: DataFrame,
    repo_id: int | None = None,
    authors: Iterable[str] | None = None,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
) -> DataFrame:
    """The slice behind a single-repository or single-author report.

    ``repo_id`` prunes partitions of a store partitioned by repo_id; authors
    are compared exactly.
    """
    out = commits
    if repo_id is not None:
        out = out.where(F.col("repo_id") == F.lit(repo_id))
    if authors is not None:
        out = out.where(F.col("author").isin(list(authors)))
    return filter_date_range(out, start, end)


def changes_for_commits(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct change rows of the given commits, matched on (repo_id, commit).

    Rows of most other commits are dropped while they are read, so that the
    side text of the whole table is never shuffled.
    """
    keys = commits.select(*COMMIT_KEY).dropDuplicates()
    key = F.xxhash64(*COMMIT_KEY)
    near = changes.where(may_hold(keys.select(key.alias("key")), key))
    return distinct_changes(near).join(keys, on=COMMIT_KEY, how="left_semi").select(*CHANGE_COLUMNS)


def attribute_changes(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Every distinct stored change row with its commit's author; orphans dropped."""
    return matched_changes(changes, distinct_commits(commits, ["author"]), CHANGE_COLUMNS).select(*CHANGE_COLUMNS, "author")


def real_file(path: str = "dst_file"):
    """Paths that count as files: not NULL and not /dev/null."""
    return F.col(path).isNotNull() & (F.col(path) != F.lit(NO_FILE))
