"""A history store that changes in whole versions, each with its reports.

A load writes all it has to add - registry rows, commits, changes, rejected input
and the reports over the store as it will then be - into a folder of its own. One
empty marker file makes that folder part of the store. Whoever reads a version
thus sees tables and reports from before the load or from after it, never a mix,
and a load that stopped anywhere leaves the store as it was: run it again.

    <store>/load-<unique name>/<table>.parquet     what one load added
    <store>/versions/<number>.load-<unique name>   its marker
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.authors import author_summary
from repolens.operators.repos import repo_summary
from repolens.plans.store import RETIRED, export_paths, new_changes, new_commits, new_registry_rows
from repolens.plans.workspace import hadoop_path, path_exists
from repolens.sources import schemas
from repolens.sources.commit_log import split_log_lines
from repolens.sources.patches import change_rows
from repolens.sources.schemas import CHANGE_COLUMNS, COMMIT_COLUMNS
from repolens.sources.tables import table_path

OVERVIEW, AUTHOR_LIST = "repository_overview", "author_list"


@dataclass(frozen=True)
class Version:
    """The tables under ``base`` plus what the loads in ``loads``, oldest first, added in ``store``."""

    spark: SparkSession
    store: str
    base: str
    loads: tuple[str, ...] = ()

    def read(self, name: str) -> DataFrame:
        """A stored table of this version."""
        schema = schemas.TABLES[name]
        folders = [self.base, *(f"{self.store}/{load}" for load in self.loads)]
        parts = [self.spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.names) for folder in folders]
        return reduce(DataFrame.unionByName, parts)

    def report(self, name: str) -> DataFrame:
        """A report as the latest load wrote it."""
        return self.spark.read.parquet(table_path(f"{self.store}/{self.loads[-1]}", name))


def latest_version(spark: SparkSession, store: str, base: str) -> Version:
    """The version that readers should use now."""
    store = store.rstrip("/")
    folder, fs = hadoop_path(spark, f"{store}/versions")
    markers = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return Version(spark, store, base, tuple(m.partition(".")[2] for m in markers))


class Load:
    """What one load adds to ``before``; nothing of it counts until it is published."""

    def __init__(self, before: Version):
        self.before, self.name = before, f"load-{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        path = table_path(f"{self.before.store}/{self.name}", name)
        rows.write.parquet(path)
        return self.before.spark.read.schema(rows.schema).parquet(path)

    def publish(self) -> Version:
        """Make this load the next version. Two loads from the same version cannot both be."""
        before = self.before
        if latest_version(before.spark, before.store, before.base) != before:
            raise RuntimeError("another load was published meanwhile; run this one again")
        marker, fs = hadoop_path(before.spark, f"{before.store}/versions/{len(before.loads) + 1:08d}.{self.name}")
        fs.create(marker, False).close()
        return replace(before, loads=(*before.loads, self.name))


def load_and_report(before: Version, lines: DataFrame, records: DataFrame) -> Version:
    """Add both exports to the store and rebuild its reports, as one new version.

    Unknown repositories are registered; of commits and changes only those that
    the store lacks are added, so the same exports again change no report. Rejected
    lines and records are kept with the load that met them.
    """
    load, registry = Load(before), before.read("repo_path")
    retired = table_path(before.base, RETIRED)
    retired = before.spark.read.parquet(retired) if path_exists(before.spark, retired) else None
    known = load.write("repo_path", new_registry_rows(registry, export_paths(lines, records), retired))
    registry = registry.unionByName(known)

    rejected = split_log_lines(lines).where("not accepted").select("repo_path", "line")
    load.write("rejected_log_lines", rejected.withColumn("rejected_at", F.current_timestamp()))
    load.write("rejected_patch_records", change_rows(records).rejected.withColumn("rejected_at", F.current_timestamp()))

    commits, changes = before.read("git_commit_history"), before.read("git_diff")
    commits = commits.unionByName(load.write("git_commit_history", new_commits(lines, registry, commits).select(*COMMIT_COLUMNS)))
    changes = changes.unionByName(load.write("git_diff", new_changes(records, registry, changes).select(*CHANGE_COLUMNS)))
    load.write(OVERVIEW, repo_summary(commits, changes))
    load.write(AUTHOR_LIST, author_summary(commits))
    return load.publish()
