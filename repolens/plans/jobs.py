"""Every writing job as a function of (spark, root).

``root`` holds the current store tables and the exports. Each job writes into
a fresh run folder under the session's checkpoint folder (a store layered over
``root``, a snapshot, or a CSV download), and returns its result read back
from what it wrote.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import authors, branches, ownership, people, team
from repolens.operators.scope import distinct_commits
from repolens.plans import store as st
from repolens.plans import versions
from repolens.plans.export import export_csv, read_csv_as_text
from repolens.plans.staffing import staff_requests
from repolens.plans.teams import recommend_teams, write_team_results
from repolens.plans.workspace import is_file, run_folder, stored_bytes
from repolens.sources import schemas
from repolens.sources.schemas import CHANGE_COLUMNS, COMMIT_COLUMNS
from repolens.sources.tables import read_table, table_path
from repolens.streaming import counters, loads

STATE_BYTES = 16 << 20  # of stored commits for each state partition of the live counters


def open_store(spark: SparkSession, root: str, job: str, folder: str | None = None) -> st.HistoryStore:
    """A writable store layered over the tables under ``root``.

    It lies in ``folder``, where a later run finds what earlier ones loaded and
    completes a batch that was cut off; without one, in a new run folder.
    """
    return st.HistoryStore(spark, folder or run_folder(spark, job), base=root).initialise().recover()


def _quarantine(spark: SparkSession, job: str, kind: str, rejected: DataFrame) -> None:
    """Write rejected input rows, stamped with the time, to the job's run folder."""
    folder = run_folder(spark, job)
    rejected.withColumn("quarantined_at", F.current_timestamp()).write.parquet(f"{folder}/_quarantine/{kind}")


def ingest_commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Parse the commit-log export; rejected lines go to quarantine with their path and text."""
    from repolens.sources.commit_log import ingest_commit_log as parse

    parsed = parse(read_table(spark, root, "commit_log_lines"), read_table(spark, root, "repo_path"))
    _quarantine(spark, "ingest_commit_log", "commit_log_lines", parsed.rejected)
    return parsed.commits


def parse_patch_hunks(spark: SparkSession, root: str) -> DataFrame:
    """Parse the patch export into hunks; records without a commit line go to quarantine."""
    from repolens.sources.patches import parse_patch_hunks as parse

    parsed = parse(read_table(spark, root, "patch_records"))
    _quarantine(spark, "parse_patch_hunks", "patch_records", parsed.rejected)
    return parsed.rows


def ingest_patch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Turn the patch export into change rows; records without a commit line go to quarantine."""
    from repolens.sources.patches import ingest_patch_changes as parse

    parsed = parse(read_table(spark, root, "patch_records"), read_table(spark, root, "repo_path"))
    _quarantine(spark, "ingest_patch_changes", "patch_records", parsed.rejected)
    return parsed.rows


def expand_repo_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed clone URL; bodies that are not JSON arrays go to quarantine with owner and fetch time."""
    from repolens.sources.listings import expand_repo_listings as expand

    out = expand(read_table(spark, root, "repo_listings"))
    _quarantine(spark, "expand_repo_listings", "repo_listings", out.quarantined)
    return out.repos


def register_repos(spark: SparkSession, root: str) -> DataFrame:
    """Register every exported repository path; return the whole registry."""
    store = open_store(spark, root, "register_repos")
    incoming = st.export_paths(read_table(spark, root, "commit_log_lines"), read_table(spark, root, "patch_records"))
    store.append("repo_path", st.new_registry_rows(store.registry(), incoming, store.retired_ids()))
    return store.registry()


def _registered(store: st.HistoryStore, root: str) -> DataFrame:
    spark = store.spark
    incoming = st.export_paths(read_table(spark, root, "commit_log_lines"), read_table(spark, root, "patch_records"))
    store.append("repo_path", st.new_registry_rows(store.registry(), incoming, store.retired_ids()))
    return store.registry()


def append_new_commits(spark: SparkSession, root: str) -> DataFrame:
    """Append the exported commits the store lacks; return the appended rows."""
    store = open_store(spark, root, "append_new_commits")
    registry = _registered(store, root)
    fresh = st.new_commits(read_table(spark, root, "commit_log_lines"), registry, store.commits())
    return store.publish("git_commit_history", fresh.select(*COMMIT_COLUMNS))


def append_new_changes(spark: SparkSession, root: str) -> DataFrame:
    """Append the exported change rows of commits the change store lacks; return them."""
    store = open_store(spark, root, "append_new_changes")
    registry = _registered(store, root)
    fresh = st.new_changes(read_table(spark, root, "patch_records"), registry, store.changes())
    return store.publish("git_diff", fresh.select(*CHANGE_COLUMNS))


def load_history_batch(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """The whole batch load into the store at ``store_folder``; returns one report row per exported path."""
    store = open_store(spark, root, "load_history_batch", store_folder)
    return st.load_history_batch(
        store, read_table(spark, root, "commit_log_lines"), read_table(spark, root, "patch_records")
    )


def load_and_report(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Load both exports and rebuild the repository overview and the author list as one new version of the store.

    Returns the overview. The store lies in ``store_folder``, where later loads
    go on from it, or else in a new run folder.
    """
    store = store_folder or run_folder(spark, "load_and_report")
    before = versions.latest_version(spark, store, root)
    lines, records = read_table(spark, root, "commit_log_lines"), read_table(spark, root, "patch_records")
    return versions.load_and_report(before, lines, records).report(versions.OVERVIEW)


def compact_commit_history(spark: SparkSession, root: str) -> DataFrame:
    target = run_folder(spark, "compact_commit_history") + "/git_commit_history"
    return st.compact_table(read_table(spark, root, "git_commit_history"), ["repo_id", "commit"], target)


def compact_change_history(spark: SparkSession, root: str) -> DataFrame:
    target = run_folder(spark, "compact_change_history") + "/git_diff"
    return st.compact_table(read_table(spark, root, "git_diff"), None, target)


def delete_repositories(spark: SparkSession, root: str, ids: tuple[int, ...] = (1,)) -> DataFrame:
    """Write a store without ``ids``; return the author summary recomputed from it."""
    source = st.HistoryStore(spark, run_folder(spark, "delete_source"), base=root).initialise()
    target = st.delete_repositories(source, list(ids), run_folder(spark, "delete_repositories"))
    return authors.author_summary(target.commits())


def export_author_summary_csv(spark: SparkSession, root: str, run_date: _dt.date | None = None) -> DataFrame:
    folder = run_folder(spark, "export_author_summary")
    summary = authors.author_summary(read_table(spark, root, "git_commit_history"))
    path = export_csv(summary.orderBy("author"), folder, "author_summary", run_date)
    return read_csv_as_text(spark, path, ["author", "commits", "first_commit", "last_commit"])


def export_registry_csv(spark: SparkSession, root: str, run_date: _dt.date | None = None) -> DataFrame:
    folder = run_folder(spark, "export_registry")
    registry = read_table(spark, root, "repo_path").orderBy("id")
    path = export_csv(registry, folder, "repo_registry", run_date)
    return read_csv_as_text(spark, path, ["id", "repo", "path"])


def _written(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def plan_source_loads(spark: SparkSession, root: str, host: str = "forge.example", folder: str | None = None) -> DataFrame:
    """Turn all load requests into a plan; writes ``loads`` and ``refused``, the requests with an error, under ``folder``."""
    from repolens.sources.requests import plan_source_loads as plan

    folder = folder or run_folder(spark, "plan_source_loads")
    planned = plan(*[read_table(spark, root, name) for name in ("source_manifest", "repo_listings", "repo_path")], host)
    parts = [_written(spark, f"{folder}/{name}", planned.where(which)) for name, which in (("loads", "error is null"), ("refused", "error is not null"))]
    return parts[0].union(parts[1])


def unify_authors(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The author list by person; writes ``author_names``, which maps every name to its person, under ``folder``."""
    groups = people.name_groups(read_table(spark, root, "git_commit_history"), read_table(spark, root, "patch_records"))
    return people.people(_written(spark, (folder or run_folder(spark, "unify_authors")) + "/author_names", groups))


def code_owners(
    spark: SparkSession, root: str, folder: str | None = None,
    start: _dt.date | str | None = None, end: _dt.date | str | None = None, authors: tuple[str, ...] | None = None,
) -> DataFrame:
    """The owner of every directory; writes one owners file for each repository under ``folder``.

    A file lists directories in order, each followed by a tab and its owner.
    """
    folder = folder or run_folder(spark, "code_owners")
    owners = ownership.code_owners(read_table(spark, root, "git_commit_history"), read_table(spark, root, "git_diff"), start, end, authors)
    owners = _written(spark, f"{folder}/owners", owners)
    lines = owners.repartition("repo_id").sortWithinPartitions("repo_id", "directory")
    lines.select("repo_id", F.concat(F.lit("/"), "directory", F.lit("\t"), "owner").alias("line")).write.partitionBy("repo_id").text(f"{folder}/files")
    return owners


def review_turnaround(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Days from each side-branch commit to its merge; writes the median of each repository as ``median_days`` under ``folder``.

    The median is that of ``approx_percentile`` with an accuracy of 10,000, which keeps memory bounded.
    """
    folder = folder or run_folder(spark, "review_turnaround")
    delays = branches.merge_delays(read_table(spark, root, "branch_history"), read_table(spark, root, "repo_heads"))
    delays = _written(spark, f"{folder}/merge_delays", delays)
    delays.groupBy("repo_id").agg(F.approx_percentile("days", 0.5, 10_000).alias("median_days")).write.parquet(f"{folder}/median_days")
    return delays


def recommend_team(spark: SparkSession, root: str) -> DataFrame:
    """Answer every project request; write the teams and the rejected requests."""
    features = team.team_features(read_table(spark, root, "git_commit_history"), read_table(spark, root, "git_diff"))
    result = recommend_teams(read_table(spark, root, "project_requests"), features)
    return write_team_results(result, run_folder(spark, "recommend_team"))


def staff_projects(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Give all project requests their teams at once, so that nobody is promised to two projects.

    Writes the teams, the rejected requests and the accepted ones that found nobody free, all under ``folder``.
    """
    features = team.team_features(read_table(spark, root, "git_commit_history"), read_table(spark, root, "git_diff"))
    requests = read_table(spark, root, "project_requests")
    return staff_requests(requests, features, folder or run_folder(spark, "staff_projects"))


def _table_stream(spark: SparkSession, root: str, name: str, batch_bytes: int = 2**30) -> DataFrame:
    """The parquet files of table ``name`` under ``root`` as a file stream: one file, a folder or a partitioned folder.

    Batches are cut by size, as each has a fixed cost that a table of many small files would otherwise pay per file.
    """
    path = table_path(root, name)
    if is_file(spark, path):  # a file source takes a plain path for a folder, but a pattern may match one file
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_commit_log(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Stream the commit-log export into a store layered over ``root``; return its commits.

    With a ``store_folder``, a stopped stream goes on from its checkpoint there.
    """
    store = open_store(spark, root, "stream_commit_log", store_folder)
    _registered(store, root)  # ids must not depend on how the stream is cut
    q = loads.start_load(
        _table_stream(spark, root, "commit_log_lines"), loads.commit_log_batch_writer(store), store.root + "/_checkpoint"
    )
    q.awaitTermination()
    return distinct_commits(store.commits(), None)


def stream_patch_changes(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Stream the patch export into a store layered over ``root``; return its distinct change rows.

    With a ``store_folder``, a stopped stream goes on from its checkpoint there.
    """
    store = open_store(spark, root, "stream_patch_changes", store_folder)
    _registered(store, root)
    q = loads.start_load(
        _table_stream(spark, root, "patch_records"), loads.patch_batch_writer(store), store.root + "/_checkpoint"
    )
    q.awaitTermination()
    return store.changes().select(*CHANGE_COLUMNS).distinct()


def _live_counts(spark: SparkSession, root: str, job: str, count: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    """Stream the stored commits through the counters ``count``; return the current row of each key."""
    folder = run_folder(spark, job)
    agg = count(_table_stream(spark, root, "git_commit_history"))
    partitions = 1 + stored_bytes(spark, table_path(root, "git_commit_history")) // STATE_BYTES
    q = counters.start_changelog(agg, folder + "/changelog", keys, folder + "/_checkpoint", partitions=partitions)
    q.awaitTermination()
    return counters.latest_values(spark, folder + "/changelog", keys, agg.schema)


def stream_daily_commits(spark: SparkSession, root: str) -> DataFrame:
    return _live_counts(spark, root, "stream_daily_commits", counters.daily_commit_counts, ["repo_id", "day"])


def stream_author_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = _live_counts(spark, root, "stream_author_totals", counters.author_repo_totals, ["author", "repo_id"])
    return counters.author_totals_from(totals)
