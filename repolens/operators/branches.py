"""Topic branches: what the main line is, when work was merged into it, and what never was.

The main line runs from a repository's head along first parents. Commits are only
ever joined on (repo_id, commit), so no repository's graph is gathered in one task.
Nothing walks a branch commit by commit: links are doubled until they span it, and
values then travel over links of every length, in rounds that grow with the
logarithm of a branch's length and with how deeply branches are merged into others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.dates import commit_instant
from repolens.operators.scope import COMMIT_KEY, distinct_commits
from repolens.plans.workspace import RoundTables

LONGEST = 64  # doublings; only a cycle of parents is longer


def _parent_links(commits: DataFrame) -> DataFrame:
    """(repo_id, commit, parent, first) for every parent that is stored in the same repository."""
    c = distinct_commits(commits, ["parent_commit"])
    named = F.filter(F.split(F.coalesce("parent_commit", F.lit("")), " "), lambda p: p != "")
    links = c.select(*COMMIT_KEY, F.posexplode(named).alias("place", "parent")).withColumn("first", F.col("place") == 0)
    stored = c.select("repo_id", F.col("commit").alias("parent"))
    return links.select(*COMMIT_KEY, "parent", "first").join(stored, ["repo_id", "parent"], "left_semi")


def _main_lines(commits: DataFrame, links: DataFrame, heads: DataFrame, tables: RoundTables) -> DataFrame:
    """(repo_id, commit, place) of every main-line commit; the head has place 0.

    Every commit points ``step`` first parents back. Each round doubles the step
    and adds the commits that the known part of a main line points to.
    """
    first = links.where("first").select(*COMMIT_KEY, F.col("parent").alias("at"))
    start = heads.select(*COMMIT_KEY, F.lit(0).cast("long").alias("place")).distinct()
    state, path = tables.keep(distinct_commits(commits, []).join(first, COMMIT_KEY, "left").join(start, COMMIT_KEY, "left"), "line")
    for k in range(LONGEST):
        further = state.select("repo_id", F.col("commit").alias("at"), F.col("at").alias("next"))
        reached = state.where("place is not null and at is not null").select("repo_id", F.col("at").alias("commit"), (F.col("place") + 2**k).alias("found"))
        grown = state.join(further, ["repo_id", "at"], "left").join(reached, COMMIT_KEY, "left")
        grown = grown.select(*COMMIT_KEY, F.col("next").alias("at"), F.coalesce("place", "found").alias("place"), F.expr("place is null and found is not null").alias("new"))
        grown, new_path = tables.keep(grown, "line")
        tables.release(path)
        state, path = grown.drop("new"), new_path
        if grown.where("new").isEmpty():
            break
    return state.where("place is not null").select(*COMMIT_KEY, "place")


def _side_links(links: DataFrame, main: DataFrame, tables: RoundTables) -> DataFrame:
    """(repo_id, commit, at): parent links between commits off the main line, and first-parent links of 2, 4, 8, ... steps."""
    side = links.join(main, COMMIT_KEY, "left_anti").join(main.select("repo_id", F.col("commit").alias("parent")), ["repo_id", "parent"], "left_anti")
    side, _ = tables.keep(side.select(*COMMIT_KEY, F.col("parent").alias("at"), "first"), "side-links")
    spans = [side.where("first").drop("first")]
    for _ in range(LONGEST):
        further = spans[-1].select("repo_id", F.col("commit").alias("at"), F.col("at").alias("next"))
        longer, _ = tables.keep(spans[-1].join(further, ["repo_id", "at"]).select(*COMMIT_KEY, F.col("next").alias("at")), "spans")
        if longer.isEmpty():
            return reduce(DataFrame.union, spans[1:], side.drop("first"))
        spans.append(longer)
    raise RuntimeError("the parents of some commits form a cycle")


def _spread(start: DataFrame, links: DataFrame, tables: RoundTables) -> DataFrame:
    """The greatest ``value`` that reaches each commit over ``links`` (commit to at) from those in ``start``."""
    fresh, _ = tables.keep(start.groupBy(*COMMIT_KEY).agg(F.max("value").alias("value")), "values")
    found = fresh
    while not fresh.isEmpty():
        offered = fresh.join(links, COMMIT_KEY).groupBy("repo_id", F.col("at").alias("commit")).agg(F.max("value").alias("value"))
        known = found.groupBy(*COMMIT_KEY).agg(F.max("value").alias("known"))
        better = offered.join(known, COMMIT_KEY, "left").where("known is null or value > known").drop("known")
        fresh, _ = tables.keep(better, "values")
        found = found.union(fresh)
    return found.groupBy(*COMMIT_KEY).agg(F.max("value").alias("value"))


def _merged_parents(links: DataFrame, main: DataFrame) -> DataFrame:
    """Side commits that the main line names as parents, with the place of the commit that does."""
    named = links.join(main, COMMIT_KEY).select("repo_id", F.col("parent").alias("commit"), F.col("place").alias("value"))
    return named.join(main, COMMIT_KEY, "left_anti")


def merge_delays(commits: DataFrame, heads: DataFrame) -> DataFrame:
    """For every commit on a side branch, the merge that first brought it into the main line and the days until then.

    The merge is the oldest main-line commit from which the commit can be reached.
    ``days`` is negative where dates run backwards and null where one is missing.
    Commits that were never merged, and repositories without a stored head, have no row.
    """
    tables = RoundTables(commits.sparkSession, "merge-delays")
    links, _ = tables.keep(_parent_links(commits), "links")
    main = _main_lines(commits, links, heads, tables)
    oldest = _spread(_merged_parents(links, main), _side_links(links, main, tables), tables).withColumnRenamed("value", "place")
    when = distinct_commits(commits, ["date"]).select(*COMMIT_KEY, F.unix_micros(commit_instant("date")).alias("at"))
    merges = main.join(when, COMMIT_KEY).select("repo_id", "place", F.col("commit").alias("merge_commit"), F.col("at").alias("merged_at"))
    both = oldest.join(merges, ["repo_id", "place"]).join(when, COMMIT_KEY)
    return both.select(*COMMIT_KEY, "merge_commit", ((F.col("merged_at") - F.col("at")) / 86_400_000_000).alias("days"))


def unmerged_branches(commits: DataFrame, heads: DataFrame) -> DataFrame:
    """Every branch tip that the main line never took in, with its last author and how far it is ahead and behind.

    ``ahead`` counts the commits that only the branch has, ``behind`` the main-line
    commits that it lacks. Commits that several tips share count for each.
    """
    tables = RoundTables(commits.sparkSession, "unmerged-branches")
    links, _ = tables.keep(_parent_links(commits), "links")
    main = _main_lines(commits, links, heads, tables)
    side = _side_links(links, main, tables)
    parent = links.select("repo_id", F.col("parent").alias("commit"))
    merged = _spread(_merged_parents(links, main), side, tables)

    # the newest main-line commit that a side commit builds on; places count from the head, so the least is the newest
    base = links.join(main.select("repo_id", F.col("commit").alias("parent"), (-F.col("place")).alias("value")), ["repo_id", "parent"])
    base = _spread(base.join(main, COMMIT_KEY, "left_anti").select(*COMMIT_KEY, "value"), side.select("repo_id", F.col("at").alias("commit"), F.col("commit").alias("at")), tables)

    lines = main.groupBy("repo_id").agg(F.count("*").alias("line"))
    open_ = distinct_commits(commits, ["author", "date"]).join(lines, "repo_id").join(main, COMMIT_KEY, "left_anti").join(merged, COMMIT_KEY, "left_anti")
    tips, _ = tables.keep(open_.join(parent, COMMIT_KEY, "left_anti").join(base, COMMIT_KEY, "left"), "tips")

    own = side.join(merged.select("repo_id", F.col("commit").alias("at")), ["repo_id", "at"], "left_anti").distinct()
    fresh = tips.select("repo_id", F.col("commit").alias("tip"), "commit")
    found = fresh
    while not fresh.isEmpty():
        further = fresh.join(own, COMMIT_KEY).select("repo_id", "tip", F.col("at").alias("commit")).distinct()
        fresh, _ = tables.keep(further.join(found, ["repo_id", "tip", "commit"], "left_anti"), "ahead")
        found = found.union(fresh)
    ahead = found.groupBy("repo_id", F.col("tip").alias("commit")).agg(F.count("*").alias("ahead"))
    behind = F.coalesce(-F.col("value"), "line").alias("behind")
    return tips.join(ahead, COMMIT_KEY).select("repo_id", F.col("commit").alias("tip"), "author", "date", "ahead", behind)
