"""What files have in common: changed in the same commits, known to the same people, copied from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.blocks import every_block, in_blocks, pairs_within
from repolens.functions.membership import may_hold
from repolens.operators.repos import file_commit_counts
from repolens.operators.scope import COMMIT_KEY, NO_FILE, authored, distinct_commits, real_file
from repolens.plans.workspace import RoundTables
from repolens.sources.commit_log import tag_repository
from repolens.sources.patches import parse_patch_hunks, patch_authors


def co_changed_files(changes: DataFrame, block_size: int = 1000) -> DataFrame:
    """Pairs of files that the same commits changed, with the commits of both and of each.

    ``strength`` is the share of all commits to either file that changed both. The
    files of a very large commit are dealt into blocks, whose pairs many tasks form.
    """
    touched = changes.where(real_file()).select(*COMMIT_KEY, "dst_file").distinct()
    pairs = pairs_within(touched, COMMIT_KEY, "dst_file", ("file_a", "file_b"), block_size)
    together = pairs.groupBy("repo_id", "file_a", "file_b").agg(F.count(F.lit(1)).alias("together"))
    totals = file_commit_counts(changes)
    for side in "ab":
        together = together.join(totals.toDF("repo_id", f"file_{side}", f"commits_{side}"), ["repo_id", f"file_{side}"])
    strength = F.col("together") / (F.col("commits_a") + F.col("commits_b") - F.col("together"))
    return together.select("repo_id", "file_a", "file_b", "together", "commits_a", "commits_b", strength.alias("strength"))


def _by_file(touched: DataFrame, key: list[str], files: str, most_files: int) -> DataFrame:
    """Each ``file`` of the commits under ``key``, with all their files in ``files``; null for more than ``most_files``."""
    listed = touched.groupBy(*key).agg(F.collect_set("file").alias("all"))
    return listed.select(*key, F.explode("all").alias("file"), F.when(F.size("all") <= most_files, F.col("all")).alias(files))


def suggest_reviewers(
    records: DataFrame, registry: DataFrame, commits: DataFrame, changes: DataFrame, top: int = 3, block_size: int = 10_000, most_files: int = 50
) -> DataFrame:
    """For each exported commit, the ``top`` people with most stored commits to the same files, its author left out.

    Both paths of a renamed file count. The stored commits of a popular file are
    dealt into blocks, so that no task has to match all of them. Two commits that
    share several files meet once per file and count at the first, so pairs are
    summed where they meet. Only pairs with a commit of more than ``most_files``
    files are shuffled, to count them once.
    """
    hunks = tag_repository(parse_patch_hunks(records).rows, registry).where("repo_id is not null")
    asked = hunks.select("repo_path", "repo_id", "commit", F.explode(F.array("src_file", "dst_file")).alias("file"))
    asked = _by_file(asked.where(F.col("file") != NO_FILE), ["repo_path", "repo_id", "commit"], "_asked", most_files)
    place = F.xxhash64("repo_id", "file")
    stored = changes.select("repo_id", F.col("dst_file").alias("file"), F.col("commit").alias("earlier"))
    stored = _by_file(stored.where(may_hold(asked.select(place.alias("place")), place)), ["repo_id", "earlier"], "_stored", most_files)
    people = authored(distinct_commits(commits, ["author"])).withColumnRenamed("commit", "earlier")
    stored = in_blocks(stored.join(people, ["repo_id", "earlier"]), ["repo_id", "file"], "earlier", block_size)
    blocks = stored.select("repo_id", "file", "_blocks").distinct()
    asked = asked.join(blocks, ["repo_id", "file"]).withColumn("_block", every_block())
    shared = asked.join(stored.drop("_blocks"), ["repo_id", "file", "_block"]).where("earlier != commit")
    large = F.col("_asked").isNull() | F.col("_stored").isNull()
    first = (F.size("_asked") == 1) | (F.array_min(F.array_intersect("_asked", "_stored")) == F.col("file"))
    met = shared.where(large | first).groupBy("repo_path", "commit", "author", F.when(large, F.col("earlier")).alias("_one")).agg(F.count(F.lit(1)).alias("_n"))
    number = F.sum(F.when(F.col("_one").isNull(), F.col("_n")).otherwise(1))
    counts = met.groupBy("repo_path", "commit", "author").agg(number.alias("shared_commits"))
    own = patch_authors(records).groupBy("repo_path", "commit").agg(F.min("author").alias("own"))
    others = counts.join(own, ["repo_path", "commit"], "left").where(~F.col("author").eqNullSafe(F.col("own")))
    best = Window.partitionBy("repo_path", "commit").orderBy(F.desc("shared_commits"), "author")
    ranked = others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("repo_path", "commit", "rank", "author", "shared_commits")


def copied_fragments(changes: DataFrame, min_length: int = 100) -> DataFrame:
    """Added texts of ``min_length`` characters or more that several repositories hold, from more than one commit.

    Texts are grouped by their SHA-256. The texts themselves are read once that is
    known, and leave the scan only if their checksum may be one of those found.
    """
    digest = F.sha2("src", 256)
    added = changes.where(F.col("is_add") & (F.length("src") >= min_length)).withColumn("digest", digest)
    held = added.groupBy("digest").agg(F.array_sort(F.collect_set("repo_id")).alias("repo_ids"), F.count_distinct("commit").alias("commits"))
    copied, _ = RoundTables(changes.sparkSession, "copied-fragments").keep(held.where("size(repo_ids) > 1 and commits > 1"), "digests")
    texts = added.where(may_hold(copied.select("digest"), F.col("digest"))).select("digest", "src").dropDuplicates(["digest"])
    return texts.join(copied, "digest").select("src", "repo_ids", "commits")
