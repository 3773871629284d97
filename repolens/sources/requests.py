"""From load requests to the list of repositories to fetch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.sources.listings import expand_repo_listings
from repolens.sources.manifest import validate_sources

NO_VALUE, NO_REPOS = "invalid_value_error", "repos_not_found"


def _missing(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == "")


def plan_source_loads(manifest: DataFrame, listings: DataFrame, registry: DataFrame, host: str = "github.com") -> DataFrame:
    """Every repository that the requests ask for, with its target path, or the request's ``error``.

    Requests name a local directory (mode 0), a URL (1) or a hosting account (2),
    whose saved listings are expanded. ``repo_id`` is the id of a repository that is
    registered at that path already. ``clash`` marks paths that different URLs claim.
    """
    none = F.lit(None).cast("string")
    local = manifest.where("mode = 0").withColumn("path", F.regexp_replace("repo_local_dir", "/+$", ""))
    local = local.select("entry_id", none.alias("clone_url"), F.substring_index("path", "/", -1).alias("repo"), "path", F.when(_missing("path"), NO_VALUE).alias("error"))

    checked = validate_sources(manifest, host).join(manifest.select("entry_id", "clone_dir"), "entry_id")
    target = F.concat("clone_dir", F.lit("/"), "repo").alias("path")
    error = F.coalesce("error", F.when(_missing("clone_dir"), NO_VALUE)).alias("error")
    urls = checked.select("entry_id", F.col("repo_url").alias("clone_url"), "repo", target, error)

    listed = expand_repo_listings(listings).repos.withColumnRenamed("owner", "username")
    accounts = manifest.where("mode = 2").select("entry_id", "clone_dir", F.when(~_missing("clone_dir"), F.col("username")).alias("username"))
    error = F.when(_missing("clone_dir"), NO_VALUE).when(F.col("clone_url").isNull(), NO_REPOS).alias("error")
    accounts = accounts.join(listed, "username", "left").select("entry_id", "clone_url", "repo", target, error)

    plan = reduce(DataFrame.union, [local, urls, accounts])
    plan = plan.withColumns({c: F.when(F.col("error").isNull(), F.col(c)) for c in ("repo", "path")})
    known = registry.groupBy("repo", "path").agg(F.min("id").alias("repo_id"))
    claimed = plan.groupBy("path").agg((F.min("clone_url") != F.max("clone_url")).alias("clash"))
    joined = plan.join(known, ["repo", "path"], "left").join(claimed.where("clash"), "path", "left")
    return joined.select("entry_id", "clone_url", "repo", "path", "repo_id", "error", F.coalesce("clash", F.lit(False)).alias("clash"))
