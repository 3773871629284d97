"""People behind the names that commits are made under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.authors import author_totals, canonical_author
from repolens.operators.components import connected_components
from repolens.plans.workspace import RoundTables
from repolens.sources.patches import patch_authors


def name_groups(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Names of stored commits and patch records, and a ``person`` for those that belong together.

    Names are linked through what they share: a spelling that differs only in
    case, spacing or Unicode form, or a mail address. Links form chains, so each
    kind of evidence can join what the other left apart. ``person`` is the name with
    most stored commits, ties to the first; names without a person in the stored
    commits are left out. ``commits`` is the name's own number, null if only patches have it.
    """
    written = patch_authors(records).select("author", F.lower("address").alias("address")).distinct()
    names = commits.select("author").union(written.select("author")).where("author is not null").distinct()
    spelling = names.select("author", F.concat(F.lit("spelling "), canonical_author(F.col("author"))).alias("evidence"))
    mail = written.where("author is not null and address != ''").select("author", F.concat(F.lit("mail "), "address"))
    links = spelling.union(mail).select(F.concat(F.lit("name "), "author").alias("name"), "evidence")
    linked = connected_components(links).where(F.col("node").startswith("name ")).select(F.expr("substr(node, 6)").alias("name"), "component")
    counts = author_totals(commits).select(F.col("author").alias("name"), F.col("total_commits").alias("commits"))
    named, _ = RoundTables(commits.sparkSession, "people").keep(linked.join(counts, "name", "left"), "names")
    best = named.where("commits is not null").groupBy("component").agg(F.min(F.struct(-F.col("commits"), "name"))["name"].alias("person"))
    return named.join(best, "component").select("name", "person", "commits")


def people(groups: DataFrame) -> DataFrame:
    """One row per person of ``name_groups``: their names in stored commits, and the commits under any of them."""
    stored = groups.where("commits is not null")
    return stored.groupBy("person").agg(F.array_sort(F.collect_list("name")).alias("names"), F.sum("commits").alias("commits"))
