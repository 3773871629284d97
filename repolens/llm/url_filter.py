"""URL filtering by an explicit host-and-path list and by mined token rules.

The list decides the urls it covers. Those verdicts are the labels from which
FP-growth mines combinations of url tokens that go with blocking. Combinations
with enough support there, and enough confidence among all urls, then judge the
urls that the list leaves open. Rules are matched through an inverted index from token to rule, once per
distinct set of tokens and not once per page.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus
from repolens.plans.workspace import RoundTables

#: verdict, host suffix, start of the path
LISTED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BLOCK, ALLOW = "=block", "=allow"
SPREAD = 64  # tasks that may share the pages of one set of tokens


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, listed: tuple[tuple[str, str, str], ...] = LISTED) -> Column:
    """The longest listed rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and all subdomains if the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, suffix, start in sorted(listed, key=lambda r: len(r[1] + r[2])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(suffix + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a url: host labels, path parts without digits, and names of query parameters."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.filter(F.split(path, r"[/.]"), lambda x: (x != "") & ~x.rlike("[0-9]")), lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_sort(F.array_distinct(F.concat(labels, parts, names)))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations (``rule_id``, ``tokens``) that go with blocking among labelled urls.

    ``labelled`` holds ``tokens`` and ``verdict`` per url that the list decides.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.array_contains("consequent", BLOCK)).where(~F.array_contains("antecedent", ALLOW))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"))
    return rules.withColumn("rule_id", F.xxhash64("tokens"))


def held_rules(shapes: DataFrame, rules: DataFrame) -> DataFrame:
    """Each shape beside every rule all of whose tokens it holds, with the columns of both except ``tokens``."""
    index = rules.select("*", F.size("tokens").alias("length"), F.explode("tokens").alias("token")).drop("tokens")
    held = shapes.select("*", F.explode("tokens").alias("token")).drop("tokens")
    pairs = held.join(index, "token")
    full = pairs.groupBy(*[c for c in pairs.columns if c != "token"]).agg(F.count("*").alias("n"))
    return full.where("n = length").drop("n", "length")


def sure_rules(shapes: DataFrame, rules: DataFrame, min_confidence: float) -> DataFrame:
    """The rules with ``confidence``: the share of all urls holding their tokens that the list blocks.

    ``shapes`` holds ``urls`` and ``blocked``, the numbers of urls. Urls that the
    list leaves open count as not blocked: a list that only blocks on some host
    says nothing against the rest of that host.
    """
    measured = held_rules(shapes, rules.select("rule_id", "tokens")).groupBy("rule_id").agg((F.sum("blocked") / F.sum("urls")).alias("confidence"))
    return rules.join(measured.where(F.col("confidence") >= min_confidence), "rule_id")


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    listed: tuple[tuple[str, str, str], ...] = LISTED,
    min_support: float = 0.01,
    min_confidence: float = 0.8,
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    ``rule`` is the listed rule that decided, else null; then the mined rules
    decide, and a url that matches none is allowed. Null urls and urls without
    ``://`` have an empty host and path and are allowed. Repeated rows are each
    judged; other columns are ignored.
    """
    tables = RoundTables(pages.sparkSession, "url-filter")
    url, host, path = F.col(url_col), F.col("host"), F.col("path")
    split = pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = split.select("id", "host", "path", listed_rule(host, path, listed).alias("found"), url_tokens(F.col("url"), host, path).alias("tokens"))
    judged, _ = tables.keep(judged.withColumn("shape", F.xxhash64("tokens")), "urls")

    # confidence among labelled urls is never below that among all urls, so no sure rule is missed here
    labelled = judged.where("found is not null").select("tokens", "found.verdict")
    mined, _ = tables.keep(mine_rules(labelled, min_support, min_confidence), "mined")
    shapes = judged.groupBy("shape").agg(
        F.first("tokens").alias("tokens"),
        F.count("*").alias("urls"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"),
        F.count_if(F.col("found").isNull()).alias("open"),
    )
    rules, _ = tables.keep(sure_rules(shapes, mined, min_confidence), "rules")
    surest = held_rules(shapes.where("open > 0").select("shape", "tokens"), rules).groupBy("shape").agg(F.max("confidence").alias("confidence"))
    part = F.pmod(F.xxhash64("id", "host", "path"), F.lit(SPREAD)).cast("int")
    sure = surest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    open_verdict = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("part", part).join(sure, ["shape", "part"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", open_verdict).alias("verdict"),
        F.when(F.col("found").isNull(), F.col("confidence")).alias("confidence"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every crawled page."""
    return judge_urls(read_corpus(spark, root, "pages"))
