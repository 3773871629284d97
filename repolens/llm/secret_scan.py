"""Secret scanning through a trigram index.

Every rule's regular expression is analysed for trigrams that any match must
contain, giving an OR of ANDs. The index holds postings for those trigrams only.
Intersecting them names candidate documents per rule, and only candidates are
searched with the expression itself. Rules without mandatory trigrams search
every document. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus
from repolens.plans.workspace import RoundTables

MARK, OTHER = "\x01", "\x02"
MAX_FORMS = 64


@dataclass(frozen=True)
class SecretRule:
    """A ``kind`` of secret and its expression.

    A match counts if at least ``least`` characters are left of it after ``prefix``. Such a match is used up even if
    it is too short, so text inside it can't start another one.
    """

    kind: str
    pattern: str
    prefix: str = ""
    least: int = 0


ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    SecretRule("assign", ASSIGN + r"[A-Za-z0-9+/_.=-]+", ASSIGN, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,255}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,250}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE = ("assign", "access", "hex")


def literal_forms(nodes) -> set[str]:
    """The literal text that matches of a parsed expression contain, one string per alternative.

    A NUL stands for a stretch that can vary. Too many alternatives count as one that varies.
    """
    forms = {""}
    for code, value in nodes:
        name = str(code)
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "SUBPATTERN":
            more = literal_forms(value[-1])
        elif name == "BRANCH":
            more = set().union(*map(literal_forms, value[1]))
        elif name == "MAX_REPEAT" and value[0] > 0:
            inner = literal_forms(value[2])
            more = inner if value[:2] == (1, 1) else {f + "\0" for f in inner}
        elif name == "MAX_REPEAT" and value[1] == 1:
            more = {"", *literal_forms(value[2])}
        else:
            more = {"\0"}
        forms = {f + m for f in forms for m in more}
        if len(forms) > MAX_FORMS:
            forms = {"\0"}
    return forms


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams as alternatives of sets that a match must contain; empty if some match needs none."""
    clauses = {
        tuple(sorted({form[i : i + 3] for i in range(len(form) - 2) if "\0" not in form[i : i + 3]}))
        for form in literal_forms(re._parser.parse(pattern))
    }
    return [] if () in clauses else [list(c) for c in sorted(clauses)]


def matches(text: Column, rule: SecretRule) -> Column:
    """Matches of a rule as an array of (start, kind, end), leftmost first, without overlap.

    Each match is set between marks, so that splitting at them gives the
    stretches between matches and the matches in turn; their lengths in code
    points add up to the positions. ``text`` must not hold the mark.
    """
    pieces = F.split(F.regexp_replace(text, f"({rule.pattern})", f"{MARK}$1{MARK}"), MARK)
    here = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,part:string>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        placed = F.concat(state["found"], F.array(F.struct(state["at"].alias("start"), piece.alias("part"))))
        return F.struct((state["at"] + F.length(piece)).alias("at"), placed.alias("found"))

    placed = F.aggregate(pieces, here, step)["found"]
    found = F.filter(placed, lambda x, i: i % 2 == 1)
    if rule.least:
        found = F.filter(found, lambda x: F.length(F.regexp_replace(x["part"], f"^(?:{rule.prefix})", "")) >= rule.least)
    spans = F.transform(
        found,
        lambda x: F.struct(x["start"].alias("start"), F.lit(RULE_ORDER[rule.kind]).alias("rank"), F.lit(rule.kind).alias("kind"), (x["start"] + F.length(x["part"])).alias("end")),
    )
    return F.when(F.size(pieces) > 1, spans).otherwise(F.array().cast(SPANS))


RULE_ORDER = {rule.kind: i for i, rule in enumerate(RULES)}
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, rank, kind, end) in code points.

    Spans go by start, then by the order of the rules. A null text is empty.
    Documents repeated with the same id and text each get their spans; other
    columns are ignored.
    """
    tables = RoundTables(docs.sparkSession, "secrets")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    clauses = [(rule.kind, i, gram, len(clause)) for rule in rules for i, clause in enumerate(queries[rule.kind]) for gram in clause]
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), MARK, OTHER)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("id", "text"))

    everywhere = [matches(F.col("text"), rule) for rule in rules if not queries[rule.kind]]
    grams = F.array(*[F.lit(g) for g in sorted({c[2] for c in clauses})])
    lower = F.lower("text")
    scanned, _ = tables.keep(
        rows.select(
            "id",
            "key",
            (F.concat(*everywhere) if everywhere else F.array().cast(SPANS)).alias("spans"),
            F.filter(grams, lambda g: lower.contains(g)).alias("grams"),
        ),
        "scanned",
    )
    postings = scanned.select("key", F.explode("grams").alias("gram")).distinct()
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, needed int")
    met = postings.join(F.broadcast(wanted), "gram").groupBy("key", "kind", "clause", "needed").agg(F.count("*").alias("n"))
    candidates = met.where("n = needed").groupBy("key").agg(F.collect_set("kind").alias("kinds"))

    checked = [
        F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule)).otherwise(F.array().cast(SPANS))
        for rule in rules
        if queries[rule.kind]
    ]
    # a document without the rarest trigram of any clause is no candidate, so its text need not move
    frequency = {row["gram"]: row["n"] for row in postings.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    rarest = {min(clause, key=lambda g: frequency.get(g, 0)) for query in queries.values() for clause in query}
    anywhere = "|".join(re.escape(gram) for gram in sorted(rarest))
    verified = (
        rows.where(lower.rlike(anywhere)).join(candidates, "key").select("key", F.concat(*checked).alias("more")).where(F.size("more") > 0)
        if checked
        else scanned.select("key", F.col("spans").alias("more")).limit(0)
    )
    verified = verified.dropDuplicates(["key"])
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPANS))))
    return scanned.join(verified, "key", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the corpus: counts of the base kinds and all spans as ``kind:start:end``."""
    found = find_secrets(read_corpus(spark, root, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
