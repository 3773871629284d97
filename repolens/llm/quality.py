"""A text-quality classifier made of short readable rules.

Rules are the paths of a small random forest, each a conjunction of thresholds
on text statistics. A lasso logistic regression weighs them and drops most, and
what is left is compiled into one Spark column expression, so scoring a corpus
is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus
from repolens.plans.workspace import RoundTables

Condition = tuple[str, bool, float]  # statistic, at most (True) or above (False), threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, none of which grows with its length alone. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"\s+")
    chars = F.greatest(F.length(text), F.lit(1))
    count = F.greatest(F.size(words), F.lit(1))

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_length": chars / count,
        "distinct_words": F.size(F.array_distinct(words)) / F.pow(count.cast("double"), F.lit(0.8)),
        "capitals": matches(r"\p{Lu}") / chars,
        "digits": matches(r"\p{N}") / chars,
        "stops": matches(r"[.,;:?]") / count,
        "symbols": matches(r"[^\p{L}\p{N}\s.,;:?]") / chars,
        "lines": matches(r"\n") / count,
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctive rules; ``score`` is the probability of label 1."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(_holds(conditions, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _holds(conditions: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    holds = F.lit(True)
    for name, at_most, threshold in conditions:
        holds = holds & (statistics[name] <= threshold if at_most else statistics[name] > threshold)
    return holds


def _tree_paths(node, names: list[str], path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """Every path from a tree's root to one of its other nodes."""
    found = {path} if path else set()
    if node.subtreeDepth() > 0:
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found |= _tree_paths(node.leftChild(), names, (*path, (name, True, threshold)))
        found |= _tree_paths(node.rightChild(), names, (*path, (name, False, threshold)))
    return found


def fit_rules(
    examples: DataFrame, names: list[str], max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 5e-4
) -> RuleModel:
    """Fit a rule model on ``label`` (0 or 1) and the statistics ``names``.

    About ``max_rows`` examples are used, a seeded sample if there are more.
    Rows without a label are ignored. With fewer than two classes the model has
    no rules and returns the share of label 1 (0.5 without any example).
    """
    examples = examples.where("label is not null").select(F.col("label").cast("double").alias("label"), *names)
    total, good = examples.agg(F.count("*"), F.sum("label")).first()
    if not total or good in (0, total):
        return RuleModel(0.0 if not total else (10.0 if good else -10.0), ())
    if total > max_rows:
        examples = examples.sample(fraction=max_rows / total, seed=5)
    tables = RoundTables(examples.sparkSession, "quality-fit")
    examples, _ = tables.keep(examples, "examples")

    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=5).fit(vectors)
    paths = sorted(set().union(*[_tree_paths(tree._call_java("rootNode"), names) for tree in forest.trees]))
    if not paths:
        return RuleModel(0.0, ())
    columns = {name: F.col(name) for name in names}
    rules = [_holds(path, columns).cast("double").alias(f"rule{i}") for i, path in enumerate(paths)]
    table = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(paths))], outputCol="features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(table.transform(examples.select("label", *rules)))
    kept = [(float(w), path) for w, path in zip(model.coefficients, paths, strict=True) if w]
    return RuleModel(float(model.intercept), tuple(kept))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by a checksum of the id; null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, and the quality ``score`` from 0 to 1.

    The model learns from the labelled documents that are not held out and sees
    nothing but text statistics. Empty and null texts are scored like others;
    repeated rows each get their score; other columns are ignored.
    """
    tables = RoundTables(docs.sparkSession, "quality")
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    measured, _ = tables.keep(
        docs.select(F.col(id_col).alias("id"), *[c.cast("double").alias(n) for n, c in statistics.items()]), "statistics"
    )
    marks = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit_rules(measured.join(marks, "id").where(~held_out(F.col("id"))), names)
    score = model.score({name: F.col(name) for name in names})
    return measured.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), score.alias("score"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 20_000) -> DataFrame:
    """``docs`` whose quality score reaches ``threshold``, columns unchanged, whatever their names.

    The model learns from about ``max_rows`` labelled documents, drawn by a
    checksum of their id. Their labels are broadcast, so no text is shuffled.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("label")).where("_id is not null and label is not null")
    marks = marks.where(~held_out(F.col("_id"))).groupBy("_id").agg(F.max("label").alias("label"))
    drawn = F.pmod(F.xxhash64("_id"), F.lit(max(marks.count(), 1))) < max_rows
    own = docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(marks.where(drawn)), "_id")
    statistics = {name: value.cast("double") for name, value in text_statistics(F.col("text")).items()}
    model = fit_rules(own.select("label", *[value.alias(name) for name, value in statistics.items()]), list(statistics), max_rows)
    # the generator keeps Spark from working out a statistic anew in every rule that names it
    measured = docs.select(F.struct("*").alias("document"), "text").select("document", F.explode(F.array(F.struct(*[value.alias(name) for name, value in statistics.items()]))).alias("statistics"))
    score = model.score({name: F.col("statistics")[name] for name in statistics})
    return measured.where(score >= threshold).select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the corpus; a score of 0.3 or more predicts good quality."""
    scored = score_quality(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
