"""Mixing sources to target weights, with a cap on how often a source repeats.

Targets come from capped water-filling: every source gets its share of the
budget by weight, sources above ``max_epochs`` times their size are clamped
there, and the excess goes to the others by weight until none is above.

A source is then repeated whole as often as its rate allows; the fraction left
is drawn without replacement in seeded hash order. Sizes are first summed per
(source, slice of the hash range), so only the one slice in which the fraction
ends is ranked row by row, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus
from repolens.plans.workspace import RoundTables

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 65536


def word_count(text: Column) -> Column:
    """Number of words of a text as a long, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``size``, ``weight``).

    The level is the budget per unit of weight. Each pass clamps the sources
    that the level would overfill and raises it for the rest; it ends when no
    further source is clamped, after as many passes as sources at most.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        open_weight, held, now = sources.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, cap)), F.count(F.when(full, 1))
        ).first()
        if now == clamped or not open_weight:
            break
        clamped, level = now, (budget - (held or 0.0)) / open_weight
    target = F.when(full, cap).otherwise(F.col("weight") * F.lit(level))
    return sources.withColumn("target", F.least(target, cap).cast("double"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``weights`` holds one row per source (``source``, ``weight`` above 0), a
    null source being one of its own. ``total_share`` is the mix's size as a
    share of all sizes. ``taken`` is how much of the document the mix takes,
    repeats counted: whole repetitions, one more if it is drawn, and a part
    for the one document in which the source's target ends. Documents without
    any size take 0. The draw depends on ids and seed only, so reruns agree;
    rows repeated with the same id are drawn in turn. Columns that clash with
    the added ones are replaced; all others come back as they were.
    """
    tables = RoundTables(docs.sparkSession, "mixing")
    added = ["size", "source_size", "target", "taken"]
    kept = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in added or c == source_col}  # no clash with names used here
    renamed = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_own"), size.alias("size"), *[F.col(c).alias(n) for c, n in kept.items()])
    place = F.xxhash64(F.lit(seed), F.col("_id").cast("string"))
    sized = renamed.select("*", place.alias("_place"), F.shiftrightunsigned(place, 48).cast("int").alias("_slice"))
    slices, _ = tables.keep(
        sized.groupBy(F.col("_own").alias("_source"), "_slice").agg(F.sum("size").alias("slice_size")), "slices"
    )
    sources = slices.groupBy("_source").agg(F.sum("slice_size").alias("size"))
    sources, _ = tables.keep(
        sources.join(weights.select(F.col("source").alias("_w"), "weight"), F.col("_source").eqNullSafe(F.col("_w"))).drop("_w"),
        "sources",
    )
    total = sources.agg(F.sum("size")).first()[0] or 0
    filled = water_fill(sources, total_share * total, max_epochs).withColumnRenamed("size", "source_size")
    rate = F.col("target") / F.col("source_size")
    filled = filled.select(
        "_source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(rate)).otherwise(0).cast("long").alias("_whole"),
    ).withColumn("_extra", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long"))

    # the slice of each source in which its drawn fraction ends, and what is left to draw there
    before = F.sum("slice_size").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("slice_size")
    last = (
        slices.withColumn("_before", before)
        .join(filled.select(F.col("_source").alias("_s"), "_extra"), F.col("_source").eqNullSafe(F.col("_s")))
        .where((F.col("_before") <= F.col("_extra")) & (F.col("_extra") < F.col("_before") + F.col("slice_size")))
        .select("_s", F.col("_slice").alias("_last"), (F.col("_extra") - F.col("_before")).alias("_left"))
    )
    plan, _ = tables.keep(
        filled.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left")
        .drop("_s", "_extra")
        .fillna({"_last": SLICES, "_left": 0}),
        "plan",
    )
    joined = sized.join(plan, F.col("_own").eqNullSafe(F.col("_source")), "left")
    inside = joined.where(F.col("_slice") == F.col("_last"))
    order = Window.partitionBy("_source").orderBy("_place", "_id", "size")
    drawn = F.greatest(
        F.lit(0), F.least(F.col("size"), F.col("_left") - (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    )
    outside = joined.where(F.col("_slice") != F.col("_last")).withColumn(
        "_drawn", F.when(F.col("_slice") < F.col("_last"), F.col("size")).otherwise(0)
    )
    mixed = outside.unionByName(inside.withColumn("_drawn", drawn))
    taken = (F.col("size") * F.col("_whole") + F.col("_drawn")).cast("long").alias("taken")
    return mixed.select(*[F.col(n).alias(c) for c, n in kept.items()], "size", "source_size", "target", taken)


def repeating_weights(docs: DataFrame, pattern: tuple[int, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """One weight per source: the pattern, repeated over the sources by code point, null last."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    cycle = F.array(*[F.lit(w) for w in pattern])
    return names.select("source", F.get(cycle, rank % len(pattern)).alias("weight"))


def mix_corpus(docs: DataFrame) -> DataFrame:
    """The mixed corpus: documents repeated, left out or cut to their first words as the mix takes them.

    All other columns come back as they were, whatever their names.
    """
    packed = docs.select("doc_id", "source", F.struct("*").alias("document"))  # no column can clash with the mix's own
    mixed = mix_sources(packed, repeating_weights(docs), word_count(F.col("document.text")))
    whole, part = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    repeated = mixed.where(F.col("taken") > 0).select(
        "*",
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("_copy"),
        whole.alias("_whole"),
        part.cast("int").alias("_part"),
    )
    # cut after each word: joining the first pieces gives back the text's beginning as it was
    pieces = F.split("document.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(pieces, 1, F.col("_part")), "")
    text = F.when(F.col("_copy") <= F.col("_whole"), F.col("document.text")).otherwise(head)
    return repeated.select(F.col("document").withField("text", text).alias("document")).select("document.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = read_corpus(spark, root, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", "text"), repeating_weights(docs), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
