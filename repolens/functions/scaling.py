"""Min-max scaling to [0, 1].

``s(x) = (x - min) / (max - min)`` over the non-NULL values; every row gets 0.5
when those values are all equal, and NULL stays NULL.

Scaling across all rows uses scalar subqueries for the bounds (two numbers
broadcast to every task), never a window over the whole table. Scaling within
groups aggregates the bounds per group and joins them back on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_max(x: Column, lo: Column, hi: Column) -> Column:
    xd = x.cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(
        (xd - lo.cast("double")) / (hi.cast("double") - lo.cast("double"))
    )


def scale_across(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Add one scaled column per entry ``out_name -> input``, bounds taken over all rows."""
    cols = {name: (F.col(src) if isinstance(src, str) else src) for name, src in columns.items()}
    bounds = df.select(
        F.struct(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(name) for name, c in cols.items()])
    ).scalar()
    # Bind the subquery once as a column; the scaled columns read its fields,
    # so the bounds are computed by one subquery however often they are used.
    bound = df.withColumn("_bounds", bounds)
    b = F.col("_bounds")
    return bound.withColumns({name: min_max(c, b[name]["lo"], b[name]["hi"]) for name, c in cols.items()}).drop("_bounds")


def scale_within(df: DataFrame, by: list[str], columns: dict[str, str]) -> DataFrame:
    """Add scaled columns with bounds per group ``by`` (one aggregate, joined back)."""
    aggs = []
    for name, src in columns.items():
        aggs += [F.min(src).alias(f"_lo_{name}"), F.max(src).alias(f"_hi_{name}")]
    bounds = df.groupBy(*by).agg(*aggs)
    out = df.join(bounds, on=by, how="left")
    for name, src in columns.items():
        out = out.withColumn(name, min_max(F.col(src), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")))
    return out.drop(*[c for c in out.columns if c.startswith("_lo_") or c.startswith("_hi_")])
