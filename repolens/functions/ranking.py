"""Numbering all rows in order without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.plans.workspace import RoundTables


def number_rows(df: DataFrame, order: list[Column], name: str, first: int = 1) -> DataFrame:
    """Add ``name``, the place of each row in ``order`` counted from ``first``.

    Rows are sorted by ranges; each range's rows are numbered on their own and
    shifted by the sizes of the ranges ahead (one row per partition). The sorted
    rows are written once, as range bounds can differ between runs.
    """
    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows, _ = RoundTables(df.sparkSession, "ranking").keep(in_order.withColumn("_place", F.monotonically_increasing_id()), "rows")
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    shifted = rows.withColumn("_part", part).join(F.broadcast(sizes.select("_part", ahead.alias("_ahead"))), "_part")
    number = (F.col("_ahead") + F.col("_place").bitwiseAND(F.lit(2**33 - 1)) + first).cast("int")
    return shifted.withColumn(name, number).select(*df.columns, name)
