"""Pairing the members of groups of any size without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: list[str], member: str, block_size: int) -> DataFrame:
    """Deal the members of large groups into blocks: adds ``_blocks``, how many there are, and each member's ``_block``."""
    large = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_size)
    sized = members.join(large, group, "left")
    blocks = F.coalesce(F.ceil(F.col("_n") / block_size), F.lit(1)).cast("int")
    return sized.withColumn("_blocks", blocks).drop("_n").withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))


def every_block() -> F.Column:
    """The numbers of all blocks of a row's group, one row each."""
    return F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))


def pairs_within(members: DataFrame, group: list[str], member: str, names: tuple[str, str], block_size: int = 1000) -> DataFrame:
    """Every pair of different members of a group once, the smaller as ``names[0]``, with the group's columns.

    ``members`` are distinct. Each pair of a group's blocks is joined on its own.
    """
    blocks = in_blocks(members, group, member, block_size)
    left = blocks.select(*group, F.col(member).alias(names[0]), F.col("_block").alias("_bx"), every_block().alias("_by"))
    right = blocks.select(*group, F.col(member).alias(names[1]), every_block().alias("_bx"), F.col("_block").alias("_by"))
    return left.join(right, [*group, "_bx", "_by"]).where(F.col(names[0]) < F.col(names[1])).drop("_bx", "_by")
