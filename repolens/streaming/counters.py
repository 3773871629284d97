"""Live counters over commit rows arriving as a stream.

Repeated rows - in the same or a later batch - are removed by streaming
deduplication on (repo_id, commit), whose state lives in the checkpoint. No
watermark is set: late rows for old days must still count, so the state
keeps every key (use the RocksDB state store provider for large histories).
Downstream, the aggregate runs in update mode and each batch's changed rows
are written to a changelog partitioned by batch id; overwriting a batch's
own partition makes a replayed batch idempotent. The current value of a key
is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from repolens.functions.dates import local_day
from repolens.plans.workspace import session_setting


def changelog_writer(path: str, keys: list[str]):
    """foreachBatch function writing a batch's updated rows under ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .repartition(*keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """Current value per key: the row of the highest batch id."""
    log = spark.read.schema(schema.add("batch_id", LongType())).parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def daily_commit_counts(stream: DataFrame) -> DataFrame:
    """Streaming distinct commits per repository and wall-clock day."""
    rows = stream.select("repo_id", "commit", "date").dropDuplicates(["repo_id", "commit"])
    return (
        rows.withColumn("day", local_day("date"))
        .where(F.col("day").isNotNull())
        .groupBy("repo_id", "day")
        .agg(F.count(F.lit(1)).alias("commit_count"))
    )


def author_repo_totals(stream: DataFrame) -> DataFrame:
    """Streaming distinct commits and last active day per (author, repo_id).

    Summing these rows per author gives total commits, counting them gives the
    number of repositories, and their maximum day the last active day - so
    the streaming state needs no distinct-count aggregate.
    """
    rows = stream.select("repo_id", "commit", "author", "date").dropDuplicates(["repo_id", "commit"])
    rows = rows.where(F.col("author").isNotNull()).withColumn("day", local_day("date"))
    return rows.groupBy("author", "repo_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.max("day").alias("last_day"),
    )


def author_totals_from(per_repo: DataFrame) -> DataFrame:
    """Fold current (author, repo_id) rows into per-author totals."""
    return per_repo.groupBy("author").agg(
        F.sum("commits").cast("bigint").alias("total_commits"),
        F.count(F.lit(1)).alias("repo_count"),
        F.max("last_day").alias("last_day"),
    )


def start_changelog(
    agg: DataFrame, path: str, keys: list[str], checkpoint: str, available_now: bool = True, partitions: int | None = None
):
    """Start the live counters ``agg``, writing their changes under ``path``.

    ``partitions`` is the number of state partitions, by default the session's
    shuffle partitions. A checkpoint keeps the number it was started with.
    """
    w = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(path, keys)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    name = "spark.sql.shuffle.partitions"
    with session_setting(agg.sparkSession, name, partitions or agg.sparkSession.conf.get(name)):
        return w.start()  # the query goes on with a copy of these settings
