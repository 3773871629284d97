"""Streaming loads and counters give the batch answer for any split of the input, and survive restarts."""

from __future__ import annotations


def _nullsafe(row):
    return tuple((v is None, str(v)) for v in row)

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repolens.operators.scope import distinct_commits
from repolens.plans import jobs, reports
from repolens.plans.workspace import checkpoint_root
from repolens.sources import schemas
from repolens.sources.tables import read_table
from repolens.streaming import counters


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in shuffled order (each file one micro-batch)."""
    df.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(parts).write.parquet(folder)


def _stream(spark, folder, name):
    return spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_nullsafe)


@pytest.mark.parametrize("parts", [1, 3])
def test_daily_counts_equal_batch_for_any_split(spark, data_dir, tmp_path, parts):
    commits = read_table(spark, f"{data_dir}/odd", "git_commit_history")
    src = str(tmp_path / "in")
    _split_into_files(spark, commits, src, parts)
    agg = counters.daily_commit_counts(_stream(spark, src, "git_commit_history"))
    q = counters.start_changelog(agg, str(tmp_path / "log"), ["repo_id", "day"], str(tmp_path / "ck"))
    q.awaitTermination()
    got = counters.latest_values(spark, str(tmp_path / "log"), ["repo_id", "day"], agg.schema)
    from repolens.operators.scope import dated

    expected = dated(distinct_commits(commits)).groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("commit_count"))
    assert _rows(got) == _rows(expected.select("repo_id", "day", "commit_count"))


def test_author_totals_restart_does_not_double_count(spark, data_dir, tmp_path):
    commits = read_table(spark, f"{data_dir}/odd", "git_commit_history")
    src = str(tmp_path / "in")
    _split_into_files(spark, commits, src, 2)
    keys = ["author", "repo_id"]
    for _ in range(2):  # the second run restarts on the same checkpoint and finds nothing new
        agg = counters.author_repo_totals(_stream(spark, src, "git_commit_history"))
        counters.start_changelog(agg, str(tmp_path / "log"), keys, str(tmp_path / "ck")).awaitTermination()
    got = counters.author_totals_from(counters.latest_values(spark, str(tmp_path / "log"), keys, agg.schema))
    # A late copy of rows already counted arrives as a new file.
    commits.limit(50).write.mode("append").parquet(src)
    agg = counters.author_repo_totals(_stream(spark, src, "git_commit_history"))
    counters.start_changelog(agg, str(tmp_path / "log"), keys, str(tmp_path / "ck")).awaitTermination()
    again = counters.author_totals_from(counters.latest_values(spark, str(tmp_path / "log"), keys, agg.schema))
    from repolens.operators.authors import author_totals

    expected = author_totals(commits)
    assert _rows(got.select("author", "total_commits", "repo_count")) == _rows(expected)
    assert _rows(again) == _rows(got)


def _batches(query):
    query.awaitTermination()
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def test_author_totals_take_many_small_files_in_one_batch(spark, data_dir, tmp_path):
    """Every batch updates all counters' state, so their number must not follow that of the files."""
    commits = read_table(spark, f"{data_dir}/odd", "git_commit_history")
    _split_into_files(spark, commits, str(tmp_path / "git_commit_history.parquet"), 6)
    agg = counters.author_repo_totals(jobs._table_stream(spark, str(tmp_path), "git_commit_history"))
    log, keys = str(tmp_path / "log"), ["author", "repo_id"]
    assert _batches(counters.start_changelog(agg, log, keys, str(tmp_path / "ck"))) == 1
    totals = counters.author_totals_from(counters.latest_values(spark, log, keys, agg.schema))
    assert _rows(totals.select("author", "total_commits", "repo_count")) == _rows(reports.author_totals(spark, f"{data_dir}/odd"))


@pytest.mark.parametrize("batch_bytes, batches", [(2**30, 1), (1, 6)])
def test_daily_counts_do_not_depend_on_the_batch_size(spark, data_dir, tmp_path, batch_bytes, batches):
    commits = read_table(spark, f"{data_dir}/odd", "git_commit_history")
    _split_into_files(spark, commits, str(tmp_path / "git_commit_history.parquet"), 6)
    agg = counters.daily_commit_counts(jobs._table_stream(spark, str(tmp_path), "git_commit_history", batch_bytes))
    log, keys = str(tmp_path / "log"), ["repo_id", "day"]
    assert _batches(counters.start_changelog(agg, log, keys, str(tmp_path / "ck"))) == batches
    days = distinct_commits(commits).withColumn("day", F.substring("date", 1, 10).try_cast("date"))
    assert _rows(counters.latest_values(spark, log, keys, agg.schema)) == _rows(days.where("day is not null").groupBy("repo_id", "day").count())


def test_live_counts_keep_few_state_partitions_for_a_small_history(spark, data_dir):
    """Every state partition has a fixed cost in each batch, so their number must follow the table, not the session."""
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_daily_commits(spark, f"{data_dir}/odd")
    runs = Path(checkpoint_root(spark).removeprefix("file:")) / "repolens-runs"
    newest = max(runs.glob("stream_daily_commits-*"), key=lambda run: run.stat().st_mtime)
    assert [p.name for p in (newest / "_checkpoint/state/0").glob("[0-9]*")] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle
