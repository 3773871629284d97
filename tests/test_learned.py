"""Learned reports: shape and sanity of segments and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from repolens.plans import reports


def test_segments_cover_every_author_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    seg = reports.developer_segments(spark, folder).collect()
    authors = {r["author"] for r in reports.developer_productivity(spark, folder).collect()}
    assert sorted(r["author"] for r in seg) == sorted(authors)
    assert all(0 <= r["segment"] < 4 for r in seg)
    sizes = {}
    for r in seg:
        sizes[r["segment"]] = sizes.get(r["segment"], 0) + 1
    assert all(r["segment_size"] == sizes[r["segment"]] for r in seg)


def test_forecast_has_thirty_days_after_each_repository_history(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fc = reports.daily_commit_forecast(spark, folder)
    last = {r["repo_id"]: r["max_date"] for r in reports.activity_bounds_by_repo(spark, folder).collect()}
    rows = fc.collect()
    per_repo = {}
    for r in rows:
        per_repo.setdefault(r["repo_id"], []).append(r)
    assert set(per_repo) == set(last)
    for repo, rs in per_repo.items():
        days = sorted(r["day"] for r in rs)
        assert days == [last[repo] + dt.timedelta(days=i) for i in range(1, 31)]
        assert all(r["forecast_commits"] >= 0 for r in rs)
    assert fc.agg(F.sum("forecast_commits")).first()[0] > 0
