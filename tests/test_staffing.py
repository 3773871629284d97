"""Staffing of all requests at once: hand-made teams, and agreement with serving one request after another."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from repolens.plans.staffing import staff_requests
from repolens.plans.teams import recommend_teams

REQUESTS = "request_id bigint, estimated_size int, priority string, project_type string, requested_at timestamp"
FEATURES = (
    "author string, primary_language string, regularity double, "
    "experience_score double, activity_score double, recency_score double"
)
DAY = dt.datetime(2024, 5, 1)


def _teams(df) -> dict[int, list[str]]:
    teams: dict[int, list[str]] = {}
    for r in sorted(df.collect(), key=lambda r: (r["request_id"], r["rank"])):
        teams.setdefault(r["request_id"], []).append(r["author"])
        assert r["rank"] == len(teams[r["request_id"]])
    return teams


def _people(spark, rows):
    """People whose score is ``experience`` times the weight of experience, whatever the priority."""
    return spark.createDataFrame([(a, lang, 0.0, float(e), 0.0, 0.0) for a, lang, e in rows], FEATURES)


def test_later_requests_get_who_is_left(spark, tmp_path):
    people = _people(spark, [("ann", "Python", 9), ("bob", None, 8), ("cy", None, 8), ("di", "JavaScript/TypeScript", 2), ("eve", None, 1)])
    requests = spark.createDataFrame(
        [
            (1, 4, "balanced", "backend", DAY + dt.timedelta(days=1)),  # second: two seats
            (2, 4, "balanced", "backend", DAY),  # first
            (3, 9, "no such priority", None, DAY + dt.timedelta(days=2)),  # three seats, one person left
            (4, 4, "speed", "backend", DAY + dt.timedelta(days=3)),  # nobody left
            (5, 0, "speed", "backend", DAY),  # rejected
        ],
        REQUESTS,
    )
    got = staff_requests(requests, people, str(tmp_path / "out"))
    assert _teams(got) == {2: ["ann", "bob"], 1: ["cy", "di"], 3: ["eve"]}
    assert {r["request_id"]: r["team_size"] for r in got.collect()} == {1: 2, 2: 2, 3: 1}
    assert [r["request_id"] for r in spark.read.parquet(str(tmp_path / "out/unserved_requests")).collect()] == [4]
    rejected = spark.read.parquet(str(tmp_path / "out/_quarantine/project_requests")).collect()
    assert [(r["request_id"], r["reason"]) for r in rejected] == [(5, "size below 1 KLOC")]


def test_people_that_a_fullstack_request_leaves_stay_free(spark, tmp_path):
    # Picks: ann and di for their languages, bob, cy and eve as others; the two best of these are taken.
    people = _people(spark, [("ann", "Python", 3), ("bob", None, 8), ("cy", None, 7), ("di", "JavaScript/TypeScript", 2), ("eve", None, 6)])
    requests = spark.createDataFrame([(1, 4, "speed", "fullstack", DAY), (2, 60, "stability", "docs", DAY)], REQUESTS)
    assert _teams(staff_requests(requests, people, str(tmp_path / "out"))) == {1: ["bob", "cy"], 2: ["eve", "ann", "di"]}


@pytest.mark.parametrize("requests, people", [(0, 3), (2, 0)])
def test_without_requests_or_people_there_are_no_teams(spark, tmp_path, requests, people):
    asked = spark.createDataFrame([(i, 10, "speed", None, DAY) for i in range(requests)], REQUESTS)
    able = _people(spark, [(f"p{i}", None, i) for i in range(people)])
    assert staff_requests(asked, able, str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out/unserved_requests")).count() == requests


@pytest.mark.parametrize("block_size", [3, 5_000])
def test_teams_are_those_of_serving_one_request_after_another(spark, tmp_path, block_size):
    rng = random.Random(5)
    languages = ["Python", "JavaScript/TypeScript", "Documentation", None]
    people = [
        (f"p{i}", rng.choice(languages), rng.choice([0.1, 0.5]), float(rng.randrange(6)), float(rng.randrange(4)), 0.5)
        for i in range(45)
    ]
    requests = [
        (i, rng.choice([1, 9, 16, 200, None]), rng.choice(["experience", "stability", "speed", "balanced", None]),
         rng.choice(["fullstack", "backend"]), DAY + dt.timedelta(hours=rng.randrange(5)))
        for i in range(10)
    ]
    expected, free = {}, list(people)
    for request in sorted(requests, key=lambda r: (r[4], r[0])):
        if not free:
            break
        alone = recommend_teams(spark.createDataFrame([request], REQUESTS), spark.createDataFrame(free, FEATURES))
        expected |= _teams(alone.teams)
        free = [p for p in free if p[0] not in expected[request[0]]]
    got = staff_requests(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(people, FEATURES), str(tmp_path / "out"), block_size)
    assert _teams(got) == expected
