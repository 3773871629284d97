"""The team-recommendation job over a table of project requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.team import PRIORITIES, ranked_candidates, team_size

MIN_KLOC, MAX_KLOC, DEFAULT_KLOC = 1, 1000, 50


@dataclass(frozen=True)
class TeamResult:
    teams: DataFrame
    rejected: DataFrame


def judge_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted requests, read as ``request_id, requested_at, kloc, priority, fullstack``, and the rejected ones.

    Unknown priorities mean 'balanced'. Rejected requests keep their own values and get a ``reason``.
    """
    sized = requests.withColumn("kloc", F.coalesce(F.col("estimated_size"), F.lit(DEFAULT_KLOC)))
    valid = (F.col("kloc") >= MIN_KLOC) & (F.col("kloc") <= MAX_KLOC)
    accepted = sized.where(valid).select(
        "request_id",
        "requested_at",
        "kloc",
        F.when(F.col("priority").isin(PRIORITIES), F.col("priority")).otherwise(F.lit("balanced")).alias("priority"),
        F.coalesce(F.col("project_type") == F.lit("fullstack"), F.lit(False)).alias("fullstack"),
    )
    rejected = sized.where(~valid).select(
        "request_id",
        "estimated_size",
        "priority",
        "project_type",
        F.when(F.col("kloc") < MIN_KLOC, F.lit("size below 1 KLOC")).otherwise(F.lit("size above 1000 KLOC")).alias("reason"),
    )
    return accepted, rejected


def recommend_teams(requests: DataFrame, features: DataFrame) -> TeamResult:
    """For every request: size the team from its KLOC and list the chosen authors in rank order.

    Candidate lists are computed once per priority and selection mode and
    hold at most the largest possible team per list, so joining them to the
    requests broadcasts a table of bounded size. ``project_type`` exactly
    ``fullstack`` selects from the full-stack picks; anything else from all
    authors.
    """
    accepted, rejected = judge_requests(requests)
    cands = F.broadcast(ranked_candidates(features))
    joined = accepted.join(cands, ["priority", "fullstack"])
    size = team_size(F.col("kloc"), F.col("candidates"))
    teams = joined.where(F.col("rank") <= size).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "author", "total_score", size.alias("team_size")
    )
    return TeamResult(teams, rejected)


def write_team_results(result: TeamResult, folder: str) -> DataFrame:
    """Write the teams (one table keyed by request_id) and the rejected requests; return the teams read back."""
    teams_path = f"{folder.rstrip('/')}/team_recommendations"
    result.teams.repartition("request_id").write.parquet(teams_path)
    result.rejected.write.parquet(f"{folder.rstrip('/')}/_quarantine/project_requests")
    return result.teams.sparkSession.read.schema(result.teams.schema).parquet(teams_path)
