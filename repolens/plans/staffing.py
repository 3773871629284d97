"""Teams for all project requests at once, with nobody in two teams.

Who is free for a request depends on every earlier one, so requests are served in
blocks of bounded size, earliest first. Spark finds the people whom a block can
reach at all: the best free ones of each order that its requests rank by, as many
as the block has seats. One task then deals that bounded list out, and the people
it chose leave the table of free people before the next block.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.ranking import number_rows
from repolens.functions.taxonomy import BACKEND_LANGUAGES, FRONTEND_LANGUAGES
from repolens.operators.team import MAX_TEAM, PRIORITIES, team_size, total_score
from repolens.plans.teams import judge_requests
from repolens.plans.workspace import RoundTables

ROLES = ["backend", "frontend"]
FULLSTACK_OTHERS = 3
FULLSTACK_PICKS = len(ROLES) + FULLSTACK_OTHERS
TEAM_SCHEMA = "request_id bigint, rank int, author string, total_score double, team_size int"


def deal_teams(requests: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
    """Serve ``requests`` by ``turn``; each picks among the ``people`` whom no earlier one got.

    A request takes its ``seats`` best people. A full-stack one first picks the best
    back-end and front-end author and the best three others, and takes the best of those.
    """
    people = people.reset_index(drop=True)
    taken: set[int] = set()
    lines: dict[tuple, deque] = {}

    def best_free(priority: str, count: int, role: str | None = None, besides: tuple = ()) -> list[int]:
        if (priority, role) not in lines:
            able = people if role is None else people[people["role"] == role]
            lines[priority, role] = deque(able.sort_values([priority, "author"], ascending=[False, True]).index)
        line, found = lines[priority, role], []
        while line and line[0] in taken:
            line.popleft()
        for person in line:
            if len(found) == count:
                break
            if person not in taken and person not in besides:
                found.append(person)
        return found

    rows = []
    for request in requests.sort_values("turn").itertuples():
        if request.fullstack:
            picks = [p for role in ROLES for p in best_free(request.priority, 1, role)]
            picks += best_free(request.priority, FULLSTACK_OTHERS, besides=tuple(picks))
            ranked = people.loc[picks].sort_values([request.priority, "author"], ascending=[False, True])
            team = list(ranked.index[: request.seats])
        else:
            team = best_free(request.priority, request.seats)
        taken.update(team)
        scores, names = people[request.priority], people["author"]
        rows += [(request.request_id, rank, names[p], scores[p], len(team)) for rank, p in enumerate(team, 1)]
    return pd.DataFrame(rows, columns=["request_id", "rank", "author", "total_score", "team_size"])


def people_in_reach(free: DataFrame, block: DataFrame) -> DataFrame:
    """The free people whom the requests of ``block`` can get, whatever the earlier ones among them take."""
    seats = block.agg(F.coalesce(F.sum("seats"), F.lit(0))).first()[0] + FULLSTACK_PICKS
    reach = free.limit(0)
    for priority, fullstack in block.select("priority", "fullstack").distinct().collect():  # eight kinds at most
        able = [free] + [free.where(F.col("role") == role) for role in ROLES if fullstack]
        for people in able:
            reach = reach.unionByName(people.orderBy(F.col(priority).desc(), "author").limit(seats))
    return reach.dropDuplicates(["author"])


def staff_requests(requests: DataFrame, features: DataFrame, folder: str, block_size: int = 5_000) -> DataFrame:
    """Serve all requests by ``requested_at``, ties by ``request_id``; return one row per request and member.

    Every request gets the team that it would get alone if only the people whom no
    earlier request got were candidates; teams shrink when people run out. Writes
    three tables under ``folder``, which must be new: ``teams``, the rejected requests in
    ``_quarantine/project_requests`` and, in ``unserved_requests``, accepted ones that
    found nobody free. ``block_size`` bounds the requests that one task serves; it does
    not change the result.
    """
    spark = requests.sparkSession
    folder = folder.rstrip("/")
    tables = RoundTables(spark, "staffing")
    accepted, rejected = judge_requests(requests)
    rejected.write.parquet(f"{folder}/_quarantine/project_requests")

    seats = F.when(F.col("fullstack"), F.least(team_size(F.col("kloc"), F.lit(MAX_TEAM)), F.lit(FULLSTACK_PICKS)))
    seated = accepted.withColumn("seats", seats.otherwise(team_size(F.col("kloc"), F.lit(MAX_TEAM))))
    in_turn = number_rows(seated, [F.col("requested_at").asc(), F.col("request_id").asc()], "turn", first=0)
    in_turn, _ = tables.keep(in_turn, "requests")
    role = F.when(F.col("primary_language").isin(BACKEND_LANGUAGES), "backend").when(
        F.col("primary_language").isin(FRONTEND_LANGUAGES), "frontend"
    )
    scores = [total_score(priority).alias(priority) for priority in PRIORITIES]
    free, free_path = tables.keep(features.select("author", role.alias("role"), *scores), "free")

    for start in range(0, max(in_turn.count(), 1), block_size):
        block = in_turn.where(F.col("turn").between(start, start + block_size - 1))
        one_task = F.lit(0).alias("block")
        dealt = block.groupBy(one_task).cogroup(people_in_reach(free, block).groupBy(one_task)).applyInPandas(deal_teams, TEAM_SCHEMA)
        dealt.write.parquet(f"{folder}/teams/start={start}")
        chosen = spark.read.schema(TEAM_SCHEMA).parquet(f"{folder}/teams/start={start}").select("author")
        left, left_path = tables.keep(free.join(F.broadcast(chosen), "author", "left_anti"), "free")
        tables.release(free_path)
        free, free_path = left, left_path
        if free.isEmpty():
            break

    teams = spark.read.schema(TEAM_SCHEMA).parquet(f"{folder}/teams").drop("start")
    unserved = in_turn.join(teams.select("request_id"), "request_id", "left_anti")
    unserved.select("request_id", "requested_at", "kloc", "priority", "fullstack").write.parquet(f"{folder}/unserved_requests")
    tables.close()
    return teams
