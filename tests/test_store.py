"""Loading, registering, deleting and compacting a history store."""

from __future__ import annotations

import os

import pytest

from repolens.operators.scope import distinct_commits
from repolens.plans.workspace import RoundTables, path_exists, temporary_tables
from repolens.sources.schemas import CHANGE_COLUMNS, COMMIT_COLUMNS


def _nullsafe(row):
    return tuple((v is None, str(v)) for v in row)


def _snapshot(store):
    c = sorted((tuple(r) for r in store.commits().select(*COMMIT_COLUMNS).collect()), key=_nullsafe)
    d = sorted((tuple(r) for r in store.changes().select(*CHANGE_COLUMNS).collect()), key=_nullsafe)
    r = sorted((tuple(r) for r in store.registry().collect()), key=_nullsafe)
    return c, d, r


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_temporary_tables_go_with_their_block(spark):
    kept, kept_path = RoundTables(spark, "outside").keep(spark.range(3))
    with temporary_tables():
        inner, path = RoundTables(spark, "inside").keep(spark.range(5))
        assert inner.count() == 5
    assert not path_exists(spark, path)
    assert kept.count() == 3 and path_exists(spark, kept_path)
