"""Every report that has a DuckDB statement returns exactly what the statement returns.

Runs on the smallest table set and on the odd set (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from repolens.plans import jobs, reports
from repolens.plans.duckdb_sql import REPORT_SQL
from tests.compare import diff, duckdb_rows

SETS = ["sf0.001", "odd"]


def _query(name):
    return getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_duckdb_sql(spark, data_dir, table_set, name):
    folder = f"{data_dir}/{table_set}"
    df = _query(name)(spark, folder)
    cols, expected = duckdb_rows(folder, REPORT_SQL[name])
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    problems = diff(df.collect(), expected)
    assert not problems, "\n".join(problems)
