"""Each job with a reference query in adtally/plans/sql matches DuckDB over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from adtally.catalog import JOBS
from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "adtally" / "plans" / "sql"
TABLES = ["tracking", "job", "job_feed", "campaign", "company", "publisher", "ad_group", "search", "hourly_report"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(root, "tracking.parquet")):
        pytest.skip(f"no tables in {root}")
    cols, expected = duck_rows(root, (SQL_DIR / f"{name}.sql").read_text())
    df = JOBS[name](spark, root)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, f"{name}@{folder}")
