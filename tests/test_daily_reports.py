"""Daily report and summary jobs against their reference SQL run in DuckDB."""

import math
import os

import duckdb
import pytest

from accesslens.plans import daily
from table_rows import pandas_table, rows


def duck(base: str):
    con = duckdb.connect()
    for name in ("access_clean", "report_archive"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


@pytest.mark.parametrize("name", sorted(daily.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, warehouse, name):
    got_df = getattr(daily, name)(spark, warehouse)
    cols = got_df.columns
    expected = duck(warehouse).execute(daily.REFERENCE_SQL[name]).fetchall()
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert rows(got_df, *cols) == expected


def test_ordered_outputs_keep_their_order(spark, warehouse):
    got = [tuple(r) for r in daily.daily_content_counts(spark, warehouse).collect()]
    assert got == duck(warehouse).execute(daily.DAILY_CONTENT_COUNTS_SQL).fetchall()
    got = [tuple(r) for r in daily.report_for_day(spark, warehouse).collect()]
    assert got == duck(warehouse).execute(daily.REPORT_FOR_DAY_SQL).fetchall()


def test_approx_daily_unique_ips_within_bounds(spark, warehouse):
    clean = pandas_table(warehouse, "access_clean")
    exact = clean.groupby(["day", "cms_type"]).agg(hits=("ip", "size"), visitors=("ip", "nunique"))
    got = {(r.day, r.cms_type): (r.hits, r.visitors) for r in daily.approx_daily_unique_ips(spark, warehouse).collect()}
    assert set(got) == set(exact.index)
    for key, (hits, visitors) in got.items():
        e = exact.loc[key]
        assert hits == e.hits
        if e.visitors <= 100:
            assert visitors == e.visitors
        else:
            assert abs(visitors - e.visitors) <= 0.1 * e.visitors
