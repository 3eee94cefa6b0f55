"""Each job with a reference SQL statement must return the same rows as DuckDB.

A constant ``NAME_SQL`` in ``ledgerline.plans.<domain>_sql`` states the result of the
job ``ledgerline.plans.<domain>.name``; both run over the same Parquet tables.
"""

import importlib
import math
import os
import re
from decimal import Decimal

import duckdb
import pytest

DOMAINS = ["retail", "claims", "markets", "racing", "sales", "traffic"]
# a window whose input is gathered into one partition (directly or under its sort)
UNPARTITIONED_WINDOW = re.compile(r"Window \[[^\n]*\n(?:[^\n]*Sort \[[^\n]*\n)?[^\n]*Exchange SinglePartition")


def pairs():
    for domain in DOMAINS:
        sql_mod = importlib.import_module(f"ledgerline.plans.{domain}_sql")
        job_mod = importlib.import_module(f"ledgerline.plans.{domain}")
        for const in dir(sql_mod):
            if const.endswith("_SQL") and hasattr(job_mod, const[:-4].lower()):
                yield const[:-4].lower(), getattr(job_mod, const[:-4].lower()), getattr(sql_mod, const)


CASES = sorted(pairs(), key=lambda p: p[0])


def canon(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def same_rows(got, want):
    """Multiset equality; doubles may differ in their last bits (summation order)."""

    def split(row):
        key = tuple("<double>" if isinstance(v, float) else canon(v) for v in row)
        return key, [v for v in row if isinstance(v, float)]

    pool = {}
    for row in want:
        k, f = split(row)
        pool.setdefault(k, []).append(f)

    def close(a, b):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)

    for row in got:
        k, f = split(row)
        cands = pool.get(k, [])
        hit = next((i for i, c in enumerate(cands) if all(close(a, b) for a, b in zip(f, c))), None)
        if hit is None:
            return False
        cands.pop(hit)
    return all(not c for c in pool.values())


@pytest.fixture(scope="module")
def duck(data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con, folder


def test_every_domain_has_reference_sql():
    assert len(CASES) >= 68


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, job, sql):
    con, folder = duck
    df = job(spark, folder)
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    want = cur.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert same_rows(got, want)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # built-in expressions only, every window partitioned by an entity, no row pairing
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert not UNPARTITIONED_WINDOW.search(plan)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
