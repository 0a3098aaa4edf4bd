"""Every job that has a reference SQL constant beside it (``NAME_SQL`` next
to function ``name``) must return the same multiset of rows as that SQL run
by DuckDB over the same Parquet tables, on the small and the odd tables."""

import importlib
import os
import pkgutil

import duckdb
import pytest

import cohortkit.plans as plans
from tests.helpers import multiset


def _cases():
    out = []
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"cohortkit.plans.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_SQL") and hasattr(m, attr[:-4].lower()) and callable(getattr(m, attr[:-4].lower())):
                out.append((attr[:-4].lower(), getattr(m, attr[:-4].lower()), getattr(m, attr)))
    return sorted(out, key=lambda t: t[0])


CASES = _cases()


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, which, name, fn, sql):
    folder = os.path.join(data_root, which)
    got = [tuple(r) for r in fn(spark, folder).collect()]
    exp = _duck(folder).execute(sql).fetchall()
    assert multiset(got) == multiset(exp)


def test_there_are_reference_cases():
    assert len(CASES) >= 30
