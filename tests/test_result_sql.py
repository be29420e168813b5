"""Every job with a result SQL statement returns the rows the statement states.

The statements run in DuckDB over views named like the raw tables; results
are compared as multisets (row order is checked by the hand-computed cases).
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from turnstile.plans import attendance, behaviour, cleaning, guests, insights, prepare, profiling, reports, rides, tables
from turnstile.sources.schemas import RAW_SCHEMAS

MODULES = [attendance, behaviour, cleaning, guests, insights, prepare, profiling, reports, rides, tables]


def _cases():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[1]}.{job.__name__}"))
    return out


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_result_sql(spark, data_dir, job, sql, scratch_dir):
    # Each job writes its tables to a fresh folder, so no earlier run's table is found.
    spark.conf.set("turnstile.output.dir", scratch_dir)
    df = job(spark, data_dir)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    rel = _duck(data_dir).execute(sql)
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert df.columns == [d[0] for d in rel.description]
    assert got == want
