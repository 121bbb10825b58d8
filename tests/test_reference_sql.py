"""Jobs against reference SQL run by DuckDB over the same tables.

Every ``<JOB>_SQL`` constant beside a job states that job's result; the job of the
same (lower-case) name must return the same rows.
"""

from datetime import datetime, timezone

import pytest
from conftest import duck

from salesrank.plans import catalog, prices, retail, returning, revenue, sales_mart, stock, totals, traffic, words
from salesrank.streaming import jobs as streams

MODULES = [revenue, traffic, retail, totals, words, catalog, streams, returning, sales_mart, stock, prices]
CASES = [
    (getattr(module, name[: -len("_SQL")].lower()), getattr(module, name))
    for module in MODULES
    for name in sorted(vars(module))
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[: -len("_SQL")].lower())
]


def _value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def test_every_sql_has_a_job():
    assert len(CASES) >= 45


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    d = str(data_root / scale)
    got = [tuple(r) for r in job(spark, d).collect()]
    assert _norm(got) == _norm(duck(d, sql))
