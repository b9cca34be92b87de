"""Every batch job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from gpumeter.plans import analytics, publishing, refresh, storage, streams
from gpumeter.plans import reference_sql as sql
from tests.compare import duck, mismatch

MODULES = (analytics, storage, publishing, streams, refresh)

PAIRS = {
    name[: -len("_SQL")].lower(): getattr(sql, name)
    for name in dir(sql)
    if name.endswith("_SQL") and not name.startswith("_")
}
# The ingest stream stores the same rows the batch ingest returns.
PAIRS["ingest_stream"] = sql.INGEST_BATCH_SQL


def _job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


CASES = sorted(n for n in PAIRS if _job(n) is not None)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    got = _job(name)(spark, tables_dir).toPandas()
    want = duck(tables_dir).sql(PAIRS[name]).df()
    problem = mismatch(got, want)
    assert problem is None, problem
