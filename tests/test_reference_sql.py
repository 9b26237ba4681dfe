"""Every job against its reference SQL, run by DuckDB over the same landing tables."""

from __future__ import annotations

import importlib

import pytest

from support import assert_same_rows, data_dir, duck_over, normalize, rows_of, sql_types

MODULES = ("reports", "slices", "modeling", "quality", "dashboards", "maintenance", "steps", "reconciliation",
           "operations", "delays")
# Jobs whose function name differs from their SQL constant's name.
RENAMED = {"run_full_refresh": "full_refresh_report"}


def job_sql_pairs():
    pairs = []
    for name in MODULES:
        module = importlib.import_module(f"aerostar.plans.{name}")
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL") or attr.startswith("_") or attr in ("STAR_SQL", "LOAD_CHECKS_BODY_SQL"):
                continue
            job = RENAMED.get(attr[:-4].lower(), attr[:-4].lower())
            if hasattr(module, job):
                pairs.append(pytest.param(getattr(module, job), getattr(module, attr), id=f"{name}.{job}"))
    return pairs


PAIRS = job_sql_pairs()


def test_every_job_has_reference_sql():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, folder, job, sql):
    landing = data_dir(folder)
    df = job(spark, landing)
    relation = duck_over(landing).sql(sql)
    assert df.columns == relation.columns
    assert sql_types(df) == [str(t) for t in relation.types]
    assert_same_rows(rows_of(df), [tuple(r) for r in rows_of_duck(relation)])


def rows_of_duck(relation):
    return [tuple(normalize(v) for v in r) for r in relation.fetchall()]
