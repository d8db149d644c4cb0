"""Every query that has a DuckDB statement of its result returns the same rows as DuckDB
over the same Parquet tables: the sf0.01 ledger and the dirty copy."""

import importlib

import pytest

import oracle
from conftest import data_dir, resolved_odd_dir
from ledgerlens.sources.tables import Ledger

MODULES = ["views", "monitoring", "measures", "insights", "dashboards", "quality", "enrich",
           "screening", "slices"]
SPECIAL = {"dataset_health"}


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"ledgerlens.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    yield pytest.param(m, fn, name, id=f"{m}.{fn}")


@pytest.fixture(scope="module")
def duck_by_dir():
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,fn,const", list(_cases()))
def test_matches_duckdb_statement(spark, duck_by_dir, folder, module, fn, const):
    root = resolved_odd_dir() if folder == "odd" else data_dir(folder)
    if root not in duck_by_dir:
        duck_by_dir[root] = oracle.duck(root)
    mod = importlib.import_module(f"ledgerlens.plans.{module}")
    if fn in SPECIAL:
        df = getattr(mod, fn)(spark, root)
    else:
        df = getattr(mod, fn)(Ledger.load(spark, root))
    problems = oracle.diff(df, duck_by_dir[root], getattr(mod, const))
    assert not problems, "\n".join(problems)
