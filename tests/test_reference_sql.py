"""Every query with a reference SQL file must return the same rows as DuckDB."""

from __future__ import annotations

import importlib

import pytest

from fieldkit.plans.sql import reference_sql
from tests.conftest import ODD, SMALL
from tests.oracle import compare

PLAN_MODULES = [
    "fieldkit.plans.triage",
    "fieldkit.plans.health",
    "fieldkit.plans.study",
    "fieldkit.plans.text",
    "fieldkit.plans.streams",
]


def find_query(name: str):
    for module in PLAN_MODULES:
        try:
            mod = importlib.import_module(module)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    compare(find_query(name)(spark, folder), SQL[name], folder)
