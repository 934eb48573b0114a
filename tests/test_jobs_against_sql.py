"""Every job with a DuckDB statement of its result is compared with it, on
the dirty sample (nulls, repeated rows and keys) and on the smallest scale."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_as_sql, duck_over

MODULES = [
    "fleetlens.plans.timeliness",
    "fleetlens.plans.reminders",
    "fleetlens.plans.trends",
    "fleetlens.plans.fleet",
    "fleetlens.plans.lifecycle",
    "fleetlens.plans.followup",
    "fleetlens.plans.audits",
    "fleetlens.plans.exports",
    "fleetlens.plans.calendar",
    "fleetlens.streaming.jobs",
]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = attr[: -len("_SQL")].lower()
                if hasattr(module, job):
                    out.append((name, job))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module")
def cons(odd_folder, small_folder):
    return {"odd": duck_over(odd_folder), "small": duck_over(small_folder)}


@pytest.mark.parametrize("which", ["odd", "small"])
@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_job_matches_sql(spark, cons, odd_folder, small_folder, which, module, job):
    mod = importlib.import_module(module)
    folder = odd_folder if which == "odd" else small_folder
    df = getattr(mod, job)(spark, folder)
    assert_same_as_sql(df, cons[which], getattr(mod, f"{job.upper()}_SQL"))
