"""Test that every job is documented and no reference SQL is orphaned."""

import inspect
import re
from importlib import import_module
from pathlib import Path

from casetide.catalog import jobs, get_reference_sql

ROOT = Path(__file__).parents[1]


def test_every_job_has_a_docstring():
    assert all(inspect.getdoc(job) for job in jobs().values())


def test_documented_jobs_match_catalog():
    documented_jobs = re.findall(
        r"(?m)^- `(\w+)`", (ROOT / "docs" / "jobs.md").read_text()
    )
    assert sorted(documented_jobs) == sorted(
        name for name, job in jobs().items() if not job.__module__.endswith(".steps")
    )


def test_reference_sql_is_colocated_with_its_job():
    """If a job moves without its reference SQL, its comparison test is silently dropped."""
    jobs_by_name = jobs()
    for path in ROOT.glob("casetide/*/*_sql.py"):
        for name, statement in vars(
            import_module(f"casetide.{path.parent.name}.{path.stem}")
        ).items():
            if name.isupper() and name.lower() in jobs_by_name:
                assert get_reference_sql(jobs_by_name[name.lower()]) == statement
