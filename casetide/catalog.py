"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("casetide.plans", "casetide.models", "casetide.streaming")


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions whose only required parameters are ``spark`` and ``data_dir``."""
    modules = [
        import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in iter_modules(import_module(package).__path__, f"{package}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to ``job`` with its default arguments, or None if there is none."""
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
