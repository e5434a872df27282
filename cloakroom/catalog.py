"""Job discovery. A job is a public function whose first parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cloakroom import loadtest, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, with jobs from the same module listed together."""
    jobs = {}
    for package in (streaming, plans, loadtest):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after `spark` and `data_dir`."""
    return list(inspect.signature(job).parameters.values())[2:]


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
