"""Registry of jobs by name. A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from beatbook.feed import jobs as feed
from beatbook.ingest import jobs as ingest
from beatbook.methods import jobs as methods
from beatbook.models import jobs as models
from beatbook.places import jobs as places
from beatbook.plans import jobs as plans
from beatbook.quality import jobs as quality
from beatbook.reports import jobs as reports
from beatbook.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    reports, ingest, feed, quality, plans, methods, places, models, streaming
)


def writes_output(job: Job) -> bool:
    """Return whether the job takes an ``output`` directory to write its own tables, reports or models to."""
    return "output" in inspect.signature(job).parameters
