"""Registry of the jobs exposed by the CLI."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name. It must take a session, a source and optional parameters."""
    JOBS[function.__name__] = function
    return function
