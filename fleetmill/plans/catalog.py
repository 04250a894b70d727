"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetmill.plans import (
    audits,
    cleaning,
    dashboards,
    extract,
    facts,
    modelling,
    publishing,
    refresh,
    reliability,
    restating,
    steps,
    streams,
)

JOB_MODULES = (
    extract,
    cleaning,
    facts,
    publishing,
    refresh,
    restating,
    audits,
    reliability,
    dashboards,
    modelling,
    streams,
    steps,
)


def _is_job(function: Callable) -> bool:
    """Return whether the function's required parameters are exactly ``spark`` and ``data_dir``."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
