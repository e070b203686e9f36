"""Registry of all jobs and reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmark.plans import (
    assortment,
    backtesting,
    brand_metrics,
    buyers,
    estimates,
    growth,
    households,
    loading,
    loyalty,
    modeling,
    penetration,
    publishing,
    repeat,
    republishing,
    streams,
    substitution,
    validation,
)

Plan = Callable[..., DataFrame]

_PLAN_MODULES = (
    loading,
    brand_metrics,
    publishing,
    republishing,
    loyalty,
    repeat,
    penetration,
    buyers,
    substitution,
    assortment,
    households,
    growth,
    validation,
    modeling,
    backtesting,
    estimates,
    streams,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules by name, in definition order."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def is_job(plan: Plan) -> bool:
    """Return whether the plan is a job, which writes its own outputs, rather than a report."""
    return "output_dir" in inspect.signature(plan).parameters


def summary(plan: Plan) -> str:
    """Return the first line of the plan's docstring."""
    return inspect.getdoc(plan).splitlines()[0]
