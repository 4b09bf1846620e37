"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedtally.plans import (
    audits,
    cleaning,
    collection,
    counting,
    dashboard,
    estimates,
    graphs,
    insights,
    learning,
    streams,
    upkeep,
)

_MODULES = (
    collection,
    cleaning,
    counting,
    streams,
    upkeep,
    dashboard,
    audits,
    insights,
    estimates,
    graphs,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
