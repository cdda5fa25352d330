"""Registry of all entry points, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from voucherflow.plans import (
    archives,
    audits,
    calls,
    cycles,
    guard,
    intake,
    ledger,
    loading,
    models,
    nights,
    queues,
    recovery,
    rendering,
    replies,
    reports,
    requests,
    revisions,
    signing,
    summaries,
    voids,
    workers,
)
from voucherflow.streaming import arrivals, lifecycle, monitors

_MODULES = (
    cycles,
    intake,
    voids,
    summaries,
    nights,
    workers,
    calls,
    recovery,
    signing,
    rendering,
    archives,
    loading,
    ledger,
    guard,
    revisions,
    requests,
    replies,
    queues,
    audits,
    reports,
    models,
    arrivals,
    lifecycle,
    monitors,
)

# An entry point is a public function defined in these modules whose first parameter is `spark`.
ENTRY_POINTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


# Entry points whose only required input is the source tables.
TABLE_ENTRY_POINTS = {
    name: function
    for name, function in ENTRY_POINTS.items()
    if _required_parameters(function) == ["spark", "source"]
}
