"""Registry of all runnable jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from prorrata.plans import (
    analytics,
    audits,
    billing,
    imports,
    models,
    privacy,
    reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        imports,
        billing,
        reports,
        audits,
        analytics,
        models,
        privacy,
        streams,
    )
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
