"""Registry of built-in jobs for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yieldlens.queries import (
    estimates,
    failures,
    learning,
    live,
    loading,
    outliers,
    patterns,
    quality,
    reporting,
    timeline,
    yields,
)

TOPIC_MODULES = (
    loading,
    quality,
    failures,
    patterns,
    outliers,
    timeline,
    yields,
    reporting,
    live,
    estimates,
    learning,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in ``TOPIC_MODULES``, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
