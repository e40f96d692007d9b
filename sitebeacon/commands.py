"""Decorator for registering functions as CLI jobs."""

from collections.abc import Callable

COMMANDS: dict[str, Callable] = {}


def command(job: Callable) -> Callable:
    """Register a function `(spark, source, *, options) -> DataFrame` under its name."""
    COMMANDS[job.__name__] = job
    return job
