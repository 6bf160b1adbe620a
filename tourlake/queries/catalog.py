"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tourlake.queries import (
    events,
    exports,
    feeds,
    loads,
    model,
    pages,
    players,
    publishing,
    quality,
    scoring,
    streams,
)

TOPICS = (
    model,
    players,
    events,
    pages,
    scoring,
    quality,
    feeds,
    loads,
    publishing,
    exports,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``TOPICS`` modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
