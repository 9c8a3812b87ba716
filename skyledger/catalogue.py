"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import queries as climate
from skyledger.dashboard import queries as dashboard
from skyledger.incremental import queries as incremental
from skyledger.marts import queries as marts
from skyledger.models import queries as models
from skyledger.plans import queries as plans
from skyledger.quality import queries as quality
from skyledger.sketches import queries as sketches
from skyledger.spatial import queries as spatial
from skyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = {
    "plans": plans,
    "marts": marts,
    "dashboard": dashboard,
    "incremental": incremental,
    "streaming": streaming,
    "quality": quality,
    "climate": climate,
    "spatial": spatial,
    "sketches": sketches,
    "models": models,
}


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a topic's `queries` module, in definition order."""
    module = TOPICS[topic]
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all `TOPICS`, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
