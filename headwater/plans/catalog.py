"""Registry of all plans by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from headwater.plans import configs, crawls, governance, graph, lineage, streams

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (lineage, graph, crawls, configs, governance, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
