"""Query registry that maps names to the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.models import queries as model_queries
from farelake.plans import queries as job_queries
from farelake.reports import queries as report_queries
from farelake.streaming import queries as stream_queries

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (job_queries, report_queries, model_queries, stream_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
