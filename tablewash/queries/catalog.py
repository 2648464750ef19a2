"""Registry of query functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewash.queries import (
    audits,
    cleaning,
    csv_exports,
    dates,
    deliveries,
    fills,
    office_files,
    profiles,
    records,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        csv_exports,
        cleaning,
        fills,
        audits,
        records,
        profiles,
        dates,
        office_files,
        deliveries,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
