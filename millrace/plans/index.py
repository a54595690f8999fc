"""Registry of all jobs by name, discovered using the conventions in :mod:`millrace.plans`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from millrace import plans
from millrace.streaming.run import StreamJob


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the predefined queries by name. Each takes ``(spark, data_dir)``."""
    candidates = _discover_functions(["spark", "data_dir"], DataFrame)
    return {name: query for name, query in candidates if not name.startswith("read_")}


def streams() -> dict[str, Callable[..., StreamJob]]:
    """Return the streaming jobs by name, without the ``start_`` prefix. Each takes a ``run``."""
    return {
        name.removeprefix("start_"): start
        for name, start in _discover_functions(["run"], StreamJob)
    }


def _discover_functions(
    expected_params: list[str], return_type: type
) -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            leading_params = list(signature.parameters)[: len(expected_params)]
            is_public_def = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_def
                and leading_params == expected_params
                and signature.return_annotation is return_type
            ):
                yield name, function
